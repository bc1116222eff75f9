"""Test the CLI end to end, from input files to printed output."""

from datetime import datetime

import pytest

from lapsewatch.cli import main
from lapsewatch.schemas import INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA
from tests.builders import make_line, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main(["--quiet", *map(str, args)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def history_and_feed(tmp_path):
    write_parquet(
        tmp_path / "history.parquet", [make_line(price="999")], INVOICE_LINES_SCHEMA
    )
    write_parquet(
        tmp_path / "feed" / "1.parquet",
        [make_line(line_id=1, posted_at=datetime(2024, 1, 2))],
        INVOICE_FEED_SCHEMA,
    )
    return tmp_path / "history.parquet", tmp_path / "feed"


def test_list_prints_query_descriptions(run):
    assert "The score table" in run("list")


def test_query_writes_result_to_parquet(spark, run, small_shop, tmp_path):
    assert "cancellation" in run(
        "query", "cleaning_funnel", small_shop, "--output", tmp_path
    )
    assert spark.read.parquet(str(tmp_path / "cleaning_funnel")).count() == 5


def test_merge_feed_skips_open_month(run, history_and_feed, tmp_path):
    assert "restated" not in run(
        "merge-feed", *history_and_feed, tmp_path / "tables", "2024-01"
    )
    assert "1009.0000" in run(
        "merge-feed", *history_and_feed, tmp_path / "tables", "2024-02"
    )


def test_stream_requires_and_uses_history_option(run, history_and_feed, tmp_path):
    history_path, feed_dir = history_and_feed
    command = ["stream", "tier-crossings", feed_dir, tmp_path / "job"]
    with pytest.raises(SystemExit, match="--history"):
        run(*command)
    assert "Mid Value" in run(*command, "--history", history_path)
