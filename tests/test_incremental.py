"""Test incremental batch jobs: resuming, reprocessing and preserving unaffected partitions."""

import time
from pathlib import Path

import pandas as pd
from lapsewatch.plans.exploration.trends import write_sales_by_month
from lapsewatch.plans.history.backfill import (
    HISTORY_DATASET,
    backfill_history,
    compute_monthly_scores,
)
from lapsewatch.schemas import INVOICE_LINES_SCHEMA, to_ddl
from lapsewatch.sources.datasets import MAX_WRITERS_PER_TASK, CONCURRENT_WRITERS_SETTING
from lapsewatch.sources.tables import read_table
from tests.builders import make_arrow_table, frame, make_line
from tests.comparison import collect_sorted_rows


def test_backfill_adds_missing_months_and_reruns_only_requested_month(spark, output):
    lines = [
        make_line(1, "2024-01-05"),
        make_line(2, "2024-02-05"),
        make_line(1, "2024-04-05", invoice="101"),
    ]
    backfill_history(frame(spark, lines[:2]), output)
    previous_files = set(Path(output.path(HISTORY_DATASET)).rglob("*.parquet"))

    history = backfill_history(
        frame(spark, [*lines, make_line(3, "2024-02-06")]), output, rerun=["2024-02"]
    )
    assert {path.parent.name for path in previous_files if path.exists()} == {
        "score_month=2024-01"
    }
    assert collect_sorted_rows(history.groupBy("score_month").count()) == [
        ("2024-01", 1),
        ("2024-02", 3),
        ("2024-04", 3),
    ]


def test_backfill_recomputes_partial_month_on_next_run(spark, output):
    lines = [
        make_line(1, "2024-01-05"),
        make_line(2, "2024-02-05"),
        make_line(3, "2024-02-20"),
        make_line(1, "2024-03-05", invoice="101"),
    ]
    backfill_history(frame(spark, lines[:2]), output)
    for updated_lines in (lines, [*lines, make_line(2, "2024-02-01", price="0.01")]):
        previous_files = set(Path(output.path(HISTORY_DATASET)).rglob("*.parquet"))
        assert collect_sorted_rows(
            backfill_history(frame(spark, updated_lines), output)
        ) == collect_sorted_rows(compute_monthly_scores(frame(spark, updated_lines)))
        assert {path.parent.name for path in previous_files if path.exists()} == {
            "score_month=2024-01"
        }


def test_overwriting_sales_removes_stale_partitions(spark, output, set_setting):
    set_setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_sales_by_month(frame(spark, [make_line(when="2023-05-01")]), output)
    write_sales_by_month(
        frame(spark, [make_line(when="2024-01-01"), make_line(when=None)]), output
    )
    assert output.partitions("sales", "year_month") == ["2024-01", "undated"]


def test_task_writes_month_partitions_without_buffering_all_input(spark, output):
    monthly_lines = [make_line(when=f"2023-{month:02d}-01") for month in range(1, 13)]
    batches = (
        make_arrow_table(monthly_lines * 500, INVOICE_LINES_SCHEMA).to_batches() * 3
    )
    output_dir = Path(output.location)

    def yield_batches_and_wait_for_files(_):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(output_dir.rglob("*.parquet"))) < len(monthly_lines):
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its rows back.")
            time.sleep(0.1)

    lines = spark.range(1, numPartitions=1).mapInArrow(
        yield_batches_and_wait_for_files, to_ddl(INVOICE_LINES_SCHEMA)
    )
    monthly_counts = write_sales_by_month(lines, output).groupBy("year_month").count()
    assert collect_sorted_rows(monthly_counts) == [
        (f"2023-{month:02d}", 1500) for month in range(1, 13)
    ]


def test_all_sales_are_written_when_partitions_exceed_writer_limit(spark, output):
    months = [f"{1970 + year}-01" for year in range(MAX_WRITERS_PER_TASK + 2)]
    lines = frame(
        spark, [make_line(when=f"{month}-01") for month in months * 2]
    ).coalesce(1)
    assert collect_sorted_rows(
        write_sales_by_month(lines, output).groupBy("year_month").count()
    ) == [(m, 2) for m in months]
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == str(MAX_WRITERS_PER_TASK)
