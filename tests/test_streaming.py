"""Tests for streaming jobs under interruptions, restarts, duplicate delivery and late-arriving data."""

import os
from datetime import datetime, timedelta

import pytest

from lapsewatch.schemas import INVOICE_FEED_SCHEMA, SCORES_SCHEMA
from lapsewatch.sources.feed import replay_feed, watch_feed
from lapsewatch.sources.inbox import CATCH_UP_BATCHES
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming.alerts import LapseAlerts, WinBackAlerts
from lapsewatch.streaming.cancellations import QuickCancellations
from lapsewatch.streaming.ingest import CleanIngest
from lapsewatch.streaming.live_segments import LiveSegments
from lapsewatch.streaming.occasions import PurchaseOccasions
from lapsewatch.streaming.revenue import DailyCountryRevenue, SlidingReturnRate
from lapsewatch.streaming.tier_crossings import TierCrossings
from tests.builders import frame, make_line, write_parquet
from tests.comparison import collect_sorted_rows

# Query name, job class, and the table and method of the job's last write in a micro-batch.
FEED_JOBS = [
    ("stream_clean_ingest", CleanIngest, "removed_lines", "append"),
    ("stream_live_segments", LiveSegments, "published", "replace"),
    ("stream_daily_country_revenue", DailyCountryRevenue, "days", "upsert"),
    ("stream_sliding_return_rate", SlidingReturnRate, "windows", "upsert"),
    ("stream_purchase_occasions", PurchaseOccasions, "occasions", "upsert"),
    ("stream_win_back_alerts", WinBackAlerts, "alerts", "upsert"),
    ("stream_tier_crossings", TierCrossings, "crossings", "upsert"),
    ("stream_lapse_alerts", LapseAlerts, "alerts", "upsert"),
    ("stream_quick_cancellations", QuickCancellations, "matches", "upsert"),
]
START = datetime(2024, 1, 1)


def make_feed_line(
    line_id: int, time_offset: timedelta = timedelta(0), **overrides
) -> dict:
    """Build a feed line whose sale and posting timestamps are both `START + time_offset`."""
    return {
        "line_id": line_id,
        "posted_at": START + time_offset,
        **make_line(when=START + time_offset, **overrides),
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a new feed file, runs the job on pending input and returns its result."""
    input_dir = tmp_path / "inbox"

    def write_and_process(job, *lines):
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            list(lines),
            INVOICE_FEED_SCHEMA,
        )
        return job.catch_up(watch_feed(spark, str(input_dir), files_per_batch=1))

    return write_and_process


def test_stored_feed_is_replayed_in_multiple_micro_batches(spark, small_shop, tmp_path):
    job = DailyCountryRevenue(spark, str(tmp_path))
    job.catch_up(replay_feed(spark, small_shop))
    assert len(job.days.batches()) == CATCH_UP_BATCHES


def test_multi_file_feed_is_replayed_without_copying(spark, tmp_path):
    for line_id in range(9):
        write_parquet(
            tmp_path / "invoice_feed.parquet" / f"{line_id}.parquet",
            [make_feed_line(line_id)],
            INVOICE_FEED_SCHEMA,
        )
    query = CleanIngest(spark, str(tmp_path / "job")).start(
        replay_feed(spark, str(tmp_path))
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 3, 3]
    assert str(tmp_path) in query.lastProgress.sources[0].description


def test_late_line_merges_two_purchase_sessions(spark, tmp_path, deliver):
    job = PurchaseOccasions(spark, str(tmp_path / "job"))
    assert (
        deliver(
            job,
            make_feed_line(1),
            make_feed_line(2, timedelta(minutes=60)),
            make_feed_line(3, timedelta(minutes=91)),
        ).count()
        == 3
    )
    sessions_df = deliver(
        job,
        make_feed_line(4, timedelta(minutes=30), invoice="other"),
        make_feed_line(1),
    )
    assert collect_sorted_rows(sessions_df, "line_count", "invoices") == [
        (1, 1),
        (3, 2),
    ]


def test_inactive_customers_lapse_and_late_lines_retract_or_close_alerts(
    spark, tmp_path, deliver
):
    job = LapseAlerts(spark, str(tmp_path / "job"))
    job.start_from(
        frame(spark, [make_line(customer_id, START) for customer_id in (1, 2, 3)])
    )
    assert deliver(job, make_feed_line(1, timedelta(90), customer=9)).isEmpty()
    assert deliver(job, make_feed_line(2, timedelta(100), customer=9)).count() == 3
    alerts_df = deliver(
        job,
        make_feed_line(3, timedelta(90), customer=1),
        make_feed_line(4, timedelta(91), customer=2),
    )
    assert collect_sorted_rows(alerts_df, "customer_id", "returned_at") == [
        (2, START + timedelta(91)),
        (3, None),
    ]


def test_out_of_order_line_moves_tier_crossings_earlier(spark, tmp_path, deliver):
    job = TierCrossings(spark, str(tmp_path / "job"))
    job.start_from(frame(spark, [make_line(price="900")]))
    crossings_df = deliver(
        job,
        make_feed_line(1, timedelta(2), price="4050"),
        make_feed_line(2, timedelta(3), price="50"),
    )
    assert collect_sorted_rows(crossings_df, "revenue_tier", "line_id") == [
        ("High Value", 2),
        ("Mid Value", 1),
    ]
    crossings_df = deliver(job, make_feed_line(3, timedelta(1), price="99.995"))
    assert collect_sorted_rows(crossings_df, "revenue_tier", "line_id") == [
        ("High Value", 1),
        ("Mid Value", 3),
    ]


def test_cancellation_matches_late_purchase_and_rematches_to_more_recent_one(
    spark, tmp_path, deliver
):
    job = QuickCancellations(spark, str(tmp_path / "job"))
    assert deliver(
        job, make_feed_line(1, timedelta(hours=24), invoice="C1", quantity=-1)
    ).isEmpty()
    assert collect_sorted_rows(
        deliver(job, make_feed_line(2)), "purchase_line_id", "minutes_between"
    ) == [(2, 1440)]
    assert collect_sorted_rows(
        deliver(job, make_feed_line(3, timedelta(hours=23))),
        "purchase_line_id",
        "minutes_between",
    ) == [(3, 60)]
