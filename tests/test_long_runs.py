"""Test that per-batch reads in stateful jobs stay bounded as the number of batches grows."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.incremental.metrics_store import MetricsStore
from lapsewatch.schemas import INVOICE_FEED_SCHEMA
from lapsewatch.sources import batch_tables
from lapsewatch.sources.batch_tables import BatchTable
from lapsewatch.streaming.alerts import LapseAlerts
from lapsewatch.streaming.cancellations import QuickCancellations
from lapsewatch.streaming.job import HistoryStreamJob
from lapsewatch.streaming.occasions import PurchaseOccasions
from lapsewatch.streaming.tier_crossings import TierCrossings
from tests.builders import frame, make_line, write_data_folder
from tests.comparison import assert_matches_definition

NUM_BATCHES = 40
START = datetime(2024, 1, 1, 23)


class MetricsStoreAdapter(HistoryStreamJob):
    """Adapt MetricsStore, which backs live segments and the monthly merge, to the streaming job interface."""

    def start_from(self, history):
        self.store = MetricsStore(self.spark, self.location)
        self.store.start_from(history)

    def prepare(self, stream):
        return clean(stream)

    def apply(self, batch_df, batch):
        self.store.merge(batch_df, batch, f"{batch_timestamp(batch):%Y-%m}")

    def result(self):
        return self.store.totals.read()


JOBS = {
    "incremental_metrics_merge": MetricsStoreAdapter,
    "stream_lapse_alerts": LapseAlerts,
    "stream_purchase_occasions": PurchaseOccasions,
    "stream_quick_cancellations": QuickCancellations,
    "stream_tier_crossings": TierCrossings,
}


def batch_timestamp(batch: int) -> datetime:
    return START + timedelta(weeks=batch)


def delivery(batch: int) -> list[dict]:
    """Generate a batch of five on-time lines around midnight and three that arrive weeks or months late."""
    rng, lines = random.Random(batch), []
    for index, week in enumerate([batch] * 5 + rng.choices(range(batch), k=3)):
        event_time = batch_timestamp(week) + timedelta(minutes=15 * rng.randrange(8))
        is_cancellation = rng.random() < 0.25
        invoice = f"{'C' * is_cancellation}{5000 * week + rng.randrange(2)}"
        sale = make_line(
            rng.choice([1, 1, *range(5000, 40_000, 5000)]),
            event_time,
            "300",
            -1 if is_cancellation else 1,
            invoice,
        )
        lines.append(
            {**sale, "line_id": 10 * batch + index, "posted_at": batch_timestamp(batch)}
        )
    return lines


def test_files_read_per_batch_stay_bounded(spark, tmp_path, monkeypatch, set_setting):
    set_setting("spark.sql.shuffle.partitions", "1")
    history = [make_line(customer, START, invoice="0") for customer in (1, 2)]
    batch_ids = range(1, NUM_BATCHES + 1)
    data_dir = write_data_folder(
        tmp_path / "shop",
        invoice_lines=history,
        invoice_feed=sum(map(delivery, batch_ids), []),
    )
    file_counts = Counter()
    listing_counts = Counter()
    original_scan = BatchTable._scan
    original_listing = batch_tables.completed_folders

    def scan_spy(table, folders):
        file_counts[Path(table.location).parent.name] += len(
            (df := original_scan(table, folders)).inputFiles()
        )
        return df

    def listing_spy(session, location, pattern):
        listing_counts[location] += 1
        return original_listing(session, location, pattern)

    def run_and_check_job(name: str) -> None:
        job = JOBS[name](spark, str(tmp_path / name))
        files_per_batch = []
        if isinstance(job, HistoryStreamJob):
            job.start_from(frame(spark, history))
        for batch in batch_ids:
            job.apply(
                job.prepare(frame(spark, delivery(batch), INVOICE_FEED_SCHEMA)), batch
            )
            files_per_batch.append(file_counts.pop(name))
        assert max(files_per_batch[-15:]) <= 1.1 * max(files_per_batch[:15]), name
        assert not job.result().isEmpty()
        assert_matches_definition(job.result(), name, data_dir)

    monkeypatch.setattr(BatchTable, "_scan", scan_spy)
    monkeypatch.setattr(batch_tables, "completed_folders", listing_spy)
    with ThreadPoolExecutor(len(JOBS)) as pool:
        list(pool.map(run_and_check_job, JOBS))
    assert max(listing_counts.values()) < 10
