"""Queries that run each streaming job from scratch over a data folder until it has caught up."""

from pyspark.sql import DataFrame, SparkSession
from lapsewatch.sources.feed import replay_feed
from lapsewatch.sources.folders import new_run_folder
from lapsewatch.sources.inbox import catch_up_batch_size
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming.alerts import LapseAlerts, WinBackAlerts
from lapsewatch.streaming.cancellations import QuickCancellations
from lapsewatch.streaming.ingest import CleanIngest, ExportFunnel
from lapsewatch.streaming.job import HistoryStreamJob, StreamJob
from lapsewatch.streaming.live_segments import LiveSegments
from lapsewatch.streaming.occasions import PurchaseOccasions
from lapsewatch.streaming.revenue import DailyCountryRevenue, SlidingReturnRate
from lapsewatch.streaming.tier_crossings import TierCrossings


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed lines, each labeled as clean or with the rule that rejected it."""
    return _run_feed_job(CleanIngest, spark, data_dir)


def stream_live_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores, segments and actions as of the latest batch, without waiting for the next full refresh."""
    return _run_feed_job(LiveSegments, spark, data_dir)


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily sales by country, with subtotals for late-arriving lines."""
    return _run_feed_job(DailyCountryRevenue, spark, data_dir)


def stream_sliding_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day sliding return rate, an early warning that the scores do not capture."""
    return _run_feed_job(SlidingReturnRate, spark, data_dir)


def stream_purchase_occasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases, since several invoices in one occasion overstate frequency."""
    return _run_feed_job(PurchaseOccasions, spark, data_dir)


def stream_win_back_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk or lost customers who have purchased again, with their spend since then."""
    return _run_feed_job(WinBackAlerts, spark, data_dir)


def stream_tier_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that moved a customer into a higher revenue tier, so the customer can be thanked."""
    return _run_feed_job(TierCrossings, spark, data_dir)


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inactivity period that reached 90 days during the feed, with its end time, if any."""
    return _run_feed_job(LapseAlerts, spark, data_dir)


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases reversed within a day, which are mostly data entry errors and should not raise a score."""
    return _run_feed_job(QuickCancellations, spark, data_dir)


def _run_feed_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, new_run_folder(spark, "stream"))
    if isinstance(job, HistoryStreamJob):
        job.start_from(read_table(spark, data_dir, "invoice_lines"))
    return job.catch_up(replay_feed(spark, data_dir))
