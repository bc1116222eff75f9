"""Incremental queries over a data directory: ``invoice_lines`` holds the history and ``invoice_feed`` later arrivals."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.incremental.lateness import profile_daily_lateness
from lapsewatch.plans.incremental.metrics_store import MetricsStore, merge_feed_by_month
from lapsewatch.plans.incremental.restatement import RevenueLedger
from lapsewatch.sources.folders import new_run_folder
from lapsewatch.sources.tables import read_table


def incremental_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals after merging the feed in monthly batches, a cheaper alternative to a full refresh."""
    store = MetricsStore(spark, new_run_folder(spark, "customer_totals"))
    store.start_from(read_table(spark, data_dir, "invoice_lines"))
    return merge_feed_by_month(store, read_table(spark, data_dir, "invoice_feed"))


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue before and after applying the feed, flagging restated months."""
    ledger = RevenueLedger(spark, new_run_folder(spark, "monthly_revenue"))
    ledger.start_from(read_table(spark, data_dir, "invoice_lines"))
    return ledger.restate(read_table(spark, data_dir, "invoice_feed"))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's daily redeliveries and delays to help decide how long to wait before closing a period."""
    return profile_daily_lateness(read_table(spark, data_dir, "invoice_feed"))
