"""Run the jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.catalog import discover_queries
from lapsewatch.functions.periods import moment
from lapsewatch.functions.segment_rules import TIER_THRESHOLDS, RuleSet
from lapsewatch.plans.exploration.report import build_exploration_report
from lapsewatch.plans.history.backfill import backfill_history
from lapsewatch.plans.incremental.metrics_store import MetricsStore, merge_feed_by_month
from lapsewatch.plans.incremental.restatement import RevenueLedger
from lapsewatch.plans.ingest.refresh import full_refresh
from lapsewatch.plans.reporting.dashboard import refresh_dashboard
from lapsewatch.plans.reporting.reports import stakes
from lapsewatch.plans.reporting.slicers import SlicerSelection
from lapsewatch.schemas import INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA, to_ddl
from lapsewatch.session import build_session
from lapsewatch.sources.database import ScoreDatabase
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.feed import watch_feed
from lapsewatch.sources.invoice_csv import DATE_FORMAT, watch_text_lines
from lapsewatch.sources.warehouse import SCORE_TABLE, SEGMENT_VIEW, Warehouse
from lapsewatch.streaming.alerts import LapseAlerts, WinBackAlerts
from lapsewatch.streaming.cancellations import QuickCancellations
from lapsewatch.streaming.ingest import CleanIngest, ExportFunnel
from lapsewatch.streaming.job import HistoryStreamJob
from lapsewatch.streaming.live_segments import LiveSegments
from lapsewatch.streaming.occasions import PurchaseOccasions
from lapsewatch.streaming.revenue import DailyCountryRevenue, SlidingReturnRate
from lapsewatch.streaming.tier_crossings import TierCrossings

DEFAULT_DATABASE = "retention"

STREAM_JOBS = {
    "clean-ingest": CleanIngest,
    "export-funnel": ExportFunnel,
    "live-segments": LiveSegments,
    "daily-revenue": DailyCountryRevenue,
    "return-rate": SlidingReturnRate,
    "occasions": PurchaseOccasions,
    "quick-cancellations": QuickCancellations,
    "tier-crossings": TierCrossings,
    "lapse-alerts": LapseAlerts,
    "win-back-alerts": WinBackAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(options.master, spark_conf)
    options.run(spark, options).show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    return (
        OutputFolder(spark, options.output).replace(options.name, result)
        if options.output
        else result
    )


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile raw CSV exports."""
    return build_exploration_report(
        options.input, OutputFolder(spark, options.report), options.date_format
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score raw CSV exports, and publish the audit copy, the score table and the segment view."""
    warehouse = Warehouse(spark, options.database, options.warehouse, options.table)
    scores = full_refresh(
        options.input,
        OutputFolder(spark, options.audit),
        warehouse,
        options.date_format,
    )
    rules = RuleSet(tier_floors=dict(zip(TIER_THRESHOLDS, options.tier_floors)))
    warehouse.publish_view(rules)
    if options.jdbc:
        database = ScoreDatabase.from_settings(spark, options.table)
        database.replace_scores(scores)
        database.publish_view(rules)
    return stakes(warehouse.segments()).orderBy("segment_priority")


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the dashboard's datasets from the segment view."""
    selection = SlicerSelection(options.segment, options.tier)
    return refresh_dashboard(
        spark.table(options.view), OutputFolder(spark, options.output), selection
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the missing months to the score history, and redo those whose lines have changed."""
    return backfill_history(
        _read_invoice_lines(spark, options.lines),
        OutputFolder(spark, options.output),
        options.rerun,
    )


def _run_merge_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring the stored customer totals and monthly revenue up to date with the feed's completed months."""
    history = _read_invoice_lines(spark, options.history)
    feed = spark.read.schema(to_ddl(INVOICE_FEED_SCHEMA)).parquet(options.feed)
    feed = feed.filter(
        feed.posted_at < moment(datetime.strptime(options.open_month, "%Y-%m"))
    )
    store = MetricsStore(spark, f"{options.location}/customers")
    store.start_from(history)
    merge_feed_by_month(store, feed)
    ledger = RevenueLedger(spark, f"{options.location}/revenue")
    ledger.start_from(history)
    return ledger.restate(feed).orderBy("year_month", ascending=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on a folder of feed files, or of CSV exports for export-funnel."""
    job_cls = STREAM_JOBS[options.job]
    job = (
        job_cls(spark, options.location, options.date_format)
        if job_cls is ExportFunnel
        else job_cls(spark, options.location)
    )
    if isinstance(job, HistoryStreamJob):
        if options.history is None:
            raise SystemExit(f"{options.job} needs --history.")
        job.start_from(_read_invoice_lines(spark, options.history))
    read_stream = watch_text_lines if isinstance(job, ExportFunnel) else watch_feed
    job.start(
        read_stream(spark, options.input, options.files_per_batch), options.interval
    ).awaitTermination()
    return job.result()


def _read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(INVOICE_LINES_SCHEMA)).parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Customer retention analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--quiet",
        action="store_true",
        help="skip the diagnostic log and the passes that it costs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="folder in which to store the result")

    explore = add_command("explore", _run_explore)
    explore.add_argument("input", help="CSV file or folder")
    explore.add_argument("report", help="folder for the report's datasets")

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument("input", help="CSV file or folder")
    refresh.add_argument(
        "audit", help="folder for the audit copy, the typed lines and the quarantine"
    )
    refresh.add_argument("warehouse", help="folder for the score table's files")
    refresh.add_argument("--database", default=DEFAULT_DATABASE)
    refresh.add_argument("--table", default=SCORE_TABLE)
    refresh.add_argument(
        "--tier-floors",
        nargs=2,
        type=Decimal,
        default=TIER_THRESHOLDS.values(),
        metavar=("HIGH", "MID"),
    )
    refresh.add_argument(
        "--jdbc",
        action="store_true",
        help="also publish table and view in the relational database",
    )

    dashboard = add_command("dashboard", _run_dashboard)
    dashboard.add_argument("output")
    dashboard.add_argument("--view", default=f"{DEFAULT_DATABASE}.{SEGMENT_VIEW}")
    dashboard.add_argument("--segment", action="append", default=[])
    dashboard.add_argument("--tier", action="append", default=[])

    backfill = add_command("backfill", _run_backfill)
    backfill.add_argument("lines", help="Parquet invoice lines")
    backfill.add_argument("output")
    backfill.add_argument(
        "--rerun",
        action="append",
        default=[],
        metavar="YYYY-MM",
        help="month to write again",
    )

    merge_feed = add_command("merge-feed", _run_merge_feed)
    merge_feed.add_argument(
        "history", help="Parquet invoice lines that precede the feed"
    )
    merge_feed.add_argument("feed", help="Parquet feed, from its start")
    merge_feed.add_argument("location", help="folder for the stored tables")
    merge_feed.add_argument(
        "open_month",
        metavar="YYYY-MM",
        help="first month in which lines are still being posted",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("input", help="folder in which files arrive")
    stream.add_argument("location", help="folder for the job's checkpoint and tables")
    stream.add_argument("--history", help="Parquet invoice lines that precede the feed")
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    for csv_command in (explore, refresh, stream):
        csv_command.add_argument(
            "--date-format",
            default=DATE_FORMAT,
            help="of the CSV exports; default: %(default)s",
        )
    return parser
