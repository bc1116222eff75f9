"""Streaming ingestion and cleaning of the invoice feed and new CSV exports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.line_rules import CLEAN, CLEANING_RULES, cleaning_outcome
from lapsewatch.functions.money import line_amount
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.schemas import AMOUNT_TYPE, INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA
from lapsewatch.sources.batch_tables import BatchTable
from lapsewatch.sources.export_archive import export_name
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.sources.invoice_csv import (
    DATE_FORMAT,
    QUARANTINE,
    is_rejected,
    parse_files,
    quarantine,
)
from lapsewatch.streaming.job import StreamJob

# Maps each funnel counter to the outcome it counts.
_COUNTERS = {
    "rejected": "rejected",
    **{rule.failure: rule.failure for rule in CLEANING_RULES},
    "clean_lines": CLEAN,
}
_FUNNEL_COUNTS_SCHEMA = {
    "file_name": "string",
    "outcome": "string",
    "records": "bigint",
    "revenue": AMOUNT_TYPE,
}


class CleanIngest(StreamJob):
    """Deduplicates the feed and routes each line to the ``clean_lines`` or ``removed_lines`` table."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.clean_lines = BatchTable(
            spark,
            f"{location}/clean_lines",
            {**INVOICE_FEED_SCHEMA, "total_price": AMOUNT_TYPE},
        )
        self.removed_lines = BatchTable(
            spark,
            f"{location}/removed_lines",
            {**INVOICE_FEED_SCHEMA, "outcome": "string"},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_feed(stream, "posted_at", *INVOICE_LINES_SCHEMA).withColumn(
            "outcome", cleaning_outcome()
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        with _cached(rows):
            self.clean_lines.append(clean(rows), batch)
            self.removed_lines.append(rows.filter(F.col("outcome") != CLEAN), batch)

    def result(self) -> DataFrame:
        clean_lines = self.clean_lines.read().withColumn("outcome", F.lit(CLEAN))
        lines = clean_lines.unionByName(
            self.removed_lines.read(), allowMissingColumns=True
        )
        return lines.select(
            "line_id",
            "outcome",
            "invoice_no",
            "invoice_date",
            "customer_id",
            "total_price",
        )


class ExportFunnel(StreamJob):
    """Ingests each CSV file from ``watch_text_lines`` once, and counts records by export and outcome."""

    def __init__(
        self, spark: SparkSession, location: str, date_format: str = DATE_FORMAT
    ):
        super().__init__(spark, location)
        self.date_format = date_format
        self.clean_lines = BatchTable(
            spark,
            f"{location}/clean_lines",
            {**INVOICE_LINES_SCHEMA, "total_price": AMOUNT_TYPE},
        )
        self.quarantine = BatchTable(spark, f"{location}/quarantine", QUARANTINE)
        self.counts = BatchTable(spark, f"{location}/funnel", _FUNNEL_COUNTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, rows: DataFrame, batch: int) -> None:
        with _cached(parse_files(rows, self.date_format)) as records:
            accepted_records = records.filter(~is_rejected())
            self.clean_lines.append(clean(accepted_records), batch)
            rejected_records = self.quarantine.append(quarantine(records), batch)
            outcomes = accepted_records.select(
                "file_path",
                cleaning_outcome().alias("outcome"),
                line_amount().alias("amount"),
            )
            counts = (
                outcomes.union(
                    rejected_records.select("file_path", F.lit("rejected"), F.lit(None))
                )
                .groupBy("file_path", "outcome")
                .agg(F.count("*").alias("records"), F.sum("amount").alias("revenue"))
            )
            self.counts.append(
                counts.withColumn("file_name", export_name(F.col("file_path"))), batch
            )

    def result(self) -> DataFrame:
        outcome = F.col("outcome")
        return (
            self.counts.read()
            .groupBy("file_name")
            .agg(
                F.sum("records").alias("records"),
                *(
                    total("records", outcome == outcome_value).alias(name)
                    for name, outcome_value in _COUNTERS.items()
                ),
                total("revenue", outcome == CLEAN).alias("clean_revenue"),
            )
        )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple tables."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
