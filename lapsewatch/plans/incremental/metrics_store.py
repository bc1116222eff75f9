"""Incrementally update customer totals from the feed without rescanning historical lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.periods import month_number, month_text
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.ranges import ID_BUCKET_WIDTH, find_covering_ranges
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.schemas import AMOUNT_TYPE, INVOICE_FEED_SCHEMA
from lapsewatch.sources.batch_tables import INITIAL_BATCH, KeyedTable, SortedLog
from lapsewatch.sources.bucketed_table import BucketedTable
from lapsewatch.sources.feed import deduplicate_feed

# Columns the store requires from cleaned lines.
MERGED_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "total_price")

_INVOICE_KEY = ["customer_id", "invoice_no"]
_INVOICES_SCHEMA = {
    "customer_id": "bigint",
    "invoice_no": "string",
    "serial": "bigint",
    "last_purchase": "timestamp_ntz",
    "monetary": AMOUNT_TYPE,
}
_TOTALS_SCHEMA = {
    "customer_id": "bigint",
    "last_purchase": "timestamp_ntz",
    "frequency": "bigint",
    "monetary": AMOUNT_TYPE,
    "last_batch": "string",
}
_JOURNAL_SCHEMA = {
    **{
        name: INVOICE_FEED_SCHEMA[name]
        for name in ("line_id", "customer_id", "invoice_no", "invoice_date")
    },
    "total_price": AMOUNT_TYPE,
    "month": "int",
    "batch": "bigint",
}


class MetricsStore:
    """Persistent store of per-customer totals and their underlying invoices.

    Revenue and last purchase time can be merged directly with a batch's values. Frequency is a distinct
    count and an invoice may span batches, so the store tracks the invoices already counted. They are sorted
    by the numeric part of the invoice number, so each batch reads only the relevant ranges. Historical
    invoices are by far the largest set and are also bucketed to avoid shuffling them during a merge.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.history_invoices = BucketedTable(
            spark,
            f"{location}/history_invoices",
            _INVOICES_SCHEMA,
            _INVOICE_KEY,
            "serial",
        )
        self.merged_invoices = SortedLog(
            spark, f"{location}/merged_invoices", _INVOICES_SCHEMA, sort_by="serial"
        )
        self.totals = KeyedTable(
            spark, f"{location}/totals", _TOTALS_SCHEMA, key=["customer_id"]
        )
        self.journal = SortedLog(
            spark, f"{location}/journal", _JOURNAL_SCHEMA, sort_by="month"
        )

    def applied_batches(self) -> list[int]:
        """Return the IDs of the batches already applied to the totals."""
        return self.totals.batches()

    def start_from(self, history: DataFrame) -> None:
        """Initialize the totals from raw historical lines. No-op if the store is already initialized."""
        if not self.applied_batches():
            invoices = self.history_invoices.write_once(
                _aggregate_by_invoice(clean(history))
            )
            contributions = invoices.withColumn(
                "frequency", F.col("invoice_no").isNotNull().cast("int")
            )
            self.totals.upsert(
                _aggregate_by_customer(
                    contributions.withColumn("last_batch", F.lit(None))
                ),
                INITIAL_BATCH,
            )

    def merge(
        self, clean_lines: DataFrame, batch_id: int, batch_label: str | None = None
    ) -> None:
        """Upsert the totals of the customers in a batch. Idempotent for a given ``batch_id``."""
        batch_invoices = self.merged_invoices.append(
            _aggregate_by_invoice(clean_lines), batch_id
        )
        numbered_invoices = batch_invoices.filter(F.col("invoice_no").isNotNull())
        serial_range_filter = find_covering_ranges(
            numbered_invoices, "serial", ID_BUCKET_WIDTH
        ).contain("serial")
        customer_range_filter = find_covering_ranges(
            batch_invoices, "customer_id", ID_BUCKET_WIDTH
        ).contain("customer_id")

        # The batch has already been written to a table, so Spark knows its size and broadcasts it if it is small.
        history_matches, prior_batch_matches = (
            existing_invoices.filter(serial_range_filter).join(
                batch_invoices, _INVOICE_KEY, "left_semi"
            )
            for existing_invoices in (
                self.history_invoices.read(),
                self.merged_invoices.read(batch_id - 1),
            )
        )
        new_invoices = numbered_invoices.join(
            history_matches.union(prior_batch_matches), _INVOICE_KEY, "left_anti"
        )

        deltas = batch_invoices.withColumns(
            {"frequency": F.lit(0), "last_batch": F.lit(batch_label)}
        )
        contributions = (
            self.totals.read(
                batch_id - 1,
                matching=batch_invoices.select("customer_id").distinct(),
                where=customer_range_filter,
            )
            .unionByName(deltas, allowMissingColumns=True)
            .unionByName(
                new_invoices.select("customer_id", F.lit(1).alias("frequency")),
                allowMissingColumns=True,
            )
        )
        self.totals.upsert(_aggregate_by_customer(contributions), batch_id)


def merge_feed_by_month(store: MetricsStore, feed: DataFrame) -> DataFrame:
    """Merge unprocessed lines into the store, one batch per ``posted_at`` month, and return the totals.

    Each batch is first written to the journal, which acts as a write-ahead log. New lines for an already
    merged month go into an additional batch, and a feed with no new lines is a no-op.
    """
    batch_id = max(store.applied_batches(), default=INITIAL_BATCH) + 1
    if batch_id in store.journal.batches():
        uncommitted_lines = store.journal.read().filter(F.col("batch") == batch_id)
        store.merge(
            uncommitted_lines, batch_id, month_text(uncommitted_lines.first().month)
        )
        batch_id += 1

    # Redeliveries keep their posting time, so only the months present in the feed need checking for duplicates.
    feed = feed.withColumn("month", month_number("posted_at"))
    processed_ids = (
        store.journal.read()
        .filter(find_covering_ranges(feed, "month").contain("month"))
        .select("line_id")
    )
    new_lines = materialize(
        deduplicate_feed(clean(feed), *MERGED_COLUMNS, "month").join(
            processed_ids, "line_id", "left_anti"
        )
    )
    for batch_id, (month,) in enumerate(
        sorted(new_lines.select("month").distinct().collect()), start=batch_id
    ):
        batch_lines = new_lines.filter(F.col("month") == month).withColumn(
            "batch", F.lit(batch_id)
        )
        store.merge(
            store.journal.append(batch_lines, batch_id), batch_id, month_text(month)
        )
    return store.totals.read()


def _aggregate_by_invoice(clean_lines: DataFrame) -> DataFrame:
    invoices = clean_lines.groupBy(*_INVOICE_KEY).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_price").alias("monetary"),
    )
    digits = F.left(F.regexp_replace("invoice_no", r"\D+", ""), F.lit(18))
    return invoices.withColumn(
        "serial", F.coalesce(digits.try_cast("bigint"), F.lit(0))
    )


def _aggregate_by_customer(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
        F.max("last_batch").alias("last_batch"),
    )
