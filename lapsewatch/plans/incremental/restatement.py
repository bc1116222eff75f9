"""Restatement of monthly revenue for late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.plans.exploration.trends import aggregate_monthly_sales
from lapsewatch.schemas import AMOUNT_TYPE
from lapsewatch.sources.batch_tables import INITIAL_BATCH, KeyedTable
from lapsewatch.sources.feed import deduplicate_feed

MONTHLY_REVENUE_SCHEMA = {
    "year_month": "string",
    "revenue_before": AMOUNT_TYPE,
    "added_lines": "bigint",
    "revenue_after": AMOUNT_TYPE,
    "status": "string",
}


class RevenueLedger:
    """Ledger of originally reported and restated revenue by month of sale."""

    def __init__(self, spark: SparkSession, location: str):
        self.months = KeyedTable(
            spark, location, MONTHLY_REVENUE_SCHEMA, key=["year_month"]
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the ledger with historical monthly revenue. No-op if it is already initialized."""
        if not self.months.batches():
            closed_months = aggregate_monthly_sales(history).selectExpr(
                "year_month",
                "revenue AS revenue_before",
                "0 AS added_lines",
                "revenue AS revenue_after",
                "'unchanged' AS status",
            )
            self.months.upsert(closed_months, INITIAL_BATCH)

    def restate(self, feed: DataFrame) -> DataFrame:
        """Upsert the months that have sales in the feed and return the ledger.

        ``feed`` must contain the full feed from its start. Its revenue is added to the originally
        reported amount, never to an earlier restatement, so the operation is idempotent.
        """
        feed_sales = aggregate_monthly_sales(
            deduplicate_feed(feed, "invoice_date", "quantity", "unit_price")
        )
        affected_months = feed_sales.join(self.months.read(), "year_month", "left")
        original_revenue = F.coalesce("revenue_before", F.lit(0))
        restated_months = affected_months.select(
            "year_month",
            original_revenue.alias("revenue_before"),
            F.col("line_count").alias("added_lines"),
            (original_revenue + F.col("revenue")).alias("revenue_after"),
            F.when(original_revenue == 0, "new").otherwise("restated").alias("status"),
        )
        self.months.upsert(
            restated_months, max(self.months.batches(), default=INITIAL_BATCH) + 1
        )
        return self.months.read()
