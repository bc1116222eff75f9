"""Revenue aggregated by event time. Totals live in Spark's state store, and each batch upserts those that changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, total
from lapsewatch.functions.line_rules import is_return, is_sale
from lapsewatch.functions.money import line_amount
from lapsewatch.plans.cleaning.lines import sales
from lapsewatch.schemas import AMOUNT_TYPE
from lapsewatch.sources.batch_tables import KeyedTable
from lapsewatch.sources.feed import LATE_AFTER, deduplicate_feed
from lapsewatch.streaming.job import StreamJob

DAILY_REVENUE_SCHEMA = {
    "trade_day": "date",
    "country": "string",
    "line_count": "bigint",
    "revenue": AMOUNT_TYPE,
    "late_lines": "bigint",
    "late_revenue": AMOUNT_TYPE,
}
RETURN_RATES_SCHEMA = {
    "window_start": "date",
    "sales_revenue": AMOUNT_TYPE,
    "returned_value": AMOUNT_TYPE,
    "return_rate": "double",
}


class DailyCountryRevenue(StreamJob):
    """Aggregates sales by day and country, with subtotals for lines that were posted late."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, late_after: timedelta = LATE_AFTER
    ):
        super().__init__(spark, location)
        self.late_after = late_after
        self.days = KeyedTable(
            spark,
            f"{location}/days",
            DAILY_REVENUE_SCHEMA,
            key=["trade_day", "country"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = deduplicate_feed(
            sales(stream).dropna(subset=["invoice_date", "country"]),
            F.to_date("invoice_date").alias("trade_day"),
            "country",
            "total_price",
            (F.col("posted_at") > F.col("invoice_date") + self.late_after).alias(
                "is_late"
            ),
        )
        return lines.groupBy(*self.days.key).agg(
            F.count("*").alias("line_count"),
            F.sum("total_price").alias("revenue"),
            F.count_if("is_late").alias("late_lines"),
            total("total_price", F.col("is_late")).alias("late_revenue"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class SlidingReturnRate(StreamJob):
    """Computes the ratio of returned value to sales over sliding windows of ``days`` days, starting each midnight."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, days: int = 7):
        super().__init__(spark, location)
        self.days = days
        self.windows = KeyedTable(
            spark, f"{location}/windows", RETURN_RATES_SCHEMA, key=["window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sales_and_returns = stream.filter(
            F.col("invoice_date").isNotNull() & (is_sale() | is_return())
        )
        amount = F.col("amount")
        window_totals = (
            deduplicate_feed(
                sales_and_returns, "invoice_date", line_amount().alias("amount")
            )
            .groupBy(F.window("invoice_date", f"{self.days} days", "1 day"))
            .agg(
                total(amount, amount > 0).alias("sales_revenue"),
                total(-amount, amount < 0).alias("returned_value"),
            )
        )
        return window_totals.withColumns(
            {
                "window_start": F.to_date("window.start"),
                "return_rate": safe_divide("returned_value", "sales_revenue"),
            }
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
