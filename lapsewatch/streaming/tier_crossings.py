"""Detect when a customer's cumulative revenue reaches a higher tier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.money import round_to_pennies
from lapsewatch.functions.segment_rules import TIER_THRESHOLDS, TOP_TIER, revenue_tier
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.operators.ranges import ID_BUCKET_WIDTH, find_covering_ranges
from lapsewatch.operators.running import with_running_totals
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.value.spending import aggregate_customer_spend
from lapsewatch.schemas import AMOUNT_TYPE
from lapsewatch.sources.batch_tables import (
    INITIAL_BATCH,
    BatchTable,
    KeyedTable,
    SortedLog,
)
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.streaming.job import HistoryStreamJob

TIER_CROSSINGS_SCHEMA = {
    "customer_id": "bigint",
    "revenue_tier": "string",
    "line_id": "bigint",
    "posted_at": "timestamp_ntz",
    "running_total": AMOUNT_TYPE,
}
_LINES_SCHEMA = {
    "line_id": "bigint",
    "customer_id": "bigint",
    "posted_at": "timestamp_ntz",
    "total_price": AMOUNT_TYPE,
}


class TierCrossings(HistoryStreamJob):
    """Finds the first line, in posting order, at which each customer reaches each tier.

    Lines arrive out of order, so a crossing can later move to an earlier line. It never
    moves to a later one, so lines posted after a customer has reached the top tier are not stored.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.opening = BatchTable(
            spark,
            f"{location}/opening",
            {"customer_id": "bigint", "monetary": AMOUNT_TYPE},
        )
        self.lines = SortedLog(
            spark, f"{location}/lines", _LINES_SCHEMA, sort_by="customer_id"
        )
        self.crossings = KeyedTable(
            spark,
            f"{location}/crossings",
            TIER_CROSSINGS_SCHEMA,
            key=["customer_id", "revenue_tier"],
        )

    def start_from(self, history: DataFrame) -> None:
        if not self.opening.batches():
            self.opening.replace(
                aggregate_customer_spend(clean(history)).sortWithinPartitions(
                    "customer_id"
                ),
                INITIAL_BATCH,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_feed(
            clean(stream), "customer_id", "posted_at", "total_price"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = materialize(batch_df)
        range_filter = find_covering_ranges(
            new_lines, "customer_id", ID_BUCKET_WIDTH
        ).contain("customer_id")
        customer_lookup = SkewAwareLookup(
            self._still_climbing(new_lines, range_filter, batch_id), "customer_id"
        )
        self.lines.append(
            customer_lookup.join(new_lines).filter(_before_top_tier("posted_at")),
            batch_id,
        )
        customer_lines = customer_lookup.join(
            self.lines.read(batch_id).filter(range_filter)
        ).filter(_before_top_tier("posted_at"))
        customer_lines = with_running_totals(
            customer_lines,
            {"spent": "total_price"},
            ["posted_at", "line_id"],
            ["customer_id"],
        )

        total_after = F.col("opening_total") + F.col("spent")
        total_before = total_after - F.col("total_price")
        crossed_tiers = [
            F.when(
                (round_to_pennies(total_before) < threshold)
                & (round_to_pennies(total_after) >= threshold),
                tier,
            )
            for tier, threshold in TIER_THRESHOLDS.items()
        ]
        crossings = customer_lines.select(
            "*",
            total_after.alias("running_total"),
            F.explode(F.array(*crossed_tiers)).alias("revenue_tier"),
        )
        self.crossings.upsert(
            crossings.filter(F.col("revenue_tier").isNotNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.crossings.read()

    def _still_climbing(
        self, new_lines: DataFrame, range_filter: Column, batch_id: int
    ) -> DataFrame:
        """Return the batch's customers who had not reached the top tier when their earliest new line was posted."""
        customer_ids = new_lines.select("customer_id").distinct()
        opening_totals = (
            self.opening.read(INITIAL_BATCH)
            .filter(range_filter)
            .join(customer_ids, "customer_id", "left_semi")
        )
        top_tier_crossings = self.crossings.read(
            batch_id - 1, matching=customer_ids, where=range_filter
        ).filter(F.col("revenue_tier") == TOP_TIER)
        customers = (
            new_lines.unionByName(opening_totals, allowMissingColumns=True)
            .unionByName(
                top_tier_crossings.selectExpr("customer_id", "posted_at AS topped_at"),
                allowMissingColumns=True,
            )
            .groupBy("customer_id")
            .agg(
                F.min("posted_at").alias("earliest"),
                F.coalesce(F.max("monetary"), F.lit(0)).alias("opening_total"),
                F.max("topped_at").alias("topped_at"),
            )
        )
        is_below_top_tier = (
            revenue_tier("opening_total") != TOP_TIER
        ) & _before_top_tier("earliest")
        return customers.filter(is_below_top_tier).drop("earliest")


def _before_top_tier(timestamp_col: str) -> Column:
    return F.col("topped_at").isNull() | (F.col(timestamp_col) <= F.col("topped_at"))
