"""Sessionize each customer's purchases into purchase occasions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.periods import time_bucket
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.operators.ranges import find_covering_ranges
from lapsewatch.plans.cleaning.lines import get_dated_purchases
from lapsewatch.schemas import AMOUNT_TYPE
from lapsewatch.sources.batch_tables import KeyedTable, SortedLog
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.streaming.job import StreamJob

_SPAN_SCHEMA = {
    "customer_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "line_count": "bigint",
}
OCCASIONS_SCHEMA = {**_SPAN_SCHEMA, "invoices": "bigint", "revenue": AMOUNT_TYPE}
_STORED_OCCASIONS_SCHEMA = {
    **OCCASIONS_SCHEMA,
    "first_slot": "bigint",
    "last_slot": "bigint",
}
_VISITS_SCHEMA = {
    **_SPAN_SCHEMA,
    "slot": "bigint",
    "invoice_no": "string",
    "revenue": AMOUNT_TYPE,
}

# A bulk upload can put most invoices into one customer's slot; salt the join key to spread that skew.
_NUM_SALT_BUCKETS = 1024
_SLOTS_PER_CELL = 48


class PurchaseOccasions(StreamJob):
    """Groups purchases at most ``gap`` apart into occasions; a late line can extend one or merge two.

    Spark's session windows need a watermark and cannot count distinct invoices. Instead, purchases
    are pre-aggregated into visits: one row per customer, invoice and time slot of length ``gap``. A slot
    cannot span two occasions, so only slots need to be sorted, and even a continuously active
    customer has few of them. Each batch recomputes only the occasions that it can affect,
    and reads only the stored slots near its own.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, location)
        self.gap = gap
        self.visits = SortedLog(
            spark, f"{location}/visits", _VISITS_SCHEMA, sort_by="slot"
        )
        key = ["customer_id", "started_at"]
        self.occasions = KeyedTable(
            spark,
            f"{location}/occasions",
            _STORED_OCCASIONS_SCHEMA,
            key,
            sort_by="last_slot",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_feed(
            get_dated_purchases(stream),
            "customer_id",
            "invoice_no",
            "invoice_date",
            "total_price",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = batch_df.groupBy(
            "customer_id",
            "invoice_no",
            time_bucket("invoice_date", self.gap).alias("slot"),
        ).agg(
            F.min("invoice_date").alias("started_at"),
            F.max("invoice_date").alias("ended_at"),
            F.count("*").alias("line_count"),
            F.sum("total_price").alias("revenue"),
        )
        updated_slots = self.visits.append(visits, batch_id).select(
            "customer_id", "slot"
        )
        affected_occasions = materialize(self._adjoining(updated_slots, batch_id))
        affected_slots = affected_occasions.select(
            "customer_id", F.explode(F.sequence("first_slot", "last_slot"))
        )
        slot_lookup = SkewAwareLookup(
            updated_slots.union(affected_slots).distinct(), "customer_id", "slot"
        )
        candidate_visits = self.visits.read(batch_id).filter(
            find_covering_ranges(slot_lookup.table, "slot", _SLOTS_PER_CELL).contain(
                "slot"
            )
        )
        self.occasions.upsert(
            self._group(slot_lookup.join(candidate_visits, "left_semi")),
            batch_id,
            withdrawing=affected_occasions,
        )

    def result(self) -> DataFrame:
        return self.occasions.read().select(*OCCASIONS_SCHEMA)

    def _adjoining(self, updated_slots: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored occasions that contain or are adjacent to an updated slot of the same customer."""
        # Occasions only ever grow, so this filter never matches an old version without the later ones.
        range_filter = (
            find_covering_ranges(updated_slots, "slot", _SLOTS_PER_CELL)
            .widened(1, 1)
            .overlap("first_slot", "last_slot")
        )
        padded_slots = F.explode(
            F.sequence(F.col("first_slot") - 1, F.col("last_slot") + 1)
        )
        stored_occasions = self.occasions.read(
            batch_id - 1, where=range_filter
        ).withColumn("slot", padded_slots)
        return (
            stored_occasions.join(
                updated_slots.distinct(), updated_slots.columns, "left_semi"
            )
            .drop("slot")
            .distinct()
        )

    def _group(self, visits: DataFrame) -> DataFrame:
        """Assign each slot to an occasion, join back to the visits, and aggregate them by occasion."""
        visits = visits.withColumn(
            "salt", F.pmod(F.xxhash64("invoice_no"), F.lit(_NUM_SALT_BUCKETS))
        )
        customer_window = Window.partitionBy("customer_id").orderBy("slot")
        is_within_gap = (
            F.col("started_at") <= F.lag("ended_at").over(customer_window) + self.gap
        )
        slots = (
            visits.groupBy("customer_id", "slot")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.collect_set("salt").alias("salts"),
            )
            .withColumn("opens", ~is_within_gap.eqNullSafe(True))
            .withColumn(
                "started_at",
                F.max(F.when(F.col("opens"), F.col("started_at"))).over(
                    customer_window
                ),
            )
            .select(
                "customer_id", "slot", F.explode("salts").alias("salt"), "started_at"
            )
        )
        return (
            visits.drop("started_at")
            .join(slots, ["customer_id", "slot", "salt"])
            .groupBy("customer_id", "started_at")
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("line_count").alias("line_count"),
                F.count_distinct("invoice_no").alias("invoices"),
                F.sum("revenue").alias("revenue"),
                F.min("slot").alias("first_slot"),
                F.max("slot").alias("last_slot"),
            )
        )
