"""Detection of purchases that are fully cancelled shortly after they were made."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.line_rules import is_cancellation, is_purchase
from lapsewatch.functions.periods import DAY, day_number, full_periods_between
from lapsewatch.operators.as_of import join_latest_event
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.operators.ranges import find_covering_ranges
from lapsewatch.schemas import AMOUNT_TYPE, INVOICE_FEED_SCHEMA
from lapsewatch.sources.batch_tables import KeyedTable, SortedLog
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.streaming.job import StreamJob

QUICK_CANCELLATIONS_SCHEMA = {
    "cancel_line_id": "bigint",
    "purchase_line_id": "bigint",
    "customer_id": "bigint",
    "stock_code": "string",
    "amount": AMOUNT_TYPE,
    "minutes_between": "bigint",
}

_MATCHED_COLUMNS = ("customer_id", "stock_code", "unit_price", "invoice_date")
_LINES_SCHEMA = {
    **{name: INVOICE_FEED_SCHEMA[name] for name in ("line_id", *_MATCHED_COLUMNS)},
    "units": "bigint",
    "cancels": "boolean",
    "day": "int",
}
_MATCH_KEY = ["customer_id", "stock_code", "unit_price", "units"]


class QuickCancellations(StreamJob):
    """Pairs each cancellation with the latest matching purchase made at most ``max_delay`` before it.

    Either line may arrive first, and a late purchase may be a better match than the stored one.
    A stream-stream join would emit every matching pair; an as-of join over the join keys in the
    batch finds the best match directly. Only the batch's days and their neighbouring days are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, location)
        self.within = max_delay
        self.lines = SortedLog(spark, f"{location}/lines", _LINES_SCHEMA, sort_by="day")
        self.matches = KeyedTable(
            spark,
            f"{location}/matches",
            QUICK_CANCELLATIONS_SCHEMA,
            key=["cancel_line_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible_lines = stream.filter(is_purchase() | is_cancellation()).dropna(
            subset=_MATCHED_COLUMNS
        )
        quantity = F.col("quantity").cast("bigint")
        units = F.abs(quantity).alias("units")
        cancel_flag = (quantity < 0).alias("cancels")
        return deduplicate_feed(eligible_lines, *_MATCHED_COLUMNS, units, cancel_flag)

    def apply(self, rows: DataFrame, batch: int) -> None:
        event_time = F.col("invoice_date")
        new_lines = self.lines.append(
            rows.withColumn("day", day_number(event_time)), batch
        )
        day_ranges = find_covering_ranges(new_lines, "day")
        window_days = math.ceil(self.within / DAY)
        lines = self.lines.read(batch)
        cancellations = lines.filter(
            F.col("cancels") & day_ranges.widened(0, window_days).contain("day")
        )
        purchases = lines.filter(
            ~F.col("cancels")
            & day_ranges.widened(window_days, window_days).contain("day")
        )

        affected_keys = (
            cancellations.select(*_MATCH_KEY)
            .distinct()
            .join(new_lines.select(*_MATCH_KEY).distinct(), _MATCH_KEY, "left_semi")
        )
        key_lookup = SkewAwareLookup(affected_keys, *_MATCH_KEY)
        cancellations = key_lookup.join(cancellations, "left_semi")
        candidates = (
            key_lookup.join(purchases, "left_semi")
            .groupBy(*_MATCH_KEY, event_time)
            .agg(F.max("line_id").alias("line_id"))
        )
        purchased_at = F.col("event.invoice_date")
        latest_matches = join_latest_event(
            cancellations, candidates, _MATCH_KEY, "invoice_date", "line_id"
        )
        matches = latest_matches.filter(event_time <= purchased_at + self.within)
        derived_columns = {
            "cancel_line_id": F.col("line_id"),
            "purchase_line_id": F.col("event.line_id"),
            "amount": F.col("units") * F.col("unit_price"),
            "minutes_between": full_periods_between(
                purchased_at, event_time, timedelta(minutes=1)
            ),
        }
        self.matches.upsert(matches.withColumns(derived_columns), batch)

    def result(self) -> DataFrame:
        return self.matches.read()
