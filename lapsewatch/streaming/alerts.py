"""Lapse alerts for inactive customers, and win-back alerts for at-risk or lost customers who return."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.periods import DAY, day_number, moment, time_bucket
from lapsewatch.functions.segment_rules import (
    AT_RISK_SEGMENTS,
    LAPSE_DAYS,
    build_label_columns,
)
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import broadcast_if_small
from lapsewatch.operators.ranges import ID_BUCKET_WIDTH, find_covering_ranges
from lapsewatch.plans.cleaning.lines import clean, get_dated_purchases
from lapsewatch.plans.scoring.metrics import customer_totals
from lapsewatch.plans.scoring.scores import score_totals
from lapsewatch.schemas import AMOUNT_TYPE, MONEY_TYPE
from lapsewatch.sources.batch_tables import (
    INITIAL_BATCH,
    BatchTable,
    KeyedTable,
    SortedLog,
)
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.streaming.job import HistoryStreamJob

WATCHED_SEGMENTS = (*AT_RISK_SEGMENTS, "Lost")

_WATCHED_SCHEMA = {
    "customer_id": "bigint",
    "segment": "string",
    "past_monetary": MONEY_TYPE,
}
WIN_BACK_ALERTS_SCHEMA = {
    **_WATCHED_SCHEMA,
    "returned_at": "timestamp_ntz",
    "recovered_revenue": AMOUNT_TYPE,
}

LAPSE_ALERTS_SCHEMA = {
    "customer_id": "bigint",
    "last_purchase": "timestamp_ntz",
    "lapsed_at": "timestamp_ntz",
    "returned_at": "timestamp_ntz",
}
_SPANS_SCHEMA = {
    "customer_id": "bigint",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
}
_LAST_DAYS_SCHEMA = {"customer_id": "bigint", "day": "int"}
_CLOCK_SCHEMA = dict.fromkeys(
    ("history_end", "previous_clock", "clock"), "timestamp_ntz"
)


class WinBackAlerts(HistoryStreamJob):
    """Maintains one alert per at-risk or lost customer who makes a purchase after the history ends."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.watched = BatchTable(
            spark,
            f"{location}/watched",
            {**_WATCHED_SCHEMA, "history_end": "timestamp_ntz"},
        )
        self.alerts = KeyedTable(
            spark, f"{location}/alerts", WIN_BACK_ALERTS_SCHEMA, key=["customer_id"]
        )

    def start_from(self, history: DataFrame) -> None:
        if not self.watched.batches():
            derived_columns = {
                "past_monetary": F.col("monetary"),
                "history_end": F.col("snapshot_at") - DAY,
                **build_label_columns(),
            }
            # Materialize first, or the filter would inline the scoring expressions into every segment rule.
            customers = materialize(
                score_totals(customer_totals(clean(history)))
            ).withColumns(derived_columns)
            self.watched.replace(
                customers.filter(F.col("segment").isin(*WATCHED_SEGMENTS)),
                INITIAL_BATCH,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        watched_row = self.watched.read().first()
        new_purchases = get_dated_purchases(stream).filter(
            F.col("invoice_date") > moment(watched_row and watched_row.history_end)
        )
        return (
            deduplicate_feed(
                new_purchases, "customer_id", "invoice_date", "total_price"
            )
            .groupBy("customer_id")
            .agg(
                F.min("invoice_date").alias("returned_at"),
                F.sum("total_price").alias("recovered_revenue"),
            )
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        # Join after aggregating to one row per customer, which avoids hot keys.
        self.alerts.upsert(rows.join(self.watched.read(), "customer_id"), batch)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LapseAlerts(HistoryStreamJob):
    """Maintains one alert per inactivity gap that crosses the ``days`` threshold after the history ends.

    The clock is the latest purchase time across all customers, so a customer can lapse without new events
    of their own. A new purchase closes the alert, and a late line inside the gap retracts it. No such gap fits
    within one time bucket of ``days`` days, so only each bucket's first and last purchase times are
    stored: a few rows per customer per year. These are sorted by customer; a second table, sorted
    by day, identifies the customers who have just crossed the threshold.
    """

    def __init__(self, spark: SparkSession, location: str, days: int = LAPSE_DAYS):
        super().__init__(spark, location)
        self.silence = days * DAY
        self.spans = SortedLog(
            spark,
            f"{location}/spans",
            _SPANS_SCHEMA,
            sort_by="customer_id",
            condense=self._per_slot,
        )
        self.last_days = SortedLog(
            spark, f"{location}/last_days", _LAST_DAYS_SCHEMA, sort_by="day"
        )
        self.clock = BatchTable(spark, f"{location}/clock", _CLOCK_SCHEMA)
        self.alerts = KeyedTable(
            spark,
            f"{location}/alerts",
            LAPSE_ALERTS_SCHEMA,
            key=["customer_id", "last_purchase"],
        )

    def start_from(self, history: DataFrame) -> None:
        if not self.clock.batches():
            # Only the last purchase matters: every earlier gap closed or lapsed before the history ended.
            last_purchases = (
                get_dated_purchases(history)
                .groupBy("customer_id")
                .agg(F.max("invoice_date").alias("last_at"))
            )
            spans = self._store(
                last_purchases.withColumn("first_at", F.col("last_at")), INITIAL_BATCH
            )
            self.clock.replace(
                spans.agg(*(F.max("last_at").alias(name) for name in _CLOCK_SCHEMA)),
                INITIAL_BATCH,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Duplicates cannot change a first or last purchase time, so no deduplication state is needed.
        return get_dated_purchases(stream).selectExpr(
            "customer_id", "invoice_date AS first_at", "invoice_date AS last_at"
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        new_spans = self._store(self._per_slot(rows), batch)
        history_end, previous_clock, clock = map(
            moment, self._advance_clock(new_spans, batch)
        )
        is_due = F.col("day").between(
            day_number(previous_clock - self.silence), day_number(clock - self.silence)
        )
        candidate_ids = new_spans.select("customer_id").union(
            self.last_days.read(batch).filter(is_due).select("customer_id")
        )
        affected_ids = broadcast_if_small(candidate_ids.distinct())
        id_range_filter = find_covering_ranges(
            affected_ids, "customer_id", ID_BUCKET_WIDTH
        ).contain("customer_id")

        lapsed_at = F.col("last_at") + self.silence
        returned_at = F.lead("first_at").over(
            Window.partitionBy("customer_id").orderBy("slot")
        )
        alerts = (
            self._per_slot(
                self.spans.read(batch)
                .filter(id_range_filter)
                .join(affected_ids, "customer_id", "left_semi")
            )
            .withColumns(
                {
                    "last_purchase": F.col("last_at"),
                    "lapsed_at": lapsed_at,
                    "returned_at": returned_at,
                }
            )
            .filter(F.col("lapsed_at") < F.coalesce("returned_at", clock))
            .filter(history_end.isNull() | (F.col("lapsed_at") > history_end))
        )
        self.alerts.upsert(
            alerts,
            batch,
            withdrawing=self.alerts.read(
                batch - 1, matching=affected_ids, where=id_range_filter
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, spans: DataFrame, batch: int) -> DataFrame:
        stored_spans = self.spans.append(spans, batch)
        self.last_days.append(
            stored_spans.withColumn("day", day_number("last_at")), batch
        )
        return stored_spans

    def _advance_clock(self, new_spans: DataFrame, batch: int) -> Row:
        timestamps = self.clock.read(batch - 1).unionByName(
            new_spans.select("last_at"), allowMissingColumns=True
        )
        new_clock = timestamps.agg(
            F.max("history_end"), F.max("clock"), F.max(F.greatest("clock", "last_at"))
        )
        return self.clock.replace(new_clock.toDF(*_CLOCK_SCHEMA), batch).first()

    def _per_slot(self, spans: DataFrame) -> DataFrame:
        grouped_spans = spans.groupBy(
            "customer_id", time_bucket("first_at", self.silence).alias("slot")
        )
        return grouped_spans.agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
