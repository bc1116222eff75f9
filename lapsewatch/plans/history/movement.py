"""Segment transition analysis and backtesting of segments as predictors of customer lapse."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, total
from lapsewatch.functions.money import sum_money
from lapsewatch.functions.periods import DAY
from lapsewatch.functions.segment_rules import LAPSE_DAYS, build_label_columns
from lapsewatch.plans.cleaning.lines import (
    get_latest_purchase_time,
    get_dated_purchases,
)
from lapsewatch.plans.scoring.scores import score_totals

UNSCORED = "Unscored"


def compute_segment_migration(
    old_scores: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Aggregate customers and revenue by old and new segment. Customers missing from a run are ``Unscored``."""
    segment = build_label_columns()["segment"]
    old_segments = old_scores.select(
        "customer_id",
        segment.alias("from_segment"),
        F.col("monetary").alias("old_revenue"),
    )
    new_segments = new_scores.select(
        "customer_id",
        segment.alias("to_segment"),
        F.col("monetary").alias("new_revenue"),
    )
    segment_columns = ["from_segment", "to_segment"]
    return (
        old_segments.join(new_segments, "customer_id", "full")
        .fillna(UNSCORED, segment_columns)
        .groupBy(*segment_columns)
        .agg(
            F.count("*").alias("customers"),
            sum_money("old_revenue").alias("old_revenue"),
            sum_money("new_revenue").alias("new_revenue"),
        )
    )


def compute_segment_spells(history: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive months in the same segment into one row (gaps and islands)."""
    customer_window = _customer_history_window()
    flagged_history = history.withColumns(
        {
            "segment_before": F.lag("segment").over(customer_window),
            "is_last": F.lead("score_month").over(customer_window).isNull(),
        }
    )
    is_spell_start = ~F.col("segment").eqNullSafe(F.col("segment_before"))
    return (
        flagged_history.withColumn(
            "from_month",
            F.max(F.when(is_spell_start, F.col("score_month"))).over(customer_window),
        )
        .groupBy("customer_id", "from_month")
        .agg(
            F.max("score_month").alias("to_month"),
            F.count("*").cast("int").alias("month_count"),
            F.max("segment").alias("segment"),
            F.max(F.when(is_spell_start, F.col("segment_before"))).alias(
                "previous_segment"
            ),
            F.bool_or("is_last").alias("is_current"),
        )
    )


def compute_monthly_transitions(history: DataFrame) -> DataFrame:
    """Return the next segment and revenue gain for each history row. Both are null in the customer's last month."""
    return history.select(
        "customer_id",
        F.col("segment").alias("from_segment"),
        F.lead("segment").over(_customer_history_window()).alias("to_segment"),
        (F.lead("monetary").over(_customer_history_window()) - F.col("monetary")).alias(
            "gain"
        ),
    )


def compute_transition_rates(history: DataFrame) -> DataFrame:
    """Count month-to-month transitions per segment pair and compute their share of the source segment's total."""
    transitions = compute_monthly_transitions(history).filter(
        F.col("to_segment").isNotNull()
    )
    transition_counts = transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("moves"), F.count_distinct("customer_id").alias("customers")
    )
    return transition_counts.withColumn(
        "rate",
        safe_divide("moves", F.sum("moves").over(Window.partitionBy("from_segment"))),
    )


def backtest(lines: DataFrame, horizon_days: int = LAPSE_DAYS) -> DataFrame:
    """Segment customers as of ``horizon_days`` before the latest purchase and compute subsequent lapse rates."""
    in_observation_period = (
        F.col("invoice_date") <= get_latest_purchase_time(lines) - horizon_days * DAY
    )
    # Compute the outcome in the same aggregation as the metrics to avoid an extra scan and join.
    totals = (
        get_dated_purchases(lines)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(in_observation_period, F.col("invoice_date"))).alias(
                "last_purchase"
            ),
            F.count_distinct(F.when(in_observation_period, F.col("invoice_no"))).alias(
                "frequency"
            ),
            total("total_price", in_observation_period).alias("monetary"),
            total("total_price", ~in_observation_period).alias("later_revenue"),
        )
    )
    outcomes = (
        score_totals(totals)
        .groupBy(build_label_columns()["segment"].alias("segment"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("later_revenue") == 0).alias("lapsed"),
            F.sum("later_revenue").alias("later_revenue"),
        )
    )
    global_window = Window.partitionBy()
    lapse_rate = safe_divide("lapsed", "customers")
    lift = safe_divide(
        lapse_rate,
        safe_divide(
            F.sum("lapsed").over(global_window), F.sum("customers").over(global_window)
        ),
    )
    segment_metrics = outcomes.withColumns({"lapse_rate": lapse_rate, "lift": lift})
    return segment_metrics.select(
        "segment", "customers", "lapsed", "lapse_rate", "lift", "later_revenue"
    )


def _customer_history_window() -> WindowSpec:
    """Return a per-customer window ordered by month. Partitions hold one row per month regardless of purchase volume."""
    return Window.partitionBy("customer_id").orderBy("score_month")
