"""Customer RFM metrics and their distributions."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import ColumnOrName, divide_and_round
from lapsewatch.functions.money import round_to_pennies
from lapsewatch.functions.periods import DAY, full_periods_between
from lapsewatch.operators.distributions import (
    QUARTILES,
    interpolated_quantile,
    summary_statistics,
    value_at,
    value_distribution,
)
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import join_summary
from lapsewatch.operators.order_statistics import rank_at_or_below
from lapsewatch.operators.running import with_row_number
from lapsewatch.schemas import METRICS, MONEY_TYPE, MAX_SCORE

QUINTILE_LEVELS = tuple(Fraction(edge, MAX_SCORE) for edge in range(MAX_SCORE + 1))


def customer_totals(clean_lines: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's last purchase time, distinct invoice count and unrounded revenue.

    The distinct count makes Spark shuffle by customer and invoice first, which also mitigates skew
    by spreading a marketplace customer's lines across all tasks.
    """
    return clean_lines.groupBy(*groups, "customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )


def filter_scorable(totals: DataFrame) -> DataFrame:
    """Keep customers with a dated purchase, since recency is undefined without one."""
    return totals.filter(F.col("last_purchase").isNotNull())


def get_snapshot_time(latest_purchase: Column) -> Column:
    """Return the reference time for recency: 24 hours after the latest purchase across all customers."""
    return latest_purchase + DAY


def recency(last_purchase: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods from the last purchase to ``snapshot_at`` (always at least 1)."""
    return full_periods_between(last_purchase, "snapshot_at")


def compute_rfm_metrics(totals: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer in ``totals``."""
    totals = materialize(totals)
    snapshot = totals.agg(
        get_snapshot_time(F.max("last_purchase")).alias("snapshot_at")
    )
    metrics = join_summary(totals, snapshot).withColumn(
        "recency", recency("last_purchase")
    )
    return metrics.select("customer_id", "last_purchase", "snapshot_at", *METRICS)


def rank_customers(totals: DataFrame) -> DataFrame:
    """Rank scorable customers in ascending order by frequency and by revenue, breaking ties by lowest customer ID."""
    ranked = filter_scorable(totals).select("customer_id", "frequency", "monetary")
    for metric in ("frequency", "monetary"):
        ranked = with_row_number(ranked, [metric, "customer_id"], f"{metric}_rank")
    return ranked


def compute_quintile_edges(metrics: DataFrame) -> DataFrame:
    """Compute each metric's six interpolated quintile edges with cumulative customer counts, flagging duplicate edges."""
    edges = [
        F.struct(
            F.lit(edge_no).alias("edge_no"),
            interpolated_quantile(level).alias("edge"),
            value_at(rank_at_or_below(level, F.col("up_to_overall")), "up_to").alias(
                "customers_up_to"
            ),
        )
        for edge_no, level in enumerate(QUINTILE_LEVELS)
    ]
    distribution = value_distribution(filter_scorable(metrics), METRICS)
    edges_by_metric = distribution.groupBy("column_name").agg(
        F.array(*edges).alias("edges")
    )
    previous_edge = F.lag("edge").over(Window.partitionBy("metric").orderBy("edge_no"))
    return edges_by_metric.select(
        F.col("column_name").alias("metric"), F.inline("edges")
    ).select(
        "metric",
        "edge_no",
        F.col("edge").cast("double").alias("edge_value"),
        "customers_up_to",
        F.col("edge").eqNullSafe(previous_edge).alias("coincides"),
    )


def describe_metrics(metrics: DataFrame) -> DataFrame:
    """Compute each metric's count, mean, standard deviation, min, max and exact quartiles, to two decimal places."""
    stat_columns = {
        "mean_value": divide_and_round("value_sum", "value_count", 2, half_even=True),
        # Cast to nine decimal places to remove the square root's floating-point error, so exact ties round correctly.
        "std_value": round_to_pennies(F.col("std_value").cast("decimal(38,9)")),
        **{
            name: round_to_pennies(name)
            for name in ("min_value", *QUARTILES, "max_value")
        },
    }
    return summary_statistics(filter_scorable(metrics), METRICS).select(
        F.col("column_name").alias("metric"),
        F.col("value_count").alias("customers"),
        *(column.cast(MONEY_TYPE).alias(name) for name, column in stat_columns.items()),
    )
