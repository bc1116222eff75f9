"""Retention by calendar day: purchase cadence, rolling activity and time to second purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.periods import day_number
from lapsewatch.functions.segment_rules import LAPSE_DAYS
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import join_summary
from lapsewatch.plans.cleaning.lines import get_dated_purchases


def aggregate_customer_days(lines: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by customer and ``day``, with an ``is_first`` flag and the ``gap`` to the next purchase day."""
    grouped = get_dated_purchases(lines).groupBy(
        "customer_id", day_number("invoice_date").alias("day")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return grouped.agg(F.sum("total_price").alias("revenue")).withColumns(
        {
            "is_first": F.lag("day").over(customer_window).isNull(),
            "gap": F.lead("day").over(customer_window) - F.col("day"),
        }
    )


def compute_purchase_cadence(
    lines: DataFrame, min_purchase_days: int = 3, overdue_multiplier: float = 2
) -> DataFrame:
    """Compute repeat customers' purchase gaps and flag those inactive for over ``overdue_multiplier`` times their median gap."""
    customer_stats = materialize(
        aggregate_customer_days(lines)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.max("day").alias("last_day"),
        )
    )
    inactive_days = F.col("today") - F.col("last_day")
    return (
        join_summary(
            customer_stats, customer_stats.agg(F.max("last_day").alias("today"))
        )
        .filter(F.col("purchase_days") >= min_purchase_days)
        .withColumns(
            {
                "silent_days": inactive_days,
                "overdue": inactive_days > overdue_multiplier * F.col("median_gap"),
            }
        )
        .drop("last_day", "today")
    )


def compute_rolling_activity(
    lines: DataFrame, window_days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute exact active and inactive customer counts per trading day over the trailing ``window_days`` days.

    Each purchase day starts an active interval that ends at the customer's next purchase or when the window expires.
    A customer's intervals never overlap, so the distinct count equals intervals started minus intervals ended.
    """
    active_intervals = (
        aggregate_customer_days(lines)
        .groupBy(
            "day", (F.col("day") + F.least("gap", F.lit(window_days))).alias("end_day")
        )
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("is_first").alias("newcomers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    deltas = active_intervals.selectExpr(
        "stack(2, day, buyers, buyers, newcomers, revenue, end_day, -buyers, 0L, 0L, NULL)"
        " AS (day, change, buyers, newcomers, revenue)"
    )
    daily_totals = deltas.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )

    day_window = Window.orderBy("day")
    active_count = F.sum("change").over(day_window)
    known_count = F.sum("newcomers").over(day_window)
    return daily_totals.select(
        F.date_from_unix_date("day").alias("trade_day"),
        "buyers",
        active_count.alias(f"active_{window_days}"),
        known_count.alias("known_customers"),
        (known_count - active_count).alias(f"inactive_{window_days}"),
        F.sum("revenue")
        .over(day_window.rangeBetween(1 - window_days, 0))
        .alias(f"revenue_{window_days}"),
    ).filter(F.col("buyers") > 0)


def compute_repurchase_survival_curve(lines: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of customers yet to repurchase, by days since first purchase."""
    is_first, gap = F.col("is_first"), F.col("gap")
    # Keep later purchase days without counting them, because the latest one defines the end of the observation period.
    first_purchases = (
        aggregate_customer_days(lines)
        .withColumn("gap", F.when(is_first, gap))
        .groupBy(gap, F.when(gap.isNull(), F.col("day")).alias("waiting_since"))
        .agg(F.count_if(is_first).alias("customers"))
        .withColumn("today", F.max("waiting_since").over(Window.partitionBy()))
        .withColumn(
            "wait_days", F.coalesce(gap, F.col("today") - F.col("waiting_since"))
        )
        .filter(F.col("customers") > 0)
    )
    event_table = first_purchases.groupBy("wait_days").agg(
        total("customers", gap.isNotNull()).alias("returned"),
        total("customers", gap.isNull()).alias("censored"),
    )
    risk_set_window = Window.orderBy(F.desc("wait_days"))
    event_table = event_table.withColumn(
        "waiting", F.sum(F.col("returned") + F.col("censored")).over(risk_set_window)
    )
    survival_probability = F.product(1 - F.col("returned") / F.col("waiting")).over(
        Window.orderBy("wait_days")
    )
    return event_table.select(
        "wait_days",
        "waiting",
        "returned",
        "censored",
        survival_probability.alias("not_back_share"),
    )
