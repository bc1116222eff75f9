"""Delivery delay and redelivery metrics for the feed."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.periods import seconds_between
from lapsewatch.operators.distributions import value_at
from lapsewatch.operators.order_statistics import nearest_rank
from lapsewatch.operators.running import with_running_totals
from lapsewatch.sources.feed import LATE_AFTER


def profile_daily_lateness(
    feed: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Compute delivery counts, distinct line counts and exact delay percentiles (in seconds) per posting day."""
    distinct_lines = feed.groupBy("line_id", "posted_at", "invoice_date").agg(
        F.count("*").alias("deliveries")
    )
    delay_histogram = distinct_lines.groupBy(
        F.to_date("posted_at").alias("posted_day"),
        F.floor(seconds_between("invoice_date", "posted_at"))
        .cast("bigint")
        .alias("delay"),
    ).agg(F.sum("deliveries").alias("deliveries"), F.count("*").alias("lines"))

    delay = F.col("delay")
    dated_line_count = F.when(delay.isNotNull(), F.col("lines"))
    return (
        with_running_totals(
            delay_histogram, {"up_to": dated_line_count}, [delay], ["posted_day"]
        )
        .groupBy("posted_day")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("lines").alias("line_count"),
            total("lines", delay.isNull()).alias("undated"),
            total("lines", delay < 0).alias("early_lines"),
            total("lines", delay > late_after.total_seconds()).alias("late_lines"),
            value_at(
                nearest_rank(Fraction(50, 100), F.col("up_to_overall")), "delay"
            ).alias("p50_delay"),
            value_at(
                nearest_rank(Fraction(95, 100), F.col("up_to_overall")), "delay"
            ).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
