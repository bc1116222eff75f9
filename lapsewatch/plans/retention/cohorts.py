"""Retention by calendar month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, total
from lapsewatch.functions.periods import format_month, month_number
from lapsewatch.plans.cleaning.lines import get_dated_purchases


def aggregate_customer_months(lines: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by customer and purchase ``month``."""
    month = month_number("invoice_date").alias("month")
    return (
        get_dated_purchases(lines)
        .groupBy("customer_id", month)
        .agg(F.sum("total_price").alias("revenue"))
    )


def build_cohort_table(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    customer_months = aggregate_customer_months(lines).withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_months = customer_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # The whole cohort is active in its first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_months.select(
        format_month("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


def compute_customer_flow(lines: DataFrame) -> DataFrame:
    """Count each month's new, retained and reactivated customers, and the previous month's buyers who did not return."""
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    customer_months = aggregate_customer_months(lines).withColumns(
        {
            "months_away": month - F.lag(month).over(customer_window),
            "leaves": ~F.lead(month).over(customer_window).eqNullSafe(month + 1),
        }
    )
    monthly_totals = customer_months.groupBy(month).agg(
        F.count("*").alias("active_customers"),
        F.count_if(F.col("months_away").isNull()).alias("new_customers"),
        F.count_if(F.col("months_away") == 1).alias("retained"),
        F.count_if(F.col("months_away") > 1).alias("reactivated"),
        F.count_if("leaves").alias("dropped"),
        total("revenue", F.col("leaves")).alias("dropped_revenue"),
    )

    month_window = Window.orderBy(month)
    metric_columns = monthly_totals.columns[1:]
    gap_filled = (
        monthly_totals.withColumn(
            "until", F.coalesce(F.lead(month).over(month_window) - 1, month)
        )
        .withColumn("filled", F.explode(F.sequence(month, "until")))
        .select(
            F.col("filled").alias("month"),
            *(
                F.when(F.col("filled") == month, F.col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
    )
    # Report dropped customers in their first inactive month.
    lagged_columns = {
        name: F.lag(name, 1, 0).over(month_window)
        for name in ("dropped", "dropped_revenue")
    }
    return gap_filled.withColumns(lagged_columns).select(
        format_month(month).alias("year_month"), *metric_columns
    )
