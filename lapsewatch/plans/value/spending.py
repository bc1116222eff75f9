"""Revenue distribution across customers, and per-customer spend breakdowns."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.running import with_running_totals

# Upper bound of each value class as a cumulative percentage of revenue; the remaining customers are class C.
VALUE_CLASSES = {"A": 80, "B": 95}


def aggregate_customer_spend(clean_lines: DataFrame) -> DataFrame:
    """Sum each customer's unrounded revenue as ``monetary``."""
    return clean_lines.groupBy("customer_id").agg(
        F.sum("total_price").alias("monetary")
    )


def aggregate_spend_by(clean_lines: DataFrame, dimension: str) -> DataFrame:
    """Sum each customer's ``spend`` per non-null value of a dimension column such as product or country."""
    non_null_lines = clean_lines.filter(F.col(dimension).isNotNull())
    return non_null_lines.groupBy("customer_id", dimension).agg(
        F.sum("total_price").alias("spend")
    )


def get_top_value_by_spend(spend: DataFrame, dimension: str) -> DataFrame:
    """Return each customer's highest-spend dimension value from ``aggregate_spend_by``; ties go to the lowest value."""
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("spend"), dimension)
    )
    return (
        spend.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("customer_id", dimension)
    )


def compute_revenue_concentration(spend: DataFrame) -> DataFrame:
    """Rank customers by descending revenue and add cumulative revenue, cumulative share and ABC class."""
    measures = {"place": F.lit(1), "cumulative_revenue": "monetary"}
    ranked = with_running_totals(spend, measures, [F.desc("monetary"), "customer_id"])
    prior_total = F.col("cumulative_revenue") - F.col("monetary")
    grand_total = F.col("cumulative_revenue_overall")
    class_cases = [
        F.when(prior_total * 100 < grand_total * percent, name)
        for name, percent in VALUE_CLASSES.items()
    ]
    return ranked.select(
        "customer_id",
        "monetary",
        *measures,
        safe_divide("cumulative_revenue", grand_total).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("value_class"),
    )


def flag_outliers(
    spend: DataFrame, num_stddevs: float = 5, max_iterations: int = 50
) -> DataFrame:
    """Flag high-spend outliers by iterative sigma clipping, until none remain or ``max_iterations`` is reached.

    Thresholds only decrease, so the inliers after an iteration are the customers at or below its threshold.
    Each iteration is therefore one aggregation over the same materialized table, and only thresholds carry over.
    """
    spend = materialize(spend)
    monetary = F.col("monetary")
    inliers, outlier_cases = spend, []
    while len(outlier_cases) < max_iterations:
        count, revenue, stddev, max_spend = inliers.agg(
            F.count("*"), F.sum(monetary), F.stddev_samp(monetary), F.max(monetary)
        ).first()
        if count < 2:
            break
        threshold = Fraction(revenue) / count + Fraction(num_stddevs * stddev)
        if max_spend <= threshold:
            break
        # Revenue has four decimal places, so flooring the threshold to that scale does not change the comparison.
        is_outlier = monetary > Decimal(f"{math.floor(threshold * 10_000)}E-4")
        removal = F.struct(
            F.lit(len(outlier_cases) + 1).alias("removed_in_round"),
            F.lit(float(threshold)).alias("spend_limit"),
        )
        outlier_cases.append(F.when(is_outlier, removal))
        inliers = spend.filter(~is_outlier)
    null_removal = F.lit(None).cast(
        "struct<removed_in_round: int, spend_limit: double>"
    )
    flagged = spend.withColumn("removal", F.coalesce(*outlier_cases, null_removal))
    return flagged.select("customer_id", "monetary", "removal.*")
