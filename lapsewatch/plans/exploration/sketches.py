"""Single-pass approximate aggregations whose memory use and shuffle size do not grow with the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.money import line_amount
from lapsewatch.functions.periods import UNDATED, format_month, month_number
from lapsewatch.plans.cleaning.lines import get_dated_purchases

PROFILE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Aggregation levels, indexed by grouping id over (year_month, country).
GRAINS = ("month_country", "month", "country", "total")

_MERGE_GROUPS = 512


def profile_lines_by_month(lines: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Profile quantity, price and line amount by month, with exact count, min and max, and approximate quantiles."""
    measures = {
        "quantity": F.col("quantity"),
        "unit_price": F.col("unit_price"),
        "total_price": line_amount(),
    }
    measure_values = lines.select(
        month_number("invoice_date").alias("month"),
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    profile_structs = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.percentile_approx(
                name, list(PROFILE_QUANTILES.values()), math.ceil(1 / rank_error)
            ).alias("quantiles"),
        )
        for name in measures
    ]
    return (
        measure_values.groupBy("month")
        .agg(F.array(*profile_structs).alias("profiles"))
        .select(
            format_month("month", UNDATED).alias("year_month"), F.inline("profiles")
        )
        .filter(F.col("value_count") > 0)
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(PROFILE_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def build_activity_sketches(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of customers and invoices per month and country.

    The default precision of 14 bits gives about 0.8% standard error.
    """
    purchases_with_country = get_dated_purchases(lines).filter(
        F.col("country").isNotNull()
    )
    sketches = purchases_with_country.groupBy(
        month_number("invoice_date").alias("year_month"), "country"
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", precision_bits).alias("customers"),
        F.hll_sketch_agg("invoice_no", precision_bits).alias("invoices"),
    )
    return sketches.withColumn("year_month", format_month("year_month"))


def merge_activity_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of ``build_activity_sketches`` to estimate distinct customers and invoices at every grain."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("customers", "invoices")
    ]
    grain = F.lit(list(GRAINS))[F.grouping_id().cast("int")].alias("grain")
    totals = sketches.cube("year_month", "country").agg(
        grain, F.sum("line_count").alias("line_count"), *estimates
    )
    return totals.select("grain", *sketches.columns)


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return every value found in at least ``min_share`` of the rows, and none below ``min_share - tolerance``.

    A frequent-items sketch with m counters has an error below 4/m of the row count. The sketch is sized
    for an error of half the tolerance, and the reporting threshold is ``min_share - tolerance / 2``.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(8 / tolerance)
    # Merge in two stages so that no single task has to read the sketch of every input partition.
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("total_lines"),
        *(
            F.expr(f"approx_top_k_accumulate(string({name}), {num_counters}) AS {name}")
            for name in columns
        ),
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        partial_sketches.unpivot("total_lines", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(top_items.alias("leaders"), F.sum("total_lines").alias("total_lines"))
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "line_count"),
            "total_lines",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (
                F.col("line_count")
                >= F.col("total_lines") * (min_share - tolerance / 2)
            )
        )
    )
