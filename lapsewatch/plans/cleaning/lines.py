"""Shared invoice line filters (sales, clean lines and dated purchases) and the cleaning funnel."""

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import share
from lapsewatch.functions.line_rules import (
    CLEANING_RULES,
    is_clean,
    is_purchase,
    is_sale,
)
from lapsewatch.functions.money import line_amount
from lapsewatch.functions.periods import moment


def sales(lines: DataFrame) -> DataFrame:
    """Filter to lines with positive quantity and price, including anonymous sales, and add ``total_price``."""
    return lines.filter(is_sale()).withColumn("total_price", line_amount())


def clean(lines: DataFrame) -> DataFrame:
    """Return sales to known customers, excluding cancellation invoices. Duplicates are kept and returns are not netted."""
    return lines.filter(is_clean()).withColumn("total_price", line_amount())


def get_dated_purchases(lines: DataFrame) -> DataFrame:
    """Return clean lines with a non-null invoice date."""
    return lines.filter(is_purchase()).withColumn("total_price", line_amount())


def get_latest_purchase_time(lines: DataFrame) -> Column:
    """Compute the latest purchase timestamp and return it as a literal column, which is null if there are no purchases."""
    return moment(get_dated_purchases(lines).agg(F.max("invoice_date")).first()[0])


def build_cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count the lines remaining after each successive cleaning rule in a single pass."""
    return build_funnel_steps(lines.agg(*funnel_count_exprs(among=F.lit(True))))


def funnel_count_exprs(among: Column) -> list[Column]:
    """Build aggregates counting the lines that match ``among``, before cleaning (``raw``) and after each successive rule."""
    step_names = ["raw", *(rule.name for rule in CLEANING_RULES)]
    cumulative_conditions = accumulate(
        (F.expr(rule.condition) for rule in CLEANING_RULES),
        operator.and_,
        initial=among,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(step_names, cumulative_conditions)
    ]


def build_funnel_steps(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of ``funnel_count_exprs`` results into one row per funnel step."""
    step_names = counts.columns
    step_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("rule_name"),
            F.col(name).alias("remaining"),
            (F.col(previous_name) - F.col(name)).alias("removed"),
            (F.col("raw") - F.col(name)).alias("removed_total"),
        )
        for step, (previous_name, name) in enumerate(
            zip(["raw", *step_names], step_names)
        )
    ]
    funnel = counts.select("raw", F.inline(F.array(*step_structs)))
    return funnel.withColumn("removed_share", share("removed_total", "raw")).drop("raw")
