"""Data quality audits of raw invoice lines that explain or flag discrepancies in downstream metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.line_rules import is_clean, is_sale, on_cancelled_invoice
from lapsewatch.functions.money import line_amount
from lapsewatch.functions.periods import UNDATED, format_month, month_number
from lapsewatch.functions.segment_rules import revenue_tier
from lapsewatch.schemas import INVOICE_LINES_SCHEMA


def reconcile_revenue(lines: DataFrame) -> DataFrame:
    """Reconcile each month's ledger total to the revenue used for scoring."""
    line_category = (
        F.when(is_clean(), "clean")
        .when(~is_sale(), "non_sale")
        .when(F.col("customer_id").isNull(), "anonymous")
        .otherwise("cancelled")
    )
    category_totals = (
        lines.filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy(
            month_number("invoice_date").alias("month"), line_category.alias("kind")
        )
        .agg(F.sum(line_amount()).alias("amount"))
    )
    return category_totals.groupBy(
        format_month("month", UNDATED).alias("year_month")
    ).agg(
        total("amount").alias("ledger_total"),
        total("amount", F.col("kind") == "non_sale").alias("non_sales"),
        total("amount", F.col("kind") != "non_sale").alias("sales_revenue"),
        total("amount", F.col("kind") == "anonymous").alias("anonymous_revenue"),
        total("amount", F.col("kind") == "cancelled").alias("cancelled_revenue"),
        total("amount", F.col("kind") == "clean").alias("clean_revenue"),
    )


def audit_repeated_lines(lines: DataFrame) -> DataFrame:
    """Report each customer's revenue from exact duplicates of clean lines, and whether it raises their tier."""
    line_counts = (
        lines.filter(is_clean())
        .groupBy(*INVOICE_LINES_SCHEMA)
        .agg(F.count("*").alias("copies"))
    )
    duplicate_count = F.nullif(F.col("copies") - 1, F.lit(0))
    customer_totals = line_counts.groupBy("customer_id").agg(
        F.sum(duplicate_count).alias("surplus_lines"),
        F.sum(duplicate_count * line_amount()).alias("surplus_revenue"),
        F.sum(F.col("copies") * line_amount()).alias("monetary"),
    )
    tier_changes = revenue_tier("monetary") != revenue_tier(
        F.col("monetary") - F.col("surplus_revenue")
    )
    return customer_totals.filter(F.col("surplus_lines") > 0).withColumn(
        "tier_changes", tier_changes
    )


def aggregate_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per invoice, flagging conflicting customers, countries or dates."""
    # Grouping by invoice and customer, and by invoice and country, yields both distinct counts with
    # two shuffled rows per invoice. Totals use only the first grouping set to avoid double counting.
    grouping_sets = [["invoice_no", "customer_id"], ["invoice_no", "country"]]
    partial_aggs = (
        lines.filter(F.col("invoice_no").isNotNull())
        .withColumn("amount", line_amount())
        .groupingSets(grouping_sets, "invoice_no", "customer_id", "country")
        .agg(
            (F.grouping("country") == 1).alias("by_customer"),
            F.count("*").alias("line_count"),
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
            F.sum("amount").alias("amount"),
        )
    )
    invoices = partial_aggs.groupBy("invoice_no").agg(
        total("line_count", F.col("by_customer")).alias("line_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count("customer_id").alias("customers"),
        F.count("country").alias("countries"),
        total("amount", F.col("by_customer")).alias("net_amount"),
    )
    is_same_day = F.to_date("first_at").eqNullSafe(F.to_date("last_at"))
    has_conflict = (F.col("customers") > 1) | (F.col("countries") > 1) | ~is_same_day
    return invoices.withColumns(
        {"is_cancellation": on_cancelled_invoice(), "conflicting": has_conflict}
    )
