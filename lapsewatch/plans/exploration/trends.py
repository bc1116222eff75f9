"""Sales aggregations by month, country and customer. Unlike scoring, these include anonymous sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total, integer_divide
from lapsewatch.functions.money import format_currency_thousands
from lapsewatch.functions.periods import UNDATED, format_month, month_number
from lapsewatch.operators.running import top_rows
from lapsewatch.plans.cleaning.lines import sales
from lapsewatch.sources.datasets import OutputFolder


def write_sales_by_month(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write all sales partitioned by month, and return the stored dataset.

    No shuffle is needed: lines arrive roughly in time order, so each task writes to few partitions,
    and a high-volume month is written by many tasks.
    """
    sales_with_month = sales(lines).withColumn(
        "year_month", format_month(month_number("invoice_date"), UNDATED)
    )
    return output.replace("sales", sales_with_month, partition_by="year_month")


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Return the revenue and line count for each month with sales, excluding undated lines."""
    dated_sales = sales(lines).filter(F.col("invoice_date").isNotNull())
    monthly_totals = dated_sales.groupBy(
        month_number("invoice_date").alias("month")
    ).agg(F.sum("total_price").alias("revenue"), F.count("*").alias("line_count"))
    return monthly_totals.select(
        format_month("month").alias("year_month"), "revenue", "line_count"
    )


def compute_revenue_trend(lines: DataFrame) -> DataFrame:
    """Return monthly revenue with chronological row numbers and chart labels."""
    row_number = F.row_number().over(Window.orderBy("year_month"))
    return _format_for_chart(
        aggregate_monthly_sales(lines).withColumn("place", row_number), "year_month"
    )


def get_top_countries(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by revenue, breaking ties by ascending name."""
    sales_with_country = sales(lines).filter(F.col("country").isNotNull())
    country_totals = sales_with_country.groupBy("country").agg(
        F.sum("total_price").alias("revenue")
    )
    return _format_for_chart(
        top_rows(country_totals, [F.desc("revenue"), "country"], limit), "country"
    )


def count_orders(lines: DataFrame) -> DataFrame:
    """Count each known customer's distinct invoices that contain a sale, including cancellation invoices."""
    sales_with_customer = sales(lines).filter(F.col("customer_id").isNotNull())
    return sales_with_customer.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("order_count")
    )


def build_order_histogram(
    lines: DataFrame, bins: int = 50, max_orders: int = 50
) -> DataFrame:
    """Count customers with at most ``max_orders`` orders in equal-width bins between the min and max order count."""
    order_count = F.col("order_count")
    frequencies = (
        count_orders(lines)
        .filter(order_count <= max_orders)
        .groupBy(order_count)
        .agg(F.count("*").alias("customers"))
    )

    # Scale by 2 to stay in integer arithmetic when a single-value range is padded by 0.5 on each side.
    global_window = Window.partitionBy()
    min_count = F.min(order_count).over(global_window)
    max_count = F.max(order_count).over(global_window)
    padding = (min_count == max_count).cast("int")
    scaled = frequencies.withColumns(
        {"low": 2 * min_count - padding, "span": 2 * (max_count - min_count + padding)}
    )
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.lit(bins - 1), integer_divide((2 * order_count - low) * bins, span)
    )

    return (
        scaled.withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(
            bin_no,
            ((low + bin_no * span / bins) / 2).alias("bin_low"),
            ((low + (bin_no + 1) * span / bins) / 2).alias("bin_high"),
        )
        .agg(total("customers", assigned_bin == bin_no).alias("customers"))
    )


def _format_for_chart(ranked: DataFrame, category_column: str) -> DataFrame:
    return ranked.select(
        category_column,
        "place",
        "revenue",
        format_currency_thousands("revenue").alias("revenue_label"),
    )
