"""Exploration queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.exploration.profile import describe_columns, profile_columns
from lapsewatch.plans.exploration.report import build_exploration_report
from lapsewatch.plans.exploration.sketches import (
    build_activity_sketches,
    merge_activity_sketches,
    find_heavy_hitters,
    profile_lines_by_month,
)
from lapsewatch.plans.exploration.trends import (
    count_orders,
    get_top_countries,
    build_order_histogram,
    compute_revenue_trend,
    write_sales_by_month,
)
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each raw column."""
    return profile_columns(read_table(spark, data_dir, "invoice_lines"))


def describe_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of raw numeric and timestamp columns to reveal returns and data entry errors."""
    return describe_columns(read_table(spark, data_dir, "invoice_lines"))


def sales_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales partitioned by month so that trend analyses can use partition pruning."""
    return write_sales_by_month(
        read_table(spark, data_dir, "invoice_lines"),
        OutputFolder.for_one_run(spark, "sales"),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales revenue by month."""
    return compute_revenue_trend(read_table(spark, data_dir, "invoice_lines"))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by gross sales revenue."""
    return get_top_countries(read_table(spark, data_dir, "invoice_lines"))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sales invoices per customer."""
    return count_orders(read_table(spark, data_dir, "invoice_lines"))


def order_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of orders per customer, excluding outliers with more than 50 orders."""
    return build_order_histogram(read_table(spark, data_dir, "invoice_lines"))


def approx_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of the raw lines, where a sudden shift can reveal a faulty export."""
    return profile_lines_by_month(read_table(spark, data_dir, "invoice_lines"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders by month and country, with subtotals merged from stored sketches."""
    sketches = build_activity_sketches(read_table(spark, data_dir, "invoice_lines"))
    return merge_activity_sketches(
        OutputFolder.for_one_run(spark, "activity").replace("sketches", sketches)
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: the customers, products and countries that account for at least 0.5% of all lines."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "invoice_lines"),
        ["customer_id", "stock_code", "country"],
    )
