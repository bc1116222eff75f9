"""Retention queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.retention.cohorts import build_cohort_table, compute_customer_flow
from lapsewatch.plans.retention.rhythm import (
    compute_purchase_cadence,
    compute_repurchase_survival_curve,
    compute_rolling_activity,
)
from lapsewatch.sources.tables import read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention triangle for monthly acquisition cohorts."""
    return build_cohort_table(read_table(spark, data_dir, "invoice_lines"))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly growth or decline into new, retained, reactivated and dropped customers."""
    return compute_customer_flow(read_table(spark, data_dir, "invoice_lines"))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat customers as overdue relative to their own cadence, since normal purchase intervals vary."""
    return compute_purchase_cadence(read_table(spark, data_dir, "invoice_lines"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive customers per day over a rolling 90-day window."""
    return compute_rolling_activity(read_table(spark, data_dir, "invoice_lines"))


def second_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve for time to second purchase, to help schedule reminders."""
    return compute_repurchase_survival_curve(
        read_table(spark, data_dir, "invoice_lines")
    )
