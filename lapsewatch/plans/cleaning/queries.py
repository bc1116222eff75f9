"""Cleaning and audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.cleaning.audits import (
    audit_repeated_lines,
    reconcile_revenue,
    aggregate_invoices,
)
from lapsewatch.plans.cleaning.lines import clean, build_cleaning_funnel
from lapsewatch.sources.tables import read_table


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines used for scoring: valid sales to known customers, with their line amounts."""
    return clean(read_table(spark, data_dir, "invoice_lines"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed and retained by each cleaning rule to show where raw data is dropped."""
    return build_cleaning_funnel(read_table(spark, data_dir, "invoice_lines"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly differences between ledger total, sales revenue and scored revenue."""
    return reconcile_revenue(read_table(spark, data_dir, "invoice_lines"))


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer revenue attributable to duplicate lines, which cleaning intentionally keeps."""
    return audit_repeated_lines(read_table(spark, data_dir, "invoice_lines"))


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice, flagging inconsistent invoices that distort order counts."""
    return aggregate_invoices(read_table(spark, data_dir, "invoice_lines"))
