"""Customer value queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.value.returns import match_cancellations, compute_net_revenue
from lapsewatch.plans.value.spending import (
    compute_revenue_concentration,
    aggregate_customer_spend,
    flag_outliers,
)
from lapsewatch.sources.tables import read_table


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto curve showing how concentrated revenue is among customers."""
    return compute_revenue_concentration(
        aggregate_customer_spend(clean(read_table(spark, data_dir, "invoice_lines")))
    )


def spend_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers, flagging spend outliers (wholesale accounts, data entry errors) that skew averages."""
    return flag_outliers(
        aggregate_customer_spend(clean(read_table(spark, data_dir, "invoice_lines")))
    )


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of returns, to identify customers whose scores overstate their value."""
    return compute_net_revenue(read_table(spark, data_dir, "invoice_lines"))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to its original purchase, which still counts toward the customer's scores."""
    return match_cancellations(read_table(spark, data_dir, "invoice_lines"))
