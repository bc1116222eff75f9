"""Model queries over a data directory. Each saves its model and evaluation metrics to a separate directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.segment_rules import qualifies_for
from lapsewatch.plans.models.clusters import cluster_customers, compare_cluster_counts
from lapsewatch.plans.models.lifetime import (
    lifetime_value,
    aggregate_lifetime_value_by_segment,
)
from lapsewatch.plans.models.outlook import predict_churn, predict_spend
from lapsewatch.plans.models.recommendations import recommend, with_later_purchases
from lapsewatch.plans.scoring.scores import score_lines, segment_lines
from lapsewatch.schemas import METRICS
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import read_table


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters for comparison with the rule-based segments."""
    customers = segment_lines(read_table(spark, data_dir, "invoice_lines")).select(
        "customer_id", *METRICS, "segment"
    )
    return cluster_customers(customers, OutputFolder.for_one_run(spark, "clusters"))


def cluster_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster separation for two to eight clusters and identify the best count."""
    scores = score_lines(read_table(spark, data_dir, "invoice_lines"))
    return compare_cluster_counts(scores, OutputFolder.for_one_run(spark, "clusters"))


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted probability of churn (no purchase in 90 days) and the actual outcome."""
    return predict_churn(
        read_table(spark, data_dir, "invoice_lines"),
        OutputFolder.for_one_run(spark, "churn"),
    )


def next_quarter_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual 90-day spend, to prioritize retention by value."""
    return predict_spend(
        read_table(spark, data_dir, "invoice_lines"),
        OutputFolder.for_one_run(spark, "spend"),
    )


def upsell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per upsell campaign customer and flag those purchased in the invoice feed."""
    lines = read_table(spark, data_dir, "invoice_lines")
    targets = (
        score_lines(lines)
        .filter(qualifies_for("Reward & Upsell"))
        .select("customer_id")
    )
    return with_later_purchases(
        recommend(lines, targets), read_table(spark, data_dir, "invoice_feed")
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next year's revenue per customer and the amount at risk due to inactivity."""
    return lifetime_value(
        read_table(spark, data_dir, "invoice_lines"),
        OutputFolder.for_one_run(spark, "lifetime"),
    )


def segment_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next year's expected and at-risk revenue by segment, for allocating a retention budget."""
    segments = segment_lines(read_table(spark, data_dir, "invoice_lines"))
    return aggregate_lifetime_value_by_segment(
        customer_lifetime_value(spark, data_dir), segments
    )
