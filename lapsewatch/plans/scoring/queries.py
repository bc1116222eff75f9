"""Metric and scoring queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.scoring.drift import stability_index
from lapsewatch.plans.scoring.metrics import (
    customer_totals,
    describe_metrics,
    compute_rfm_metrics,
    compute_quintile_edges,
    rank_customers,
)
from lapsewatch.plans.scoring.scores import (
    preview_scores,
    score_lines,
    score_totals_approximately,
)
from lapsewatch.schemas import SCORES_SCHEMA
from lapsewatch.sources.tables import read_table


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's scoring inputs: days since last purchase, order count and revenue."""
    return compute_rfm_metrics(_load_customer_totals(spark, data_dir))


def customer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact order count and revenue ranks, which determine their two rank-based scores."""
    return rank_customers(_load_customer_totals(spark, data_dir))


def quintile_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's quintile edges. Duplicate edges leave a score unused."""
    return compute_quintile_edges(customer_metrics(spark, data_dir))


def describe_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the RFM metrics, to validate a run before using its scores."""
    return describe_metrics(customer_metrics(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table: every customer's recency, frequency and monetary quintile, 5 being best."""
    return score_lines(read_table(spark, data_dir, "invoice_lines"))


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores for the ten lowest customer IDs, for review before publishing."""
    return preview_scores(rfm_scores(spark, data_dir))


def country_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers within each country, so the domestic market does not determine other countries' thresholds."""
    return score_lines(read_table(spark, data_dir, "invoice_lines"), groups=["country"])


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate cut points, each with a rank error of at most 0.5% of the population."""
    return score_totals_approximately(_load_customer_totals(spark, data_dir)).select(
        *SCORES_SCHEMA
    )


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each metric's distribution drift since the stored run, which relative scores hide."""
    return stability_index(
        read_table(spark, data_dir, "stored_scores"), rfm_scores(spark, data_dir)
    )


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals(clean(read_table(spark, data_dir, "invoice_lines")))
