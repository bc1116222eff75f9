"""Score history queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.history.backfill import backfill_history, compute_monthly_scores
from lapsewatch.plans.history.movement import (
    backtest,
    compute_segment_migration,
    compute_segment_spells,
    compute_transition_rates,
)
from lapsewatch.plans.history.projection import (
    compute_discounted_value,
    forecast_segment_sizes,
)
from lapsewatch.plans.scoring.queries import rfm_scores
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import read_table


def monthly_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return month-end snapshots of scores and segments, which a refresh alone would overwrite."""
    return backfill_history(
        read_table(spark, data_dir, "invoice_lines"),
        OutputFolder.for_one_run(spark, "history"),
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and current segments, returning customer counts and old and new revenue for each pair."""
    return compute_segment_migration(
        read_table(spark, data_dir, "stored_scores"), rfm_scores(spark, data_dir)
    )


def segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end month of each continuous period a customer spent in a segment."""
    return compute_segment_spells(
        compute_monthly_scores(read_table(spark, data_dir, "invoice_lines"))
    )


def segment_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-month transition probabilities between segments."""
    return compute_transition_rates(
        compute_monthly_scores(read_table(spark, data_dir, "invoice_lines"))
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapse rates by segment as of 90 days ago to measure the segments' predictive power."""
    return backtest(read_table(spark, data_dir, "invoice_lines"))


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes over the next year, assuming historical transition rates hold."""
    return forecast_segment_sizes(
        compute_monthly_scores(read_table(spark, data_dir, "invoice_lines"))
    )


def segment_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-year customer value by segment, which bounds the gain from moving a customer between segments."""
    return compute_discounted_value(
        compute_monthly_scores(read_table(spark, data_dir, "invoice_lines"))
    )
