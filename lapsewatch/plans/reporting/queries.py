"""Report and dashboard queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.plans.reporting.dashboard import (
    action_list,
    refresh_dashboard,
    build_scatter_points,
)
from lapsewatch.plans.reporting.rule_trials import (
    build_labelled_grid,
    compute_rule_promotion_impact,
    compute_rule_coverage,
)
from lapsewatch.plans.reporting.slicers import (
    ALL_CUSTOMERS,
    SlicerSelection,
    compute_measures,
    compute_segment_breakdown,
)
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import read_table, read_stored_segments


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures for each saved slicer selection."""
    return compute_measures(
        read_stored_segments(spark, data_dir),
        read_table(spark, data_dir, "slicer_states"),
    )


def sliced_segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for the dashboard's two segment charts for each saved slicer selection."""
    return compute_segment_breakdown(
        read_stored_segments(spark, data_dir),
        read_table(spark, data_dir, "slicer_states"),
    )


def recency_value_points(
    spark: SparkSession, data_dir: str, selection: SlicerSelection = ALL_CUSTOMERS
) -> DataFrame:
    """Return recency vs. revenue scatter points; inactive high-value customers appear in the upper right."""
    return build_scatter_points(read_stored_segments(spark, data_dir), selection)


def at_risk_action_list(
    spark: SparkSession, data_dir: str, selection: SlicerSelection = ALL_CUSTOMERS
) -> DataFrame:
    """Write and return the full marketing contact list, sorted by descending revenue."""
    contacts = action_list(read_stored_segments(spark, data_dir), selection)
    return OutputFolder.for_one_run(spark, "marketing").replace("action_list", contacts)


def score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score combination with its labels under the current rules, customer count and revenue."""
    return build_labelled_grid(read_table(spark, data_dir, "stored_scores"))


def draft_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run marketing's proposed rule sets to find unreachable rules and unmatched customers."""
    return compute_rule_coverage(
        read_table(spark, data_dir, "stored_scores"),
        read_table(spark, data_dir, "draft_rules"),
    )


def hidden_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customers and revenue affected if the two rules shadowed by broader ones were evaluated first."""
    return compute_rule_promotion_impact(
        read_table(spark, data_dir, "stored_scores"),
        "Cannot Lose Them",
        "VIP Win-Back Offer",
    )
