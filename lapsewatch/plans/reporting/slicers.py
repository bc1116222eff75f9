"""Dashboard measures for segment and tier slicer selections.

Slicers cannot be applied as an input filter: the at-risk measures override the segment selection,
and revenue shares use the unfiltered total. Customers are therefore pre-aggregated by segment and
tier, and each selection is evaluated with conditional aggregations over those rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, share, total
from lapsewatch.functions.money import sum_money
from lapsewatch.functions.segment_rules import SEGMENTS, TIERS, is_at_risk


@dataclass(frozen=True)
class SlicerSelection:
    """The segments and tiers selected on the dashboard. An empty sequence selects all values."""

    segments: Sequence[str] = ()
    tiers: Sequence[str] = ()

    def visible(self, segments: DataFrame) -> DataFrame:
        """Filter customers to the selected segments and tiers."""
        return segments.filter(
            _matches_selection(_label_array(self.segments), "segment")
            & _matches_selection(_label_array(self.tiers), "revenue_tier")
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the selection as a single-row DataFrame in the saved selections format."""
        selection_columns = [
            _label_array(self.segments).alias("segments"),
            _label_array(self.tiers).alias("tiers"),
        ]
        return spark.range(1, numPartitions=1).select(
            F.col("id").alias("slicer_id"), *selection_columns
        )


ALL_CUSTOMERS = SlicerSelection()


def compute_measures(segments: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the six measures for each selection. With a segment slicer applied, the at-risk share can exceed 1."""
    visible = F.col("visible")
    at_risk = F.col("in_tiers") & is_at_risk()
    revenue = F.sum(F.when(visible, F.col("revenue")))
    customer_count = total("customers", visible)
    return (
        _cells_by_selection(segments, selections)
        .groupBy("slicer_id")
        .agg(
            revenue.alias("total_revenue"),
            customer_count.alias("total_customers"),
            safe_divide(revenue, customer_count).alias("avg_customer_revenue"),
            F.sum(F.when(at_risk, F.col("revenue"))).alias("at_risk_revenue"),
            share(total("customers", at_risk), customer_count).alias("at_risk_share"),
            share(revenue, F.sum("revenue")).alias("revenue_share"),
        )
    )


def compute_segment_breakdown(segments: DataFrame, selections: DataFrame) -> DataFrame:
    """Aggregate each selection's customers and revenue by segment, ranked by descending revenue."""
    selection_window = Window.partitionBy("slicer_id")
    totals = (
        _cells_by_selection(segments, selections)
        .groupBy("slicer_id", "segment")
        .agg(
            total("customers", F.col("visible")).alias("customers"),
            total("revenue", F.col("visible")).alias("revenue"),
            F.sum("revenue").alias("unsliced_revenue"),
        )
        .withColumn(
            "unsliced_revenue", F.sum("unsliced_revenue").over(selection_window)
        )
    )
    return totals.filter(F.col("customers") > 0).select(
        "slicer_id",
        "segment",
        "customers",
        share("customers", F.sum("customers").over(selection_window)).alias(
            "customer_share"
        ),
        "revenue",
        share("revenue", "unsliced_revenue").alias("revenue_share"),
        F.row_number()
        .over(selection_window.orderBy(F.desc("revenue"), "segment"))
        .alias("place"),
    )


def _cells_by_selection(segments: DataFrame, selections: DataFrame) -> DataFrame:
    cell_keys = ["segment", "revenue_tier"]
    cell_totals = segments.groupBy(*cell_keys).agg(
        F.count("*").alias("customers"), sum_money("monetary").alias("revenue")
    )
    selection_flags = (
        selections.withColumn("segment", F.explode(_label_array(SEGMENTS)))
        .withColumn("revenue_tier", F.explode(_label_array(TIERS)))
        .withColumn("in_tiers", _matches_selection(F.col("tiers"), "revenue_tier"))
        .withColumn(
            "visible",
            F.col("in_tiers") & _matches_selection(F.col("segments"), "segment"),
        )
    )
    return selection_flags.join(cell_totals, cell_keys, "left")


def _label_array(labels: Sequence[str]) -> Column:
    return F.lit(list(labels)).cast("array<string>")


def _matches_selection(selected_labels: Column, label_column: str) -> Column:
    return (
        selected_labels.isNull()
        | (F.size(selected_labels) == 0)
        | F.array_contains(selected_labels, F.col(label_column)).eqNullSafe(True)
    )
