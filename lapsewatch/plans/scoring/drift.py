"""Population stability index (PSI) of the RFM metrics between two scoring runs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.lookups import join_summary
from lapsewatch.operators.order_statistics import (
    Ordering,
    nearest_rank,
    compute_order_statistics,
)
from lapsewatch.schemas import METRICS
from lapsewatch.sources.tables import create_small_dataframe

# Added to every bin count to keep the logarithm finite for empty bins.
_SMOOTHING = 0.5


def stability_index(
    old_scores: DataFrame, new_scores: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Bin both runs by the old run's quantiles and compute each bin's PSI term and each metric's total PSI.

    Scores are relative, so their distribution hides shifts in behaviour that PSI detects.
    """
    quantile_levels = [Fraction(edge, num_bins) for edge in range(1, num_bins)]
    orderings = [Ordering(metric, nearest_rank) for metric in METRICS]
    old_metrics = old_scores.select(*METRICS, F.lit("old").alias("run"))
    new_metrics = new_scores.select(*METRICS, F.lit("new").alias("run"))
    binned = (
        join_summary(
            old_metrics.union(new_metrics),
            compute_order_statistics(old_scores, orderings, quantile_levels),
        )
        .withColumns(
            {
                ordering.value: 1 + ordering.cuts_below(len(quantile_levels))
                for ordering in orderings
            }
        )
        .unpivot("run", list(METRICS), "metric", "bin_no")
    )

    all_bins = [
        (metric, bin_no) for metric in METRICS for bin_no in range(1, num_bins + 1)
    ]
    all_bins = create_small_dataframe(
        old_scores.sparkSession, all_bins, {"metric": "string", "bin_no": "int"}
    )
    bin_counts = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("metric", "bin_no")
        .agg(
            *(
                F.count_if(F.col("run") == run).alias(f"{run}_customers")
                for run in ("old", "new")
            )
        )
    )

    metric_window = Window.partitionBy("metric")

    def smoothed_share(count_column: str) -> Column:
        return (F.col(count_column) + _SMOOTHING) / (
            F.sum(count_column).over(metric_window) + _SMOOTHING * num_bins
        )

    old_share = smoothed_share("old_customers")
    new_share = smoothed_share("new_customers")
    return (
        bin_counts.withColumn(
            "stability_term", (new_share - old_share) * F.log(new_share / old_share)
        )
        .withColumn("stability_index", F.sum("stability_term").over(metric_window))
        .withColumn("has_baseline", F.sum("old_customers").over(metric_window) > 0)
        .filter("has_baseline")
        .drop("has_baseline")
    )
