"""K-means clustering of customers on the three RFM metrics.

The metrics are long-tailed and use different units, so each is log-transformed and then
standardized across all customers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.kmeans import (
    Clustering,
    fit_kmeans,
    nearest_centre,
    squared_distances_to_centres,
)
from lapsewatch.schemas import METRICS, to_ddl
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import empty_table, create_small_dataframe

MODEL_DATASET = "cluster_model"

_FEATURE_COLUMNS = [f"scaled_{metric}" for metric in METRICS]
_MODEL_SCHEMA = {
    "cluster_no": "int",
    "centre": "array<double>",
    "mean_point": "array<double>",
    "log_means": "array<double>",
    "log_deviations": "array<double>",
}
_COMPARISON_SCHEMA = {
    "cluster_count": "int",
    "customers": "bigint",
    **dict.fromkeys(("total_cost", "within_cost", "variance_ratio"), "double"),
    "chosen": "boolean",
}


@dataclass(frozen=True)
class Scaling:
    """Mean and standard deviation of each log-transformed metric. A constant metric has deviation 0 and scales to 0."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, scores: DataFrame) -> "Scaling":
        """Compute the mean and population standard deviation of each log-transformed metric."""
        log_metrics = [F.log1p(metric) for metric in METRICS]
        means = (F.coalesce(F.avg(column), F.lit(0.0)) for column in log_metrics)
        stddevs = (
            F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)
            for column in log_metrics
        )
        return cls(*scores.agg(F.array(*means), F.array(*stddevs)).first())

    def place(self, scores: DataFrame) -> DataFrame:
        """Add the log-transformed, standardized feature columns."""
        return scores.withColumns(
            {
                name: (F.log1p(metric) - mean) / stddev if stddev else F.lit(0.0)
                for name, metric, mean, stddev in zip(
                    _FEATURE_COLUMNS, METRICS, self.means, self.deviations
                )
            }
        )


@dataclass(frozen=True)
class ClusterModel:
    """Fitted scaling, cluster centres and cluster means, with clusters in ascending order of mean revenue."""

    scaling: Scaling
    centres: np.ndarray
    means: np.ndarray

    def label(self, scores: DataFrame) -> DataFrame:
        """Add each customer's ``cluster_no`` and Euclidean ``distance`` to that cluster's mean."""
        assignments = self.scaling.place(scores).withColumn(
            "cluster_no", nearest_centre(_FEATURE_COLUMNS, self.centres) + 1
        )
        distance = F.sqrt(
            F.element_at(
                squared_distances_to_centres(_FEATURE_COLUMNS, self.means),
                F.col("cluster_no"),
            )
        )
        return assignments.withColumn("distance", distance).drop(*_FEATURE_COLUMNS)

    def save(self, folder: OutputFolder) -> None:
        """Save the model as a table with one row per cluster."""
        rows = [
            (cluster_no, centre, mean, self.scaling.means, self.scaling.deviations)
            for cluster_no, (centre, mean) in enumerate(
                zip(self.centres.tolist(), self.means.tolist()), start=1
            )
        ]
        folder.replace(
            MODEL_DATASET, create_small_dataframe(folder.spark, rows, _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "ClusterModel":
        """Load a saved model."""
        rows = sorted(folder.read(MODEL_DATASET, to_ddl(_MODEL_SCHEMA)).collect())
        scaling = Scaling(rows[0].log_means, rows[0].log_deviations)
        centres = [row.centre for row in rows]
        means = [row.mean_point for row in rows]
        return cls(scaling, np.array(centres), np.array(means))


def cluster_customers(scores: DataFrame, folder: OutputFolder, k: int = 5) -> DataFrame:
    """Fit and save a k-means model, and return the scores with each customer's cluster and distance."""
    scaling = Scaling.fit(scores)
    features = scaling.place(scores)
    clusterings = fit_kmeans(features, _FEATURE_COLUMNS, [k])
    if not clusterings:
        empty_labels = empty_table(
            scores.sparkSession, {"cluster_no": "int", "distance": "double"}
        )
        return scores.unionByName(empty_labels, allowMissingColumns=True)
    model = _order_clusters_by_revenue(features, scaling, clusterings[k])
    model.save(folder)
    return model.label(scores)


def compare_cluster_counts(
    scores: DataFrame, folder: OutputFolder, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit k-means for each k, save the model with the highest Calinski-Harabasz index, and return the comparison."""
    scaling = Scaling.fit(scores)
    features = scaling.place(scores)
    # Zero-cost fits are degenerate (one cluster per distinct point) and are skipped below.
    clusterings = fit_kmeans(features, _FEATURE_COLUMNS, k_values)
    rows = []
    for k, clustering in sorted(clusterings.items()):
        if clustering.cost > 0:
            customer_count = int(clustering.sizes.sum())
            total_cost = float(customer_count * np.count_nonzero(scaling.deviations))
            variance_ratio = (
                (total_cost - clustering.cost)
                / (k - 1)
                / (clustering.cost / (customer_count - k))
            )
            rows.append(
                (k, customer_count, total_cost, clustering.cost, variance_ratio)
            )
    if not rows:
        return empty_table(scores.sparkSession, _COMPARISON_SCHEMA)
    best_row = max(rows, key=lambda row: row[-1])
    _order_clusters_by_revenue(features, scaling, clusterings[best_row[0]]).save(folder)
    return create_small_dataframe(
        scores.sparkSession,
        [(*row, row is best_row) for row in rows],
        _COMPARISON_SCHEMA,
    )


def _order_clusters_by_revenue(
    features: DataFrame, scaling: Scaling, clustering: Clustering
) -> ClusterModel:
    cluster_revenues = (
        features.groupBy(nearest_centre(_FEATURE_COLUMNS, clustering.centres))
        .agg(F.avg("monetary"))
        .collect()
    )
    order = [
        cluster_index
        for cluster_index, _ in sorted(
            cluster_revenues, key=lambda row: (row[1], *clustering.centres[row[0]])
        )
    ]
    return ClusterModel(scaling, clustering.centres[order], clustering.means[order])
