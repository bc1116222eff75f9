"""Low-dimensional k-means, fitted for several values of k at once.

Lloyd's algorithm runs on all points, with one aggregation per iteration shared by all clusterings. It
converges quickly because it starts near a good optimum: the best of many restarts on a grid summary
of bounded size. Results are independent of row order and partitioning, so runs are reproducible.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Initial grid cell width, in standard deviations. It is adjusted until the number of cells is in range.
CELL_WIDTH = 0.3
MIN_CELLS, MAX_CELLS = 128, 4096

RESTARTS = 12
MAX_ITERATIONS = 50


@dataclass(frozen=True)
class Clustering:
    """An assignment of points to the nearest of ``centres``; ``means`` and ``cost`` describe the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    def is_settled(self, tolerance: float) -> bool:
        """Check convergence: no cluster is empty, and no centre would move by more than ``tolerance``."""
        return (
            bool(self.sizes.all())
            and np.linalg.norm(self.means - self.centres, axis=1).max() <= tolerance
        )


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    tolerance: float = 0.01,
    seed: int = 0,
) -> dict[int, Clustering]:
    """Cluster standardized points for each k, capping the number of clusters at the number of distinct points."""
    cells, weights = _aggregate_to_grid(points, feature_cols)
    if not len(cells):
        return {}
    active_centres = {
        k: _best_start(cells, weights, min(k, len(cells)), seed) for k in k_values
    }
    fitted: dict[int, Clustering] = {}
    for _ in range(MAX_ITERATIONS):
        fitted |= _run_lloyd_iteration(points, feature_cols, active_centres)
        active_centres = {
            k: _update_centres(points, feature_cols, clustering)
            for k, clustering in fitted.items()
            if not clustering.is_settled(tolerance)
        }
        if not active_centres:
            return fitted
    log.warning(
        "K-means has not settled after %d iterations for %s groups",
        MAX_ITERATIONS,
        sorted(active_centres),
    )
    return fitted


def squared_distances_to_centres(
    feature_cols: Sequence[str], centres: np.ndarray
) -> Column:
    """Return an array of the point's squared distance to each centre."""
    return _squared_distances_expr(feature_cols, _to_sql_literals(centres))


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the point's nearest centre."""
    return _argmin(squared_distances_to_centres(feature_cols, centres))


def _to_sql_literals(centres: np.ndarray) -> list[str]:
    return [f"{value!r}D" for value in centres.ravel().tolist()]


def _to_sql_array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _squared_distances_expr(
    feature_cols: Sequence[str], centre_exprs: Sequence[str]
) -> Column:
    """Build the squared distance array. ``centre_exprs`` holds one SQL expression per coordinate, ordered by centre."""
    squared_diffs = [
        f"pow({name} - {value}, 2)"
        for name, value in zip(cycle(feature_cols), centre_exprs)
    ]
    return F.expr(
        _to_sql_array(
            " + ".join(terms)
            for terms in np.reshape(squared_diffs, (-1, len(feature_cols)))
        )
    )


def _argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _max_extent(feature_cols: Sequence[str]) -> Column:
    """Return an aggregate expression for the largest range (max - min) of any feature."""
    return F.array_max(F.array(*(F.max(name) - F.min(name) for name in feature_cols)))


def _aggregate_to_grid(
    points: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and point count of each non-empty grid cell."""
    cell_width = CELL_WIDTH
    while True:
        summary = points.groupBy(
            *(F.floor(F.col(name) / cell_width) for name in feature_cols)
        ).agg(
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.count("*").alias("weight"),
            _max_extent(feature_cols).alias("spread"),
        )
        cells = sorted(summary.take(MAX_CELLS + 1))
        max_spread = max((cell.spread for cell in cells), default=0)
        if len(cells) > MAX_CELLS:
            cell_width *= 2
        elif len(cells) < MIN_CELLS and max_spread > 0:
            cell_width = max_spread / 2
        else:
            return np.array([cell.mean for cell in cells]), np.array(
                [float(cell.weight) for cell in cells]
            )


def _best_start(
    cells: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, count])
    initial_centres = (
        _init_kmeans_plus_plus(cells, weights, count, rng) for _ in range(RESTARTS)
    )
    candidates = [
        _run_lloyd_on_grid(cells, weights, centres) for centres in initial_centres
    ]
    return min(
        candidates,
        key=lambda centres: weights
        @ _pairwise_squared_distances(cells, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centres with k-means++, weighting cells by squared distance to the nearest chosen centre."""
    centre_indices, sampling_weights = [], weights
    for _ in range(count):
        centre_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _pairwise_squared_distances(
            cells, cells[centre_indices]
        ).min(axis=1)
    return cells[centre_indices]


def _run_lloyd_on_grid(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(MAX_ITERATIONS):
        membership = (
            _pairwise_squared_distances(cells, centres).argmin(axis=1)
            == np.arange(len(centres))[:, None]
        ) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        means = np.where(sizes > 0, membership @ cells / np.maximum(sizes, 1), centres)
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def _pairwise_squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(cell_axis, centre_axis) ** 2
        for cell_axis, centre_axis in zip(cells.T, centres.T)
    )


def _run_lloyd_iteration(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres_by_k: Mapping[int, np.ndarray],
) -> dict[int, Clustering]:
    """Run one Lloyd iteration for every clustering in a single pass over the points."""
    # Pass centres as data, padded to equal length by repetition, so every iteration reuses the same generated code.
    padded_size = max(centres.size for centres in centres_by_k.values())
    centres_sql = _to_sql_array(
        _to_sql_array(_to_sql_literals(np.resize(centres, padded_size)))
        for centres in centres_by_k.values()
    )
    cluster_stats = (
        points.selectExpr(
            *feature_cols, f"posexplode({centres_sql}) AS (clustering, centres)"
        )
        .withColumn(
            "distances",
            _squared_distances_expr(
                feature_cols, [f"get(centres, {index})" for index in range(padded_size)]
            ),
        )
        .groupBy("clustering", _argmin(F.col("distances")).alias("group"))
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            # Merging partial variances introduces rounding error, even in a cluster of identical points.
            F.when(_max_extent(feature_cols) > 0, sum(map(F.var_pop, feature_cols)))
            .otherwise(0.0)
            .alias("variance"),
        )
        .collect()
    )
    clusterings = {}
    for position, (k, centres) in enumerate(centres_by_k.items()):
        means = centres.copy()
        sizes = np.zeros(len(centres))
        cost = 0.0
        for row in sorted(row for row in cluster_stats if row.clustering == position):
            means[row.group], sizes[row.group] = row.mean, row.size
            cost += row.size * row.variance
        clusterings[k] = Clustering(centres, means, sizes, cost)
    return clusterings


def _update_centres(
    points: DataFrame, feature_cols: Sequence[str], clustering: Clustering
) -> np.ndarray:
    """Return the cluster means, reseeding an empty cluster at the point farthest from its nearest centre."""
    centres = clustering.means.copy()
    if not clustering.sizes.all():
        distance = F.array_min(
            squared_distances_to_centres(feature_cols, centres[clustering.sizes > 0])
        )
        centres[clustering.sizes.argmin()] = (
            points.select(*feature_cols).orderBy(distance.desc(), *feature_cols).first()
        )
    return centres
