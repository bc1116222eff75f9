"""Single-pass approximate order statistics with a deterministic rank error bound.

Spark's quantile sketch works on doubles, which cannot represent a composite sort key of a value and a
64-bit id. Instead, each task sorts its partition and samples keys at a fixed stride, weighting each by the
number of rows it represents. Each task contributes less than one stride of rank error, regardless of the
data distribution. The sketch holds at most ``1 / rank_error`` keys per task and ordering.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.order_statistics import (
    Ordering,
    select_quantile_cuts,
    sort_key_columns,
)


def approx_order_statistics(
    df: DataFrame,
    row_count: int,
    orderings: Sequence[Ordering],
    levels: Sequence[Fraction],
    rank_error: float,
) -> DataFrame:
    """Approximate ``compute_order_statistics`` for a materialized DataFrame of ``row_count`` rows.

    Each cut point is within ``rank_error * row_count`` ranks of the exact one. Quantile levels must be less
    than ``1 - rank_error``. An ordering without a tie-breaker is counted by value rather than sampled, so its
    result is exact, but it should have low cardinality.
    """
    stride = int(rank_error * row_count / max(df.rdd.getNumPartitions(), 1)) + 1
    key_columns = sort_key_columns(orderings)
    key_structs = [
        F.struct(
            F.lit(index).alias("_ordering"),
            *(
                F.when(F.lit(name in ordering.columns), F.col(name)).alias(name)
                for name in key_columns
            ),
            F.lit(stride if ordering.tie_break else 1).alias("_rows"),
        )
        for index, ordering in enumerate(orderings)
    ]
    sorted_keys = df.select(F.inline(F.array(*key_structs))).sortWithinPartitions(
        "_ordering", *key_columns
    )
    sampled_keys = sorted_keys.withColumn(
        "_place", F.monotonically_increasing_id()
    ).filter("_place % _rows = 0")
    sketch = sampled_keys.groupBy("_ordering", *key_columns).agg(
        F.sum("_rows").alias("_rows")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_ordering").orderBy(*key_columns)
    )
    distribution = sketch.withColumns(
        {"_through": cumulative_count, "_count": F.lit(row_count).cast("long")}
    )
    return select_quantile_cuts(distribution, orderings, levels)
