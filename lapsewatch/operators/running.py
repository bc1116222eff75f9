"""Exact row numbers and running aggregates that scale to large or skewed groups.

A standard window sends a whole group to one task. These operators range-partition by group and
sort key, so a large group spans many partitions. Each partition is aggregated locally and then
combined with the aggregate of the group's preceding partitions. The partitioned data is checkpointed
because range boundaries are sampled and would otherwise change between evaluations.

``order_by`` must be unique within a group; equal sort keys cannot be split across partitions.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import ColumnOrName
from lapsewatch.operators.lineage import materialize

_RANGE_ID_COLUMN = "_range"


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str = "place",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. Without groups, the output partitions are also in sort order."""
    if groups:
        return with_running_totals(
            rows, {output_column: F.lit(1)}, order_by, groups
        ).select(*rows.columns, output_column)
    # Row ids are consecutive within a partition, so numbering a sorted range avoids a window's second shuffle.
    partitioned = _range_partition(rows, order_by, groups).sortWithinPartitions(
        *order_by
    )
    partitioned = materialize(
        partitioned.withColumn("_row", F.monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_rows")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_ranges_window(groups)), F.lit(0)
    )
    # Safe to broadcast: one row per partition.
    offsets = F.broadcast(
        range_stats.select(
            _RANGE_ID_COLUMN,
            (preceding_count + 1 - F.col("_first_row")).alias("_shift"),
        )
    )
    return partitioned.join(offsets, _RANGE_ID_COLUMN).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias(output_column)
    )


def with_running_totals(
    rows: DataFrame,
    amounts: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a group total ``<name>_overall`` for each entry in ``amounts``."""
    return _with_running_aggregates(
        rows, amounts, order_by, groups, F.sum, _sum_ignoring_nulls
    )


def with_running_maxima(
    rows: DataFrame,
    values: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running maximum ``<name>`` and a group maximum ``<name>_overall`` for each entry in ``values``."""
    return _with_running_aggregates(rows, values, order_by, groups, F.max, F.greatest)


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``place``.

    Up to Spark's window group limit threshold, each task truncates every group to ``limit`` rows before
    the shuffle, so a standard window is safe. Larger limits fall back to range-partitioned row numbering.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        ranked = rows.withColumn(
            "place", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(rows, order_by, groups=groups)
    return ranked.filter(F.col("place") <= limit).withColumn(
        "place", F.col("place").cast("int")
    )


def top_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, numbered in ``place``. Only those rows enter the single-partition window."""
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def _with_running_aggregates(
    rows: DataFrame,
    values: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    groups: Sequence[str],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(_range_partition(rows, order_by, groups))
    partial_aggs = partitioned.groupBy(*groups, _RANGE_ID_COLUMN).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(*groups)
    cross_range_aggs = partial_aggs.select(
        *groups,
        _RANGE_ID_COLUMN,
        F.count("*").over(group_window).alias("_ranges"),
        *(
            aggregate(name)
            .over(_preceding_ranges_window(groups))
            .alias(f"_{name}_earlier")
            for name in values
        ),
        *(
            aggregate(name).over(group_window).alias(f"_{name}_overall")
            for name in values
        ),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    cross_range_aggs = F.broadcast(cross_range_aggs.filter("_ranges > 1"))

    local_window = Window.partitionBy(*groups, _RANGE_ID_COLUMN).orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = []
    for name, value in values.items():
        agg_exprs.append(
            combine(
                F.col(f"_{name}_earlier"), aggregate(value).over(running_frame)
            ).alias(name)
        )
        agg_exprs.append(
            F.coalesce(
                f"_{name}_overall", aggregate(value).over(unbounded_frame)
            ).alias(f"{name}_overall")
        )
    # Hash partitioning would assign several ranges to some tasks and leave others idle.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), _RANGE_ID_COLUMN
    )
    return _join_runs(repartitioned, cross_range_aggs, groups).select(
        *rows.columns, *agg_exprs
    )


def _sum_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _range_partition(
    rows: DataFrame, order_by: Sequence[ColumnOrName], groups: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(*groups, *order_by).withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    )


def _preceding_ranges_window(groups: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_runs(
    partitioned: DataFrame, range_aggs: DataFrame, groups: Sequence[str]
) -> DataFrame:
    join_keys = [*groups, _RANGE_ID_COLUMN]
    range_aggs = range_aggs.withColumnsRenamed(
        {key: f"_run_{key}" for key in join_keys}
    )
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(f"_run_{key}")) for key in join_keys),
    )
    return partitioned.join(range_aggs, join_condition, "left")
