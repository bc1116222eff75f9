"""Summarize a batch's keys as a few ranges for Parquet predicate pushdown and data skipping."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import integer_divide

MAX_RANGES = 64
# Bucket width for ids and serial numbers. A Parquet page holds more rows than this, so finer buckets would not help.
ID_BUCKET_WIDTH = 1024

_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class Ranges:
    """Inclusive integer ranges."""

    bounds: tuple[tuple[int, int], ...]

    def widened(self, before: int, after: int) -> "Ranges":
        """Return a copy with each range extended at both ends."""
        return Ranges(tuple((low - before, high + after) for low, high in self.bounds))

    def contain(self, column: str) -> Column:
        """Return a predicate testing whether the column's value falls in any range."""
        return self.overlap(column, column)

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate testing whether the interval from ``start_col`` to ``end_col`` overlaps any range."""
        return F.expr(
            " OR ".join(
                f"({end_col} >= {low} AND {start_col} <= {high})"
                for low, high in self.bounds
            )
            or "false"
        )


def find_covering_ranges(df: DataFrame, column: str, bucket_width: int = 1) -> Ranges:
    """Return at most ``MAX_RANGES`` ranges that cover every value of an integer column and exclude its widest gaps.

    ``df`` should be materialized. Gaps narrower than ``bucket_width`` are ignored, and the width
    increases automatically if the values occupy too many buckets.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    min_max_exprs = (F.min(column).alias("low"), F.max(column).alias("high"))
    buckets = sorted(
        non_null_df.groupBy(integer_divide(column, bucket_width))
        .agg(*min_max_exprs)
        .take(_MAX_BUCKETS + 1)
    )
    if len(buckets) > _MAX_BUCKETS:
        low, high = non_null_df.agg(*min_max_exprs).first()
        return find_covering_ranges(df, column, (high - low) // (_MAX_BUCKETS // 2) + 1)
    if not buckets:
        return Ranges(())
    gaps = [
        (left.high, right.low)
        for left, right in pairwise(buckets)
        if right.low - left.high > bucket_width
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    edges = [
        buckets[0].low,
        *(edge for gap in widest_gaps for edge in gap),
        buckets[-1].high,
    ]
    return Ranges(tuple(zip(edges[0::2], edges[1::2])))
