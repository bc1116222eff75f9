"""Compute exact order statistics for several orderings without sorting the full table.

The first pass builds a quantile sketch for each ordering and derives a narrow band guaranteed to
contain each target rank. The second pass keeps the rows inside the bands and only counts the rest,
so few rows are shuffled and sorted. Sketch accuracy affects the amount of work, but never
the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lapsewatch.functions.arithmetic import integer_divide
from lapsewatch.functions.periods import epoch_seconds
from lapsewatch.operators.lookups import join_summary
from lapsewatch.operators.running import with_running_totals

# The sketch's relative rank error is at most 1/SKETCH_ACCURACY. Bands extend twice that far; the extra
# margin covers rank rounding for groups with at least MIN_BANDED_ROWS rows.
SKETCH_ACCURACY = 1000
BAND_HALF_WIDTH = 2 / SKETCH_ACCURACY
MIN_BANDED_ROWS = 3 * SKETCH_ACCURACY

RankRule = Callable[[Fraction, Column], Column]


def rank_at_or_below(level: Fraction, count: Column) -> Column:
    """Return the 1-based rank of the last of ``count`` values at or below the interpolated quantile."""
    return integer_divide((count - 1) * level.numerator, level.denominator) + 1


def rank_at_or_above(level: Fraction, count: Column) -> Column:
    """Return the 1-based rank of the first of ``count`` values at or above the interpolated quantile."""
    return count + 1 - rank_at_or_below(1 - level, count)


def nearest_rank(level: Fraction, count: Column) -> Column:
    """Return the 1-based rank given by the nearest-rank method, ``ceil(level * count)``."""
    return integer_divide(
        count * level.numerator + (level.denominator - 1), level.denominator
    )


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order and the rule that maps a quantile level to a rank.

    ``value`` names a non-null integer, decimal or timestamp column, and ``tie_break`` an integer column.
    """

    value: str
    rank: RankRule
    tie_break: str | None = None

    @property
    def columns(self) -> list[str]:
        """The sort key columns."""
        return [self.value, self.tie_break] if self.tie_break else [self.value]

    @property
    def cuts(self) -> str:
        """The name of the output column, which holds an array of the sort keys at each quantile level."""
        return f"{self.value}_cuts"

    def cuts_below(self, count: int) -> Column:
        """Count how many of the first ``count`` cut points are strictly below the row. Requires the ``cuts`` column."""
        return count_elements_below(
            self.cuts, count, f"struct({', '.join(self.columns)})"
        )


def count_elements_below(array_expr: str, count: int, value_expr: str) -> Column:
    """Count how many of the first ``count`` array elements are below a value. Unrolled because lambdas lack codegen."""
    return F.expr(
        " + ".join(
            f"int(get({array_expr}, {index}) < {value_expr})" for index in range(count)
        )
    )


def compute_order_statistics(
    df: DataFrame,
    orderings: Sequence[Ordering],
    levels: Sequence[Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null group with each ordering's ``cuts`` at the ascending quantile ``levels``.

    ``df`` is read twice, so it should be materialized.
    """
    cell_counts = _count_by_cell(
        _with_bands(df, orderings, levels, group_cols),
        orderings,
        len(levels),
        group_cols,
    )
    order_by = ["_zone", *sort_key_columns(orderings)]
    cell_counts = with_running_totals(
        cell_counts, {"_through": "_rows"}, order_by, [*group_cols, "_ordering"]
    )
    return select_quantile_cuts(cell_counts, orderings, levels, group_cols)


def select_quantile_cuts(
    cell_counts: DataFrame,
    orderings: Sequence[Ordering],
    levels: Sequence[Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Select quantile cut points from a cumulative histogram.

    Each cell covers ``_rows`` of the ``_count`` rows in an ``_ordering`` and ends at rank ``_through``.
    """
    count = F.col("_count")
    ranks_by_rule = {
        rule: F.array(*(rule(level, count) for level in levels))
        for rule in {ordering.rank for ordering in orderings}
    }
    target_ranks = F.array(*(ranks_by_rule[ordering.rank] for ordering in orderings))[
        F.col("_ordering")
    ]
    matched_df = cell_counts.withColumn("_rank", F.explode(target_ranks)).filter(
        "_rank > _through - _rows AND _rank <= _through"
    )
    return matched_df.groupBy(*group_cols).agg(
        *(_cuts(ordering, index) for index, ordering in enumerate(orderings))
    )


def _sort_coordinate(df: DataFrame, ordering: Ordering) -> Column:
    """Map the sort key to a non-decreasing double. The tie-breaker spreads equal values over a fraction of one step."""
    data_type = df.schema[ordering.value].dataType
    if isinstance(data_type, TimestampNTZType):
        value = epoch_seconds(ordering.value).cast("double")
        step = 1e-6
    else:
        value = F.col(ordering.value).cast("double")
        step = 10.0 ** -getattr(data_type, "scale", 0)
    if ordering.tie_break is None:
        return value
    # The fourth root of a 64-bit integer is below 2^16 and separates both small and large ids.
    fourth_root = F.expr(
        f"signum({ordering.tie_break}) * sqrt(sqrt(abs(double({ordering.tie_break}))))"
    )
    return value + fourth_root * (step / 2**19)


def _with_bands(
    df: DataFrame,
    orderings: Sequence[Ordering],
    levels: Sequence[Fraction],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add each row's sort coordinates, along with its group's row count and band edges."""
    coordinates = [_sort_coordinate(df, ordering) for ordering in orderings]
    lower_levels = [max(level - BAND_HALF_WIDTH, 0.0) for level in levels]
    upper_levels = [min(level + BAND_HALF_WIDTH, 1.0) for level in levels]
    edges = F.array(
        *(
            F.percentile_approx(
                coordinate, lower_levels + upper_levels, SKETCH_ACCURACY
            )
            for coordinate in coordinates
        )
    )
    bands = df.groupBy(*group_cols).agg(
        F.count("*").alias("_count"), edges.alias("_edges")
    )
    df = df.withColumn("_coordinates", F.array(*coordinates))
    return join_summary(df, bands, group_cols)


def _count_by_cell(
    banded_df: DataFrame,
    orderings: Sequence[Ordering],
    num_bands: int,
    group_cols: Sequence[str],
) -> DataFrame:
    """Count rows per ordering and interval between band edges. Rows inside a band are also grouped by sort key."""
    bands_entered_sql = " + ".join(
        f"int(_at >= get(_edges, {band}))" for band in range(num_bands)
    )
    bands_passed_sql = " + ".join(
        f"int(_at > get(_edges, {num_bands + band}))" for band in range(num_bands)
    )
    binned_df = (
        banded_df.select("*", F.posexplode("_coordinates").alias("_ordering", "_at"))
        .withColumn("_edges", F.expr("get(_edges, _ordering)"))
        .withColumns(
            {"_entered": F.expr(bands_entered_sql), "_passed": F.expr(bands_passed_sql)}
        )
        .withColumn(
            "_kept", F.expr(f"_entered > _passed OR _count < {MIN_BANDED_ROWS}")
        )
    )
    sort_key_exprs = []
    for name in sort_key_columns(orderings):
        ordering_indices = ", ".join(
            str(index)
            for index, ordering in enumerate(orderings)
            if name in ordering.columns
        )
        sort_key_exprs.append(
            F.expr(
                f"if(_kept AND _ordering IN ({ordering_indices}), {name}, NULL) AS {name}"
            )
        )
    zone = F.expr("_entered + _passed AS _zone")
    return binned_df.groupBy(
        *group_cols, "_count", "_ordering", zone, *sort_key_exprs
    ).agg(F.count("*").alias("_rows"))


def sort_key_columns(orderings: Sequence[Ordering]) -> list[str]:
    """Return the distinct sort key columns of all orderings, with tie-breakers last."""
    tie_break_cols = [
        ordering.tie_break for ordering in orderings if ordering.tie_break
    ]
    return list(
        dict.fromkeys([*(ordering.value for ordering in orderings), *tie_break_cols])
    )


def _cuts(ordering: Ordering, index: int) -> Column:
    outside_band_error = F.raise_error(
        f"A rank of {ordering.value} lies outside its sketched band."
    )
    sort_key = F.when(F.col(ordering.value).isNull(), outside_band_error).otherwise(
        F.struct(*ordering.columns)
    )
    return F.sort_array(
        F.collect_list(F.when(F.col("_ordering") == index, sort_key))
    ).alias(ordering.cuts)
