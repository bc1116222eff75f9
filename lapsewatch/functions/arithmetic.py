"""Null-safe sums and division helpers that avoid divide-by-zero errors and double rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_amount = (
        to_column(amount) if where is None else F.when(where, to_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is zero."""
    return F.try_divide(
        to_column(dividend).cast("double"), to_column(divisor).cast("double")
    )


def share(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` as a double, or 0 if either operand is zero or null."""
    return F.coalesce(
        F.when(to_column(dividend) != 0, safe_divide(dividend, divisor)), F.lit(0.0)
    )


def divide_and_round(
    dividend: ColumnOrName, count: ColumnOrName, places: int, half_even: bool = False
) -> Column:
    """Return ``dividend / count`` rounded once to ``places`` decimals, or null if ``count`` is zero.

    Spark's decimal division rounds to its own fixed scale, which can turn a value just below
    the midpoint into a tie. Rounding from the remainder avoids this double rounding. Uses
    HALF_UP (ties away from zero) unless ``half_even`` is set.
    """
    dividend = to_column(dividend).cast("decimal(38,6)")
    count = to_column(count)
    scaled = F.abs(dividend) * 10**places
    remainder = F.try_mod(scaled, count)
    quotient = F.try_divide(scaled - remainder, count)
    round_up_on_tie = quotient % 2 == 1 if half_even else F.lit(True)
    round_up = (remainder * 2 > count) | ((remainder * 2 == count) & round_up_on_tie)
    return (
        (quotient + round_up.cast("int")) * F.signum(dividend).cast("int") / 10**places
    )
