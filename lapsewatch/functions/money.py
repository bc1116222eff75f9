"""Exact monetary arithmetic and currency formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import ColumnOrName, total
from lapsewatch.schemas import AMOUNT_TYPE, MONEY_TOTAL_TYPE

CURRENCY_SIGN = "£"


def line_amount() -> Column:
    """Return quantity times unit price, unrounded."""
    return (F.col("quantity") * F.col("unit_price")).cast(AMOUNT_TYPE)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the ``total`` of amounts already rounded to pennies, cast to the reporting type."""
    return total(amount, where).cast(MONEY_TOTAL_TYPE)


def round_to_pennies(amount: ColumnOrName) -> Column:
    """Round to two decimal places using HALF_EVEN (banker's rounding)."""
    return F.bround(amount, 2)


def format_currency(amount: ColumnOrName, places: int = 2) -> Column:
    """Format an amount as currency, e.g. ``£1,234.50``, using HALF_UP rounding."""
    return F.concat(
        F.lit(CURRENCY_SIGN), F.format_number(F.round(amount, places), places)
    )


def format_currency_thousands(amount: ColumnOrName) -> Column:
    """Format an amount in thousands for chart labels, e.g. ``£823K``, using HALF_EVEN rounding."""
    thousands = (F.bround(amount, -3) / 1000).cast("decimal(38,0)")
    return F.concat(F.lit(CURRENCY_SIGN), thousands.cast("string"), F.lit("K"))
