"""Predicates that classify invoice lines as sales, clean lines, purchases, returns or cancellations."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only an uppercase C prefix marks a cancellation; a null invoice number evaluates to false.
_ON_CANCELLED_INVOICE = "invoice_no IS NOT NULL AND startswith(invoice_no, 'C')"


class CleaningRule(NamedTuple):
    """A SQL validation condition and the failure reason assigned to lines that violate it."""

    name: str
    condition: str
    failure: str


CLEANING_RULES = (
    CleaningRule("customer", "customer_id IS NOT NULL", "no_customer"),
    CleaningRule("quantity", "quantity > 0", "bad_quantity"),
    CleaningRule("price", "unit_price > 0", "bad_price"),
    CleaningRule("cancellation", f"NOT ({_ON_CANCELLED_INVOICE})", "cancelled"),
)
CLEAN = "clean"


def on_cancelled_invoice() -> Column:
    """Match lines whose invoice number marks a cancellation."""
    return F.expr(_ON_CANCELLED_INVOICE)


def is_sale() -> Column:
    """Match lines with a positive quantity and price, regardless of customer or invoice type."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def is_return() -> Column:
    """Match lines with a negative quantity and a positive price, regardless of invoice type."""
    return (F.col("quantity") < 0) & (F.col("unit_price") > 0)


def is_cancellation() -> Column:
    """Match lines with a negative quantity on a cancellation invoice."""
    return on_cancelled_invoice() & (F.col("quantity") < 0)


def is_clean() -> Column:
    """Match lines that pass every cleaning rule and therefore count toward customer scores."""
    return reduce(operator.and_, (F.expr(rule.condition) for rule in CLEANING_RULES))


def is_purchase() -> Column:
    """Match clean lines with a non-null invoice date."""
    return is_clean() & F.col("invoice_date").isNotNull()


def cleaning_outcome() -> Column:
    """Return the failure reason of the first violated cleaning rule, or ``clean`` if all pass."""
    when_clauses = " ".join(
        f"WHEN ({rule.condition}) IS NOT TRUE THEN '{rule.failure}'"
        for rule in CLEANING_RULES
    )
    return F.expr(f"CASE {when_clauses} ELSE '{CLEAN}' END")
