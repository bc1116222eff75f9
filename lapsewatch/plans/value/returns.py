"""Returns and cancellations, which scoring excludes from a customer's revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, total
from lapsewatch.functions.line_rules import is_cancellation, is_clean, is_return
from lapsewatch.functions.money import line_amount
from lapsewatch.functions.segment_rules import revenue_tier
from lapsewatch.operators.as_of import join_latest_event
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import broadcast_if_small
from lapsewatch.plans.cleaning.lines import get_dated_purchases


def compute_net_revenue(lines: DataFrame) -> DataFrame:
    """Compute each customer's gross revenue, returns and net revenue, with the tier before and after returns."""
    sales_and_returns = lines.filter(
        F.col("customer_id").isNotNull() & (is_clean() | is_return())
    )
    customer_revenue = sales_and_returns.groupBy("customer_id").agg(
        total(line_amount(), F.col("quantity") > 0).alias("gross_revenue"),
        total(-line_amount(), F.col("quantity") < 0).alias("returned_value"),
    )
    net_revenue = F.col("gross_revenue") - F.col("returned_value")
    return customer_revenue.withColumns(
        {
            "net_revenue": net_revenue,
            "return_rate": safe_divide("returned_value", "gross_revenue"),
            "gross_tier": revenue_tier("gross_revenue"),
            "net_tier": revenue_tier(net_revenue),
        }
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """As-of join each cancellation line to the customer's latest purchase of the same product, if any."""
    join_keys = ["customer_id", "stock_code"]
    output_columns = ["invoice_no", *join_keys, "invoice_date", "quantity"]
    # Lines have no primary key, and duplicates need distinct ids to be distributed across tasks.
    row_id = F.monotonically_increasing_id().alias("row_id")
    cancellations = materialize(
        lines.filter(is_cancellation()).select(*output_columns, row_id)
    )
    candidate_purchases = (
        get_dated_purchases(lines)
        .groupBy(*join_keys, "invoice_date")
        .agg(
            F.max("invoice_no").alias("original_invoice_no"),
            F.sum("quantity").alias("bought_quantity"),
        )
        .join(
            broadcast_if_small(cancellations.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
    )
    status = (
        F.when(F.col("event").isNull(), "unmatched")
        .when(F.col("event.bought_quantity") + F.col("quantity") < 0, "excess")
        .otherwise("matched")
    )
    return join_latest_event(
        cancellations, candidate_purchases, join_keys, "invoice_date", "row_id"
    ).select(
        *output_columns,
        F.col("event.invoice_date").alias("original_date"),
        "event.original_invoice_no",
        "event.bought_quantity",
        status.alias("status"),
    )
