"""Product recommendations for campaign audiences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide
from lapsewatch.functions.segment_rules import qualifies_for
from lapsewatch.operators.lookups import broadcast_if_small
from lapsewatch.operators.running import top_per_group, with_row_number
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.scoring.scores import score_lines, segment_lines
from lapsewatch.plans.value.spending import get_top_value_by_spend, aggregate_spend_by
from lapsewatch.schemas import METRICS

WIN_BACK_ACTION = "VIP Win-Back Offer"


def get_lapsed_vips(lines: DataFrame) -> DataFrame:
    """Return customers matching the win-back rule, ranked by descending revenue, with their top product by spend."""
    vips = broadcast_if_small(
        score_lines(lines)
        .filter(qualifies_for(WIN_BACK_ACTION))
        .select("customer_id", *METRICS)
    )
    # If the VIPs are broadcast, Spark pushes the semi join below the aggregation; otherwise it aggregates first.
    product_spend = aggregate_spend_by(clean(lines), "stock_code").join(
        vips, "customer_id", "left_semi"
    )
    enriched_vips = vips.join(
        get_top_value_by_spend(product_spend, "stock_code"), "customer_id", "left"
    )
    return with_row_number(enriched_vips, [F.desc("monetary"), "customer_id"]).select(
        "customer_id",
        "place",
        *METRICS,
        F.col("stock_code").alias("favourite_stock_code"),
        F.lit(WIN_BACK_ACTION).alias("recommended_action"),
    )


def get_top_products_by_segment(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return each segment's top products by revenue, with the share of its customers who bought each one."""
    customer_segments = segment_lines(lines).select("customer_id", "segment")
    # Safe to broadcast: one row per segment.
    segment_sizes = F.broadcast(
        customer_segments.groupBy("segment").agg(F.count("*").alias("customers"))
    )
    product_totals = (
        aggregate_spend_by(clean(lines), "stock_code")
        .join(customer_segments, "customer_id")
        .groupBy("segment", "stock_code")
        .agg(F.sum("spend").alias("revenue"), F.count("*").alias("buyers"))
    )
    top_products = top_per_group(
        product_totals, ["segment"], [F.desc("revenue"), "stock_code"], limit
    ).join(segment_sizes, "segment")
    buyer_share = safe_divide("buyers", "customers").alias("buyer_share")
    return top_products.select(
        "segment", "stock_code", "place", "revenue", "buyers", buyer_share
    )
