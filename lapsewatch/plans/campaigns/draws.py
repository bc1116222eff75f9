"""Customer sampling, control group assignment and uplift measurement.

Randomization uses a seeded hash of the customer id, so results do not depend on row order,
partitioning or task retries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, total
from lapsewatch.functions.periods import moment
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.operators.running import top_per_group, with_running_totals
from lapsewatch.plans.value.spending import aggregate_customer_spend
from lapsewatch.schemas import METRICS
from lapsewatch.sources.datasets import OutputFolder

AUDIENCE_SCHEMA = {
    "customer_id": "bigint",
    "sent_at": "timestamp_ntz",
    "arm": "string",
    "recommended_action": "string",
}


def assign_arms(
    segments: DataFrame, holdout_one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Split customers into target and control arms, stratified by action and revenue tier.

    Exactly one in ``holdout_one_in`` customers per stratum, rounded down, is assigned to the control arm.
    """
    strata_columns = ["recommended_action", "revenue_tier"]
    customers = segments.select("customer_id", *strata_columns)
    ranked = with_running_totals(
        customers, {"draw": F.lit(1)}, _random_order(seed), strata_columns
    )
    arm = F.when(
        F.col("draw") * holdout_one_in <= F.col("draw_overall"), "control"
    ).otherwise("target")
    return ranked.select(*customers.columns, arm.alias("arm"))


def write_audiences(
    segments: DataFrame,
    output: OutputFolder,
    sent_at: datetime | None = None,
    holdout_one_in: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Write ``audiences`` partitioned by arm and action, and return the stored dataset.

    ``sent_at`` is the campaign send time. If omitted, the audiences are a draft and no responses are attributed to them.
    """
    audiences = assign_arms(segments, holdout_one_in, seed).withColumn(
        "sent_at", moment(sent_at)
    )
    return output.replace(
        "audiences", audiences, partition_by=["arm", "recommended_action"]
    )


def compare_arms(audiences: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare target and control response rates for each action with a two-proportion z-test.

    Only purchases at or after the customer's ``sent_at`` count as responses. ``uplift`` is the target response
    rate minus the control rate. ``z_score`` is the uplift divided by the pooled standard error; an absolute
    value above about 2 is statistically significant.
    """
    send_time_lookup = SkewAwareLookup(
        audiences.select("customer_id", "sent_at"), "customer_id"
    )
    spend = aggregate_customer_spend(
        send_time_lookup.join(purchases).filter(
            F.col("invoice_date") >= F.col("sent_at")
        )
    )
    agg_exprs = []
    for arm in ("target", "control"):
        in_arm = F.col("arm") == arm
        agg_exprs += [
            F.count_if(in_arm).alias(f"{arm}_customers"),
            F.count_if(in_arm & F.col("monetary").isNotNull()).alias(f"{arm}_buyers"),
            total("monetary", in_arm).alias(f"{arm}_revenue"),
        ]
    action_stats = (
        audiences.join(spend, "customer_id", "left")
        .groupBy("recommended_action")
        .agg(*agg_exprs)
    )

    uplift = safe_divide("target_buyers", "target_customers") - safe_divide(
        "control_buyers", "control_customers"
    )
    pooled_rate = F.expr(
        "(target_buyers + control_buyers) / (target_customers + control_customers)"
    )
    variance = safe_divide(
        pooled_rate * (1 - pooled_rate), "target_customers"
    ) + safe_divide(pooled_rate * (1 - pooled_rate), "control_customers")
    return action_stats.withColumns(
        {"uplift": uplift, "z_score": safe_divide(uplift, F.sqrt(variance))}
    )


def sample_per_segment(
    segments: DataFrame, sample_size: int = 500, seed: int = 2
) -> DataFrame:
    """Sample up to ``sample_size`` customers per segment, weighted by the inverse of the sampling fraction."""
    # Safe to broadcast: one row per segment.
    segment_sizes = F.broadcast(
        segments.groupBy("segment").agg(F.count("*").alias("population"))
    )
    sampled = top_per_group(
        segments, ["segment"], _random_order(seed), sample_size
    ).join(segment_sizes, "segment")
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled.select(
        "customer_id", "segment", *METRICS, weight.alias("sample_weight")
    )


def _random_order(seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), "customer_id"), F.col("customer_id")]
