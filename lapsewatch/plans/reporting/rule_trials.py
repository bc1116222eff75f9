"""Coverage and impact analysis of segment rules across the 125 score combinations and their customers."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.money import sum_money
from lapsewatch.functions.segment_rules import (
    ACTION_RULES,
    FALLBACK_SEGMENT,
    SEGMENT_RULES,
    RuleSet,
    build_label_columns,
    prioritize_rule,
)
from lapsewatch.schemas import SCORE_DIGITS, MAX_SCORE
from lapsewatch.sources.tables import create_small_dataframe


def aggregate_score_cells(scores: DataFrame) -> DataFrame:
    """Aggregate customers and revenue for every valid (``on_grid``) score combination and any invalid ones in the data."""
    combinations = itertools.product(range(1, MAX_SCORE + 1), repeat=len(SCORE_DIGITS))
    grid = create_small_dataframe(
        scores.sparkSession, combinations, dict.fromkeys(SCORE_DIGITS, "int")
    )
    return (
        scores.unionByName(grid, allowMissingColumns=True)
        .groupBy(*SCORE_DIGITS)
        .agg(
            F.count("customer_id").alias("customers"),
            sum_money("monetary").alias("revenue"),
        )
        .withColumn(
            "on_grid",
            (F.least(*SCORE_DIGITS) >= 1) & (F.greatest(*SCORE_DIGITS) <= MAX_SCORE),
        )
    )


def build_labelled_grid(scores: DataFrame) -> DataFrame:
    """Return every valid score combination with its segment, action, customer count and revenue."""
    grid = aggregate_score_cells(scores).filter("on_grid")
    label_columns = [
        label.alias(name)
        for name, label in build_label_columns().items()
        if name != "revenue_tier"
    ]
    return grid.select(*SCORE_DIGITS, *label_columns, "customers", "revenue")


def compute_rule_coverage(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate the score combinations, customers and revenue assigned to each draft rule and each rule set's fallback."""
    fallbacks = rules.select(
        "rule_set", F.lit(FALLBACK_SEGMENT).alias("segment_name")
    ).distinct()
    rules = rules.unionByName(fallbacks, allowMissingColumns=True)

    # Use the recency score as the join key to get an equi-join, then filter on the exact rule bounds.
    min_r_score = F.coalesce("r_min", F.lit(1))
    max_r_score = F.coalesce("r_max", F.lit(MAX_SCORE))
    recency_keys = F.sequence(_recency_key(min_r_score), _recency_key(max_r_score))
    within_bounds = " AND ".join(
        f"({s}_score < {s}_min OR {s}_score > {s}_max) IS NOT TRUE" for s in "rfm"
    )
    cells = aggregate_score_cells(scores).withColumn(
        "recency_key", _recency_key(F.col("r_score"))
    )
    matches = cells.join(
        rules.withColumn("recency_key", F.explode(recency_keys)), "recency_key"
    ).filter(within_bounds)

    rule = F.struct("rule_set", "rule_id", "segment_name")
    precedence = F.struct(F.col("rule_id").isNull(), "rule_order", "rule_id")
    first_matches = matches.groupBy("rule_set", *cells.columns).agg(
        F.min_by(rule, precedence).alias("rule")
    )
    coverage = (
        first_matches.unionByName(
            rules.select(rule.alias("rule")), allowMissingColumns=True
        )
        .groupBy("rule.rule_set", "rule.rule_id", "rule.segment_name")
        .agg(
            F.count_if("on_grid").cast("int").alias("cells"),
            total("customers").alias("customers"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return coverage.withColumn("unreachable", F.col("cells") == 0)


def compute_rule_promotion_impact(
    scores: DataFrame, segment: str, action: str
) -> DataFrame:
    """Summarize the customers whose labels would change if the given segment and action rules were evaluated first."""
    proposed_labels = build_label_columns(
        RuleSet(
            prioritize_rule(SEGMENT_RULES, segment),
            prioritize_rule(ACTION_RULES, action),
        )
    )
    comparison = scores.withColumns(build_label_columns()).withColumns(
        {
            "proposed_segment": proposed_labels["segment"],
            "proposed_action": proposed_labels["recommended_action"],
        }
    )
    return (
        comparison.filter(
            "segment != proposed_segment OR recommended_action != proposed_action"
        )
        .groupBy(
            "segment",
            "proposed_segment",
            "recommended_action",
            "proposed_action",
            "revenue_tier",
        )
        .agg(F.count("*").alias("customers"), sum_money("monetary").alias("revenue"))
    )


def _recency_key(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(1)), F.lit(MAX_SCORE))
