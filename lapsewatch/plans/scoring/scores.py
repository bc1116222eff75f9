"""Score customers 1 to 5 by quintile.

Scoring avoids a global ranking. A score only depends on how many of four cut points lie below the
customer, so the cut points are computed exactly and the rest is a projection. Recency is bucketed by
value, so equal recencies get equal scores. Frequency and revenue are bucketed by rank with the customer
id as tie-breaker, so the many one-time buyers are spread over several scores. ``ntile`` is not
equivalent: it assigns the remainder rows to different quintiles, and it needs all customers in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.money import round_to_pennies
from lapsewatch.functions.periods import moment
from lapsewatch.functions.segment_rules import build_label_columns
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import join_summary
from lapsewatch.operators.order_statistics import (
    Ordering,
    count_elements_below,
    compute_order_statistics,
    rank_at_or_above,
    rank_at_or_below,
)
from lapsewatch.operators.rank_sketch import approx_order_statistics
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.scoring.metrics import (
    QUINTILE_LEVELS,
    customer_totals,
    recency,
    filter_scorable,
    get_snapshot_time,
)
from lapsewatch.schemas import MONEY_TYPE, SCORES_SCHEMA, MAX_SCORE

# Recency sorts in the opposite order to last purchase, so its bucket edges are taken from the other end.
_BY_LAST_PURCHASE = Ordering("last_purchase", rank_at_or_above)
_BY_RECENCY = Ordering("recency", rank_at_or_below)
_BY_FREQUENCY = Ordering("frequency", rank_at_or_below, "customer_id")
_BY_REVENUE = Ordering("monetary", rank_at_or_below, "customer_id")
_ORDERINGS = (_BY_LAST_PURCHASE, _BY_FREQUENCY, _BY_REVENUE)

# The four inner cut points plus the maximum, which gives the overall latest purchase without an extra pass.
_LEVELS = QUINTILE_LEVELS[1:]
_NUM_CUT_POINTS = MAX_SCORE - 1


def score_totals(totals: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add recency and RFM scores to the output of ``customer_totals``, scoring each group independently.

    Other columns are preserved. ``monetary`` is ranked unrounded and returned rounded to pennies.
    """
    return score_stored_totals(materialize(filter_scorable(totals)), groups)


def score_stored_totals(customers: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Like ``score_totals``, for input already filtered to scorable customers and cheap to scan three times."""
    cut_points = compute_order_statistics(customers, _ORDERINGS, _LEVELS, groups)
    latest_purchase = F.get(_BY_LAST_PURCHASE.cuts, _NUM_CUT_POINTS)["last_purchase"]
    recency_edges = F.transform(
        _BY_LAST_PURCHASE.cuts, lambda cut_point: recency(cut_point["last_purchase"])
    )
    cut_points = cut_points.withColumn(
        "snapshot_at", get_snapshot_time(latest_purchase)
    ).withColumn("recency_edges", recency_edges)
    return _apply_cut_points(customers, cut_points, groups)


def score_lines(lines: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The score table for raw invoice lines. Lines with a null group take no part."""
    clean_lines = clean(lines.dropna(subset=list(groups)) if groups else lines)
    return score_totals(customer_totals(clean_lines, groups), groups).select(
        *groups, *SCORES_SCHEMA
    )


def segment_lines(lines: DataFrame) -> DataFrame:
    """The score table for raw invoice lines, with segment, priority, action and tier."""
    return score_lines(lines).withColumns(build_label_columns())


def score_totals_approximately(
    totals: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Like ``score_totals``, but estimate cut points from one quantile sketch instead of two passes and a sort.

    The frequency and revenue cut points are guaranteed to be within ``rank_error * n`` ranks of the exact ones.
    Recency has at most one distinct value per calendar day, so its edges are exact, as are the metrics.
    """
    customers = materialize(filter_scorable(totals))
    customer_count, latest_purchase = customers.agg(
        F.count("*"), F.max("last_purchase")
    ).first()
    customers = customers.withColumn(
        "snapshot_at", get_snapshot_time(moment(latest_purchase))
    )
    metrics = customers.withColumn("recency", recency("last_purchase"))
    orderings = (_BY_RECENCY, _BY_FREQUENCY, _BY_REVENUE)
    cut_points = approx_order_statistics(
        metrics, customer_count, orderings, _LEVELS[:_NUM_CUT_POINTS], rank_error
    )
    return _apply_cut_points(
        customers,
        cut_points.withColumn("recency_edges", F.col(_BY_RECENCY.cuts)["recency"]),
    )


def preview_scores(scores: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows by customer id, to preview a run's output."""
    return scores.orderBy("customer_id").limit(num_rows)


def _apply_cut_points(
    customers: DataFrame, cut_points: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    score_columns = {
        "r_score": MAX_SCORE
        - count_elements_below("recency_edges", _NUM_CUT_POINTS, "recency"),
        "f_score": 1 + _BY_FREQUENCY.cuts_below(_NUM_CUT_POINTS),
        "m_score": 1 + _BY_REVENUE.cuts_below(_NUM_CUT_POINTS),
    }
    derived_columns = {
        "monetary": round_to_pennies("monetary").cast(MONEY_TYPE),
        "rfm_score": F.col("r_score") + F.col("f_score") + F.col("m_score"),
        "rfm_segment": (
            F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")
        ).cast("string"),
    }
    return (
        join_summary(
            customers, cut_points.drop(_BY_LAST_PURCHASE.cuts, _BY_RECENCY.cuts), groups
        )
        .withColumn("recency", recency("last_purchase"))
        .withColumns(score_columns)
        .withColumns(derived_columns)
        .drop("recency_edges", _BY_FREQUENCY.cuts, _BY_REVENUE.cuts)
    )
