"""Backfill point-in-time scores as of the end of each past month.

Invoice lines are scanned once rather than once per month, and aggregated into monthly increments per
customer. Running sums of those increments give each month's metrics, and all months are scored
together, each as a separate population.
"""

import operator
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.periods import format_month, month_number, month_text
from lapsewatch.functions.segment_rules import build_label_columns
from lapsewatch.operators.lineage import materialize
from lapsewatch.plans.cleaning.lines import get_dated_purchases
from lapsewatch.plans.scoring.scores import score_stored_totals
from lapsewatch.schemas import METRICS, SCORES_SCHEMA, to_ddl
from lapsewatch.sources.datasets import OutputFolder

SCORE_HISTORY_SCHEMA = {
    "score_month": "string",
    **{name: SCORES_SCHEMA[name] for name in ("customer_id", *METRICS, "rfm_segment")},
    "segment": "string",
}
HISTORY_DATASET = "score_history"


def compute_monthly_scores(lines: DataFrame) -> DataFrame:
    """For each month with purchases, score every customer who had made a purchase by the end of that month."""
    totals = _compute_month_end_totals(lines)
    months = list(_compute_monthly_digests(totals))
    return _score_months(totals, months, wanted=months)


def backfill_history(
    lines: DataFrame, output: OutputFolder, rerun: Collection[str] = ()
) -> DataFrame:
    """Write month partitions that are missing, stale or listed in ``rerun`` (``yyyy-MM``), and return the table.

    Each partition stores a digest of the customer totals through month end. If it was written before the month
    closed or before late-arriving data, the digest no longer matches and it is recomputed along with all later
    months. Other partitions are left untouched, so an interrupted backfill resumes where it stopped.
    """
    totals = _compute_month_end_totals(lines)
    digests = _compute_monthly_digests(totals)
    stored_schema = to_ddl({**SCORE_HISTORY_SCHEMA, "digest": "bigint"})
    stored_digests = set()
    if output.partitions(HISTORY_DATASET, "score_month"):
        stored_digests = set(
            output.read(HISTORY_DATASET, stored_schema)
            .select("score_month", "digest")
            .distinct()
            .collect()
        )
    pending_months = [
        month
        for month, digest in digests.items()
        if (month_text(month), digest) not in stored_digests
        or month_text(month) in rerun
    ]
    month_labels = list(map(month_text, digests))
    if pending_months or not stored_digests:
        digest_map = F.map_from_arrays(
            F.lit(month_labels).cast("array<string>"), F.lit(list(digests.values()))
        )
        scores = _score_months(totals, list(digests), pending_months)
        scores = scores.withColumn(
            "digest", digest_map[F.col("score_month")].cast("bigint")
        )
        output.replace_partitions(HISTORY_DATASET, scores, "score_month")
    return (
        output.read(HISTORY_DATASET, stored_schema)
        .filter(F.col("score_month").isin(month_labels))
        .select(*SCORE_HISTORY_SCHEMA)
    )


def _compute_month_end_totals(lines: DataFrame) -> DataFrame:
    """Compute cumulative totals per customer and purchase month, with their next purchase month in ``next_month``.

    Both windows run over monthly aggregates, so window partition size is bounded by the number of months.
    """
    invoice_months = (
        get_dated_purchases(lines)
        .groupBy(
            "customer_id", "invoice_no", month_number("invoice_date").alias("month")
        )
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("total_price").alias("revenue"),
        )
        .withColumn(
            "opened_in",
            F.min("month").over(Window.partitionBy("customer_id", "invoice_no")),
        )
    )
    monthly_increments = invoice_months.groupBy("customer_id", "month").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count(
            F.when(F.col("month") == F.col("opened_in"), F.col("invoice_no"))
        ).alias("new_invoices"),
        F.sum("revenue").alias("revenue"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    totals = monthly_increments.select(
        "customer_id",
        "month",
        F.lead("month").over(customer_window).alias("next_month"),
        "last_purchase",
        F.sum("new_invoices").over(customer_window).alias("frequency"),
        F.sum("revenue").over(customer_window).alias("monetary"),
    )
    return materialize(totals)


def _compute_monthly_digests(totals: DataFrame) -> dict[int, int]:
    """Map each month with purchases, in ascending order, to a cumulative digest of the totals through that month."""
    row_hash = F.xxhash64(
        "customer_id", "month", "last_purchase", "frequency", "monetary"
    )
    monthly_hashes = sorted(
        totals.groupBy("month").agg(F.bit_xor(row_hash).alias("digest")).collect()
    )
    return dict(
        zip(
            (row.month for row in monthly_hashes),
            accumulate((row.digest for row in monthly_hashes), operator.xor),
        )
    )


def _score_months(totals: DataFrame, months: list[int], wanted: list[int]) -> DataFrame:
    """Forward-fill each customer's totals across the trading ``months``, then score the months in ``wanted``."""
    month_array = F.lit(months).cast("array<int>")
    start = F.array_position(month_array, F.col("month"))
    end = F.coalesce(
        F.array_position(month_array, F.col("next_month")), F.lit(len(months) + 1)
    )
    filled_totals = totals.withColumn(
        "month", F.explode(F.slice(month_array, start, end - start))
    ).drop("next_month")
    scores = score_stored_totals(
        filled_totals.filter(F.col("month").isin(wanted)), groups=["month"]
    )
    return scores.withColumns(
        {"score_month": format_month("month"), **build_label_columns()}
    ).select(*SCORE_HISTORY_SCHEMA)
