"""Test cleaning, metrics, scores and reports against hand-calculated values, and scores against pandas."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsewatch.functions.segment_rules import build_label_columns
from lapsewatch.plans.cleaning.lines import clean, build_cleaning_funnel
from lapsewatch.plans.exploration.trends import build_order_histogram
from lapsewatch.plans.reporting.dashboard import (
    action_list,
    refresh_dashboard,
    build_scatter_points,
)
from lapsewatch.plans.reporting.slicers import SlicerSelection, compute_measures
from lapsewatch.plans.scoring.metrics import customer_totals, compute_rfm_metrics
from lapsewatch.plans.scoring.scores import (
    score_lines,
    score_totals,
    score_totals_approximately,
)
from lapsewatch.plans.value.spending import flag_outliers
from lapsewatch.schemas import AMOUNT_TYPE, METRICS, SCORE_DIGITS, SCORES_SCHEMA
from tests.builders import frame, make_line
from tests.comparison import collect_sorted_rows

TOTALS_SCHEMA = {
    "customer_id": "bigint",
    "last_purchase": "timestamp_ntz",
    "frequency": "bigint",
    "monetary": AMOUNT_TYPE,
}

DIRTY_LINES = [
    make_line(1, "2010-12-01 08:26", "2.50", 2, "1001"),
    make_line(1, "2010-12-01 08:26", "2.50", 2, "1001"),
    make_line(1, "2011-12-09 12:50", "10", 1, "1002"),
    make_line(2, "2011-12-08 18:00", "4", 3, "1003"),
    make_line(None, "2011-12-20 09:00", "4", 5, "1004"),
    make_line(2, "2011-12-08 19:00", "4", -1, "C1005"),
    make_line(2, "2011-06-01 09:00", "4", 0, "1006"),
    make_line(2, "2011-06-01 09:00", "0", 1, "1007"),
    make_line(2, "2011-06-01 09:00", "4", 2, "C1008"),
    make_line(2, "2011-06-01 09:00", "4", 1, "c1009"),
    make_line(3, "2011-11-30 12:50", "0.125", 1, None),
]

# Recency, frequency, revenue and expected RFM scores for customers 1 to 8.
EIGHT_CUSTOMERS = [
    (1, 12, "5000.00", "555"),
    (5, 1, "50.00", "511"),
    (20, 3, "1000.00", "433"),
    (20, 1, "120.00", "412"),
    (60, 3, "999.99", "333"),
    (100, 1, "80.00", "221"),
    (200, 9, "4999.99", "155"),
    (365, 3, "1000.00", "144"),
]


def totals(customer: int, recency: int, frequency: int, revenue) -> dict:
    return dict(
        zip(
            TOTALS_SCHEMA,
            (
                customer,
                datetime(2024, 7, 1) - timedelta(recency),
                frequency,
                Decimal(revenue),
            ),
        )
    )


@pytest.fixture(scope="module")
def eight(spark):
    rows = [
        totals(customer, *row[:3])
        for customer, row in enumerate(EIGHT_CUSTOMERS, start=1)
    ]
    return (
        score_totals(frame(spark, rows, TOTALS_SCHEMA))
        .select(*SCORES_SCHEMA)
        .withColumns(build_label_columns())
    )


def test_cleaning_rules_apply_sequentially(spark):
    steps = collect_sorted_rows(
        build_cleaning_funnel(frame(spark, DIRTY_LINES)), "step", "remaining", "removed"
    )
    assert steps == [(0, 11, 0), (1, 10, 1), (2, 8, 2), (3, 7, 1), (4, 6, 1)]


def test_metrics_include_duplicates_and_exclude_invalid_lines(spark):
    metrics = compute_rfm_metrics(customer_totals(clean(frame(spark, DIRTY_LINES))))
    assert set(collect_sorted_rows(metrics, "snapshot_at")) == {
        (datetime(2011, 12, 10, 12, 50),)
    }
    expected = [(1, 1, 2, 20), (2, 1, 2, 16), (3, 10, 0, Decimal("0.125"))]
    assert (
        collect_sorted_rows(metrics, "customer_id", "recency", "frequency", "monetary")
        == expected
    )


def test_quintiles_of_eight_customers_differ_from_ntile(eight):
    assert [
        digits for _, digits in collect_sorted_rows(eight, "customer_id", "rfm_segment")
    ] == [row[3] for row in EIGHT_CUSTOMERS]


def test_scores_single_customer_and_excludes_undated_customer(spark):
    scores = score_lines(frame(spark, [make_line(1), make_line(2, when=None)]))
    assert collect_sorted_rows(scores, "customer_id", "recency", "rfm_segment") == [
        (1, 1, "511")
    ]


def test_revenue_is_ranked_before_it_is_rounded(spark):
    scores = score_lines(
        frame(spark, [make_line(1, price="1.004"), make_line(2, price="1.001")])
    )
    assert collect_sorted_rows(scores, "customer_id", "monetary", "m_score") == [
        (1, 1, 5),
        (2, 1, 1),
    ]


def test_scores_match_pandas_qcut_across_population_sizes(spark):
    rng = random.Random(1)
    rows = []
    for size in [*range(2, 60), 4338]:
        recencies = (
            rng.sample(range(1, 400), size)
            if size < 400
            else rng.choices(range(1, 400), k=size)
        )
        for customer, days in enumerate(recencies):
            rows.append(
                totals(customer, days, rng.choice([1, 1, 1, 2, 5]), rng.randrange(20))
                | {"size": size}
            )
    scores = score_totals(
        frame(spark, rows, {**TOTALS_SCHEMA, "size": "int"}), groups=["size"]
    )
    scores_pdf = (
        scores.select("size", *SCORES_SCHEMA).toPandas().sort_values("customer_id")
    )
    for _, population in scores_pdf.groupby("size"):
        assert (
            population.r_score.tolist()
            == (5 - pd.qcut(population.recency, 5, labels=False)).tolist()
        )
        for score_col, metric in (("f_score", "frequency"), ("m_score", "monetary")):
            ranks = population[metric].astype(float).rank(method="first")
            assert (
                population[score_col].tolist()
                == (1 + pd.qcut(ranks, 5, labels=False)).tolist()
            )


def test_approximate_scores_stay_within_rank_error_with_ties_and_large_ids(spark):
    totals_df = (
        spark.range(2**63 - 330_000, 2**63 - 1, numPartitions=7)
        .repartition(9, "id")
        .selectExpr(
            "id AS customer_id",
            "TIMESTAMP_NTZ '2024-06-01' - make_dt_interval(0, pmod(hash(id), 240)) AS last_purchase",
            "if(id % 4 = 0, pmod(hash(id, 1), 6), 1L) AS frequency",
            "CAST(pmod(hash(id, 2), 7) * 2.5 AS decimal(38,4)) AS monetary",
        )
    )
    approx, exact = (
        score_fn(totals_df)
        .select(*SCORES_SCHEMA)
        .withColumn("monetary", F.col("monetary").cast("double"))
        .toArrow()
        .to_pandas()
        for score_fn in (score_totals_approximately, score_totals)
    )
    approx, exact = (
        scores.set_index("customer_id").sort_index() for scores in (approx, exact)
    )
    assert approx[[*METRICS, "r_score"]].equals(exact[[*METRICS, "r_score"]])
    assert not approx.rfm_segment.equals(exact.rfm_segment), "the sketch kept everyone"
    for score_col, metric, direction in zip(SCORE_DIGITS, METRICS, (-1, 1, 1)):
        sorted_ids = exact.sort_values([metric, "customer_id"]).index
        tolerance_window = exact[score_col][sorted_ids].rolling(
            2 * math.ceil(0.005 * len(sorted_ids)) + 1, center=True, min_periods=1
        )
        assert (
            approx[score_col][sorted_ids]
            .between(tolerance_window.min(), tolerance_window.max())
            .all()
        )
        assert (approx[score_col][sorted_ids] * direction).is_monotonic_increasing


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (SlicerSelection(), (13249.98, 6079.99, 0.375, 1)),
        (SlicerSelection(segments=["Champions"]), (5000, 6079.99, 3, 0.3774)),
        (SlicerSelection(tiers=["Mid Value"]), (6999.99, 5999.99, 0.6667, 0.5283)),
    ],
)
def test_risk_measures_override_the_segment_slicer_but_not_the_tier_slicer(
    spark, eight, selection, expected
):
    measures = compute_measures(eight, selection.as_table(spark)).first()
    actual = [
        float(measures[name])
        for name in (
            "total_revenue",
            "at_risk_revenue",
            "at_risk_share",
            "revenue_share",
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_slicers_filter_scatter_points_and_action_list(eight):
    points = build_scatter_points(
        eight, SlicerSelection(["At Risk", "Champions"], ["Mid Value"])
    )
    assert collect_sorted_rows(points, "customer_id") == [(7,), (8,)]
    assert action_list(eight, SlicerSelection(tiers=["High Value"])).isEmpty()


def test_dashboard_datasets_are_overwritten_and_reconcile_with_kpis(eight, output):
    refresh_dashboard(eight, output, SlicerSelection(segments=["Champions"]))
    kpis = refresh_dashboard(eight, output).first()

    def read_dataset(name: str) -> pd.DataFrame:
        return pd.read_parquet(output.path(name))

    assert kpis.total_customers == 8
    assert (
        read_dataset("customers_by_segment").customers.sum()
        == len(read_dataset("recency_value_points"))
        == 8
    )
    assert read_dataset("revenue_by_segment").revenue.sum() == kpis.total_revenue
    assert read_dataset("revenue_by_segment").revenue.is_monotonic_decreasing
    assert read_dataset("action_list").customer_id.tolist() == [7, 8]


def test_dashboard_rejects_invalid_schema(eight, output):
    invalid_df = eight.withColumn("monetary", eight.monetary.cast("string")).drop(
        "segment"
    )
    with pytest.raises(TypeError, match="monetary, segment"):
        refresh_dashboard(invalid_df, output)


@pytest.mark.parametrize(
    ("order_counts", "filled"), [([1, 50, 51], [(0, 1), (49, 1)]), ([3, 3], [(25, 2)])]
)
def test_histogram_bin_boundaries(spark, order_counts, filled):
    lines = [
        make_line(customer, invoice=str(order))
        for customer, count in enumerate(order_counts)
        for order in range(count)
    ]
    bins = collect_sorted_rows(
        build_order_histogram(frame(spark, lines)), "bin_no", "customers"
    )
    assert len(bins) == 50 and [row for row in bins if row[1]] == filled


def test_masked_outlier_is_flagged_in_next_iteration(spark):
    revenues = map(Decimal, ["1e9", "1e4", *["0.1"] * 60])
    spend = [
        {"customer_id": customer, "monetary": revenue}
        for customer, revenue in enumerate(revenues)
    ]
    flagged = flag_outliers(
        frame(spark, spend, {"customer_id": "bigint", "monetary": AMOUNT_TYPE})
    )
    assert collect_sorted_rows(flagged.dropna(), "customer_id", "removed_in_round") == [
        (0, 1),
        (1, 2),
    ]
