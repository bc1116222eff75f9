"""Test the models against independent implementations, simple baselines and held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsewatch.catalog import load_reference_sql
from lapsewatch.plans.cleaning.lines import get_dated_purchases
from lapsewatch.plans.models import recommendations
from lapsewatch.plans.models.clusters import cluster_customers, compare_cluster_counts
from lapsewatch.plans.models.lifetime import PurchaseModel, SpendModel, lifetime_value
from lapsewatch.plans.models.outlook import predict_churn, predict_spend
from lapsewatch.plans.models.queries import (
    customer_lifetime_value,
    segment_revenue_outlook,
    upsell_recommendations,
)
from lapsewatch.plans.models.recommendations import recommend
from lapsewatch.plans.scoring.queries import rfm_scores
from lapsewatch.schemas import METRICS, SCORES_SCHEMA
from lapsewatch.sources.tables import read_table
from tests.builders import frame, make_line, score
from tests.comparison import collect_sorted_rows, read_output_dataset


@pytest.fixture(scope="module")
def lines(spark, medium_shop):
    return read_table(spark, medium_shop, "invoice_lines")


@pytest.fixture(scope="module", params=["medium_shop", "awkward_shop"])
def scores(request, spark):
    return rfm_scores(spark, request.getfixturevalue(request.param))


def standardize(customers: pd.DataFrame) -> np.ndarray:
    log_metrics = np.log1p(customers[list(METRICS)].to_numpy(float))
    return (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def best_of_ten_cost(points: np.ndarray, num_clusters: int) -> float:
    costs = []
    for seed in range(10):
        centres = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), num_clusters, replace=False
        )
        for _ in range(100):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def area_under_roc(y_score: pd.Series, y_true: pd.Series) -> float:
    comparisons = np.sign(
        np.subtract.outer(y_score[y_true].to_numpy(), y_score[~y_true].to_numpy())
    )
    return (comparisons.mean() + 1) / 2


def test_cluster_count_is_limited_by_distinct_points(spark, output):
    three_points = frame(
        spark,
        [score(customer, monetary=str(10 ** (customer % 3))) for customer in range(9)],
        SCORES_SCHEMA,
    )
    clustered = cluster_customers(three_points, output)
    assert set(collect_sorted_rows(clustered, "monetary", "cluster_no")) == {
        (1, 1),
        (10, 2),
        (100, 3),
    }
    assert collect_sorted_rows(
        compare_cluster_counts(three_points, output), "cluster_count", "chosen"
    ) == [(2, True)]


def test_churn_model_beats_recency_baseline_and_is_calibrated(lines, output):
    customers = predict_churn(lines, output).toPandas()
    auc_scores = {
        name: area_under_roc(customers[name], customers.churned)
        for name in ("churn_probability", "silent_days")
    }
    assert auc_scores["churn_probability"] > auc_scores["silent_days"]
    assert abs(customers.churn_probability.mean() - customers.churned.mean()) < 0.05
    assert dict(
        collect_sorted_rows(read_output_dataset(output, "churn_quality"))
    ) == pytest.approx(auc_scores)


def test_spend_model_beats_mean_baseline(lines, output):
    customers = predict_spend(lines, output).toPandas()
    actual = np.log1p(customers.actual_spend.to_numpy(float))
    rmsle = np.sqrt(np.mean((np.log1p(customers.predicted_spend) - actual) ** 2))
    assert rmsle < 0.9 * actual.std()
    assert tuple(read_output_dataset(output, "spend_quality").first()) == pytest.approx(
        (rmsle, actual.std())
    )


@pytest.mark.parametrize(
    "days",
    [[0, 100], [0, 200], [0, 100, 200]],
    ids=["no labels", "all churn", "none churn"],
)
def test_models_predict_with_insufficient_training_data(spark, output, days):
    short_history = frame(
        spark, [make_line(when=datetime(2024, 1, 1) + timedelta(day)) for day in days]
    )
    assert 0 <= predict_churn(short_history, output).first().churn_probability <= 1
    assert 0 <= predict_spend(short_history, output).first().predicted_spend < 100


def test_taste_group_assignments_converge(spark, lines, monkeypatch):
    captured = {}
    original_taste_groups = recommendations._taste_groups

    def taste_groups_spy(purchases):
        members, demand = original_taste_groups(purchases)
        captured["pairs"] = purchases.join(
            members.drop("breadth"), "customer_id"
        ).toPandas()
        return members, demand

    def assign_best_group(pairs: pd.DataFrame, key: str) -> pd.Series:
        weights = pairs.groupby([key, "taste"]).weight.sum()
        shares = weights.groupby("taste").transform("sum") / weights.sum()
        return (
            (weights - weights.groupby(key).transform("sum") * shares)
            .groupby(key)
            .idxmax()
            .str[1]
        )

    monkeypatch.setattr(recommendations, "_taste_groups", taste_groups_spy)
    recommend(lines, spark.range(1).toDF("customer_id"))
    pairs = captured["pairs"]
    next_assignments = assign_best_group(
        pairs.assign(taste=pairs["product"].map(assign_best_group(pairs, "product"))),
        "customer_id",
    )
    assert (
        pairs.taste.nunique() > 1
        and (pairs.customer_id.map(next_assignments) == pairs.taste).all()
    )


def test_recommendations_include_all_unpurchased_products_up_to_limit(spark):
    baskets = {1: "ABCDEFG", 2: "ABCDE", 3: "ABCDEFGH", 4: [None], 5: "H"}
    history = frame(
        spark,
        [
            make_line(customer, product=code)
            for customer, codes in baskets.items()
            for code in codes
        ],
    )
    targets = spark.range(1, 5).toDF("customer_id")
    offers = (
        recommend(history, targets)
        .toPandas()
        .groupby("customer_id")
        .stock_code.agg(set)
    )
    assert offers.to_dict() == {1: {"H"}, 2: {"F", "G", "H"}, 4: set("ABCDE")}


def test_lifetime_models_recover_simulation_parameters(spark):
    rng = np.random.default_rng(0)
    size = 20_000
    horizon = 365
    purchase_rate = rng.gamma(0.8, 1 / 30, size)
    lifetime = rng.exponential(250, size)
    age = rng.uniform(100, 500, size)
    purchase_times = np.cumsum(
        rng.exponential(1 / purchase_rate[:, None], (size, 200)), axis=1
    )
    purchase_times[purchase_times > lifetime[:, None]] = np.inf
    is_observed = purchase_times <= age[:, None]
    repeats = is_observed.sum(axis=1)
    active_time = np.where(is_observed, purchase_times, 0).max(axis=1)
    revenue = rng.gamma(3 * (repeats + 1), 1 / rng.gamma(7, 1 / 200, size))
    columns = {
        "repeats": repeats,
        "active_time": active_time,
        "silent_time": age - active_time,
        "past_revenue": revenue,
    }
    customers = spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "purchase_days", F.col("repeats") + 1
    )

    purchase_model = PurchaseModel.fit(customers)
    spend_model = SpendModel.fit(customers)
    assert (
        purchase_model.shape,
        purchase_model.days,
        purchase_model.lifetime,
    ) == pytest.approx((0.8, 30, 250), rel=0.15)
    assert (
        spend_model.typical,
        spend_model.prior_days,
        spend_model.regularity,
    ) == pytest.approx((100, 2, 3), rel=0.15)
    predicted_purchases = customers.agg(
        F.sum(
            purchase_model.active_probability()
            * purchase_model.purchases_if_active(horizon)
        )
    ).first()[0]
    assert predicted_purchases == pytest.approx(
        (purchase_times <= age[:, None] + horizon).sum() - repeats.sum(), rel=0.05
    )


def test_lifetime_value_predicts_six_month_holdout(spark, large_shop, output):
    all_lines = read_table(spark, large_shop, "invoice_lines")
    is_holdout = F.year("invoice_date") == 2024
    purchase_days = F.count_distinct(F.to_date("invoice_date")).alias("actual")
    total_spend = F.sum("total_price").cast("double").alias("spent")
    actual = (
        get_dated_purchases(all_lines.where(is_holdout))
        .groupBy("customer_id")
        .agg(purchase_days, total_spend)
    )
    predicted = lifetime_value(all_lines.where(~is_holdout), output, horizon_days=182)
    customers = (
        predicted.join(actual, "customer_id", "left")
        .fillna({"actual": 0, "spent": 0})
        .toPandas()
    )
    assert customers.active_probability.between(0, 1).all()
    assert customers.expected_purchases.sum() == pytest.approx(
        customers.actual.sum(), rel=0.25
    )
    assert (
        np.sqrt(np.mean((customers.expected_purchases - customers.actual) ** 2))
        < 0.7 * customers.actual.std()
    )
    assert customers.expected_revenue.sum() == pytest.approx(
        customers.spent.sum(), rel=0.2
    )


@pytest.mark.parametrize("stray", ["1970-01-01", "2024-08-01", "2026-03-01"])
def test_expected_revenue_is_robust_to_one_outlier_date(spark, lines, output, stray):
    lines_with_outlier = lines.unionByName(
        frame(spark, [make_line(lines.dropna().first().customer_id, stray)])
    )
    totals = [
        lifetime_value(df, output).agg(F.sum("expected_revenue")).first()[0]
        for df in (lines, lines_with_outlier)
    ]
    assert totals[1] == pytest.approx(totals[0], rel=0.01)


def test_lifetime_values_are_stable_at_finer_grid_resolution(
    lines, output, monkeypatch
):
    def collect_lifetime_values() -> np.ndarray:
        return np.array(
            collect_sorted_rows(
                lifetime_value(lines, output),
                "customer_id",
                "active_probability",
                "expected_revenue",
            )
        )

    coarse = collect_lifetime_values()
    monkeypatch.setattr("lapsewatch.plans.models.lifetime._CELLS_PER_LOG", 10**6)
    fine = collect_lifetime_values()
    assert coarse[:, 1] == pytest.approx(fine[:, 1], abs=0.01)
    assert coarse[:, 2].sum() == pytest.approx(fine[:, 2].sum(), rel=0.01)
