"""Test the physical plan properties that determine job performance at scale."""

import pytest

from lapsewatch.catalog import discover_queries
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.scoring.metrics import customer_totals
from lapsewatch.plans.warehouse.lookups import ScoreLookups
from lapsewatch.schemas import SCORES_SCHEMA, conform_to_schema
from lapsewatch.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, set_setting):
    set_setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_customer_totals_push_down_filters_prune_columns_and_avoid_skew(
    spark, small_shop, plan_of
):
    plan = plan_of(
        customer_totals(clean(read_table(spark, small_shop, "invoice_lines")))
    )
    for pushed_filter in (
        "IsNotNull(customer_id)",
        "GreaterThan(quantity,0)",
        "GreaterThan(unit_price,0",
    ):
        assert pushed_filter in plan
    assert "description" not in plan
    first_shuffle = [step for step in plan.splitlines() if "Exchange" in step][-1]
    assert "customer_id" in first_shuffle and "invoice_no" in first_shuffle


@pytest.mark.parametrize(
    "name", ["rfm_scores", "clean_invoice_lines", "recency_value_points"]
)
def test_scores_and_labels_do_not_shuffle(spark, small_shop, plan_of, name):
    assert "Exchange" not in plan_of(discover_queries()[name](spark, small_shop))


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_countries", "TakeOrderedAndProject"),
        ("scatter_sample", "500, Partial"),
        ("segment_top_products", "10, Partial"),
        ("score_lookups", "GreaterThanOrEqual(monetary,5000"),
    ],
)
def test_limits_and_filters_are_pushed_down(spark, small_shop, plan_of, name, step):
    assert step in plan_of(discover_queries()[name](spark, small_shop))


def test_customer_lookup_skips_non_matching_parquet_pages(spark, output):
    scores = spark.range(300_000).selectExpr(
        "id AS customer_id", *(f"1 AS {name}" for name in list(SCORES_SCHEMA)[1:])
    )
    lookups = ScoreLookups(output)
    lookups.store(conform_to_schema(scores, SCORES_SCHEMA))
    result = lookups.for_customers(
        spark.createDataFrame([(5,), (299_000,), (None,)], "customer_id long")
    )
    assert sorted(row.customer_id for row in result.collect()) == [5, 299_000]
    scan = (
        result._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert "LessThanOrEqual(customer_id,5)" in scan.metadata().apply("PushedFilters")
    assert 0 < scan.metrics().apply("numOutputRows").value() < 60_000


@pytest.mark.parametrize(
    "name",
    [
        "sliced_measures",
        "draft_rule_coverage",
        "cancellation_matching",
        "rolling_active_customers",
    ],
)
def test_matching_avoids_cartesian_products_and_python_udfs(
    spark, small_shop, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, small_shop))
    assert not any(
        step in plan for step in ("CartesianProduct", "NestedLoop", "Python")
    )
