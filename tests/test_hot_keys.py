"""Test skewed joins where the small side exceeds the broadcast limit and a third of the rows share one join key."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lapsewatch.catalog import discover_queries, load_reference_sql
from lapsewatch.operators import lookups
from tests.builders import make_line, score, write_data_folder
from tests.comparison import assert_matches_definition, collect_sorted_rows


@pytest.fixture
def forbid_broadcasts(monkeypatch, set_setting):
    def disable_broadcasts() -> None:
        monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
        set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    return disable_broadcasts


@pytest.fixture(scope="module")
def hot_shop(tmp_path_factory) -> str:
    def make_sale(line_id: int) -> dict:
        timestamp = datetime(2024, 1, 1) + timedelta(minutes=7 * line_id)
        customer = line_id % 50 if line_id % 3 else 1000
        product = f"P{line_id * line_id % 23}"
        return make_line(
            customer,
            timestamp,
            "15",
            invoice=str(line_id // 4),
            product=product,
            line_id=line_id,
            posted_at=timestamp,
        )

    audit_scores = [
        *[score(7)] * 100,
        *[score(None)] * 100,
        *(score(index % 80) for index in range(100)),
    ]
    tables = {
        "invoice_lines": list(map(make_sale, range(150))),
        "invoice_feed": list(map(make_sale, range(150, 1200))),
    }
    return write_data_folder(
        tmp_path_factory.mktemp("hot"), audit_scores=audit_scores, **tables
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, set_setting, forbid_broadcasts, how
):
    forbid_broadcasts()
    set_setting("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(9_000, numPartitions=16).selectExpr(
        "id", "int(array(5, NULL, id)[id % 3]) AS key"
    )
    lookup_df = spark.range(0, 9_000, 5).selectExpr("id AS key", "-id AS note")
    joined = lookups.SkewAwareLookup(lookup_df, "key").join(skewed_df, how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2_000
    )


@pytest.mark.parametrize(
    "name",
    ["stream_tier_crossings", "stream_purchase_occasions", "upsell_recommendations"],
)
def test_query_results_are_unchanged_with_shuffle_joins(
    spark, hot_shop, forbid_broadcasts, name
):
    query = discover_queries()[name]
    broadcast_result = (
        None
        if load_reference_sql(name)
        else collect_sorted_rows(query(spark, hot_shop))
    )
    forbid_broadcasts()
    result = query(spark, hot_shop)
    assert not result.isEmpty()
    if broadcast_result:
        assert collect_sorted_rows(result) == broadcast_result
    else:
        assert_matches_definition(result, name, hot_shop)
