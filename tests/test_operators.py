"""Test the generic operators against brute-force implementations on skewed data with many ties."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.operators import kmeans, lookups, order_statistics as selection
from lapsewatch.operators.as_of import join_latest_event
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.order_statistics import (
    Ordering,
    nearest_rank,
    rank_at_or_above,
    rank_at_or_below,
)
from lapsewatch.operators.running import (
    top_per_group,
    with_row_number,
    with_running_maxima,
    with_running_totals,
)
from tests.builders import frame
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Two thirds of the rows are in one group and half share one value; one group is null and one has a single row."""
    return spark.range(-6_000, 24_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id = 0 THEN 'one' WHEN id % 3 != 0 THEN 'hot' WHEN id % 7 != 0 THEN string(abs(id) % 5) END AS team",
        "if(id % 2 = 0, 1, pmod(hash(id), 40)) AS orders",
        "CAST(pmod(xxhash64(id), 100000) / 7 AS decimal(38,4)) AS revenue",
        "if(id % 4 = 0, NULL, pmod(hash(id, 1), 1000)) AS sometimes",
    )


def test_row_numbers_match_global_window(skewed):
    order = [F.desc("orders"), "id"]
    expected = skewed.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    assert (
        with_row_number(skewed, order).select("id", "place").collect()
        == expected.select("id", "place").collect()
    )


@pytest.mark.parametrize(
    ("accumulate", "aggregate"),
    [(with_running_totals, F.sum), (with_running_maxima, F.max)],
)
def test_running_aggregates_match_partitioned_window(skewed, accumulate, aggregate):
    team_window = Window.partitionBy("team")
    expected = skewed.select(
        "id",
        aggregate("sometimes")
        .over(team_window.orderBy("orders", "id"))
        .alias("running"),
        aggregate("sometimes").over(team_window).alias("running_overall"),
    )
    actual = accumulate(skewed, {"running": "sometimes"}, ["orders", "id"], ["team"])
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_skewed_group_is_spread_across_partitions(skewed):
    running_totals = with_running_totals(
        skewed, {"running": "orders"}, ["orders", "id"], ["team"]
    )
    partition_sizes = [
        row[1]
        for row in running_totals.groupBy(F.spark_partition_id())
        .agg(F.count("running"))
        .collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.45 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_below_and_above_the_group_limit(skewed, count):
    row_number = F.row_number().over(
        Window.partitionBy("team").orderBy("revenue", "id")
    )
    expected = skewed.withColumn("place", row_number).filter(F.col("place") <= count)
    assert collect_sorted_rows(
        top_per_group(skewed, ["team"], ["revenue", "id"], count)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("beyond_limits", [False, True])
def test_order_statistics_match_sorting(skewed, groups, beyond_limits, monkeypatch):
    if beyond_limits:
        monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    df = skewed.filter("team IS NOT NULL")
    quantiles = [
        Fraction(0),
        Fraction(1, 5),
        Fraction(201, 1000),
        Fraction(2, 3),
        Fraction(1),
    ]
    index_fns = {
        Ordering("orders", rank_at_or_below, "id"): lambda q, n: math.floor(
            q * (n - 1)
        ),
        Ordering("revenue", rank_at_or_above): lambda q, n: math.ceil(q * (n - 1)),
    }
    all_rows = df.collect()
    results = selection.compute_order_statistics(
        df, list(index_fns), quantiles, groups
    ).collect()
    assert len(results) == (7 if groups else 1)
    for result in results:
        group_rows = [
            row for row in all_rows if all(row[name] == result[name] for name in groups)
        ]
        for ordering, index_fn in index_fns.items():
            keys = sorted(
                tuple(row[name] for name in ordering.columns) for row in group_rows
            )
            assert list(map(tuple, result[ordering.cuts])) == [
                keys[index_fn(q, len(keys))] for q in quantiles
            ]


def test_order_statistics_distinguish_ids_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 10_000).withColumn("orders", F.lit(1))
    ordering = Ordering("orders", nearest_rank, "id")
    cuts = selection.compute_order_statistics(
        df, [ordering], [Fraction(1, 10), Fraction(1, 2)]
    ).first()[ordering.cuts]
    assert [cut.id - 2**62 for cut in cuts] == [999, 4999]


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(0)
    keys = [1, 1, 1, 1, 2, 3, None]
    times = [*range(40), None]
    events = {(rng.choice(keys), rng.choice(times)): note for note in range(12)}
    probes = [
        {"id": index, "key": rng.choice(keys), "at": rng.choice(times)}
        for index in range(300)
    ]

    def find_latest_note(probe):
        if None in probe.values():
            return None
        candidate_times = [
            ts
            for key, ts in events
            if key == probe["key"] and ts is not None and ts <= probe["at"]
        ]
        return events[probe["key"], max(candidate_times)] if candidate_times else None

    event_rows = [
        {"key": key, "at": ts, "note": note} for (key, ts), note in events.items()
    ]
    probe_df, event_df = (
        frame(spark, rows, dict.fromkeys(rows[0], "bigint"))
        for rows in (probes, event_rows)
    )
    joined = join_latest_event(probe_df, event_df, ["key"], "at", "id")
    assert collect_sorted_rows(joined, "id", "event.note") == [
        (probe["id"], find_latest_note(probe)) for probe in probes
    ]


def test_lookup_is_broadcast_only_below_size_limit(
    spark, set_setting, monkeypatch, capsys
):
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 5_000)
    for text_length, is_broadcast in ((10, True), (1_000, False)):
        lookup_df = spark.range(10).withColumn(
            "text", F.repeat(F.lit("x"), text_length)
        )
        spark.range(100).join(lookups.broadcast_if_small(lookup_df), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_size_estimates_stay_bounded_across_repeated_checkpoints(spark):
    df = spark.range(100)
    for _ in range(7):
        df = materialize(df.join(df, "id"))
    assert (
        df.count() == 100
        and int(df._jdf.queryExecution().analyzed().stats().sizeInBytes()) < 2**63
    )


def test_kmeans_separates_points_that_share_a_grid_cell(spark):
    points = spark.range(300).selectExpr(
        "if(id = 0, 9D, id % 3 * 1e-6) AS x", "0D AS y"
    )
    clusterings = kmeans.fit_kmeans(points, ["x", "y"], [2, 4, 6])
    assert sorted(clusterings[2].sizes) == [1, 299]
    assert (
        sorted(clusterings[4].sizes)
        == sorted(clusterings[6].sizes)
        == [1, 99, 100, 100]
    )
    assert clusterings[4].cost == 0


def test_kmeans_cost_is_zero_for_clusters_of_identical_points(spark):
    points = spark.range(5_000, numPartitions=7).selectExpr(
        "log(2 + pmod(hash(id), 8)) AS x"
    )
    assert kmeans.fit_kmeans(points, ["x"], [8])[8].cost == 0


def test_kmeans_reinitializes_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_best_start", lambda *_: np.array([[0.5], [100.0]]))
    points = spark.range(20).selectExpr("double(id % 2) AS x")
    assert kmeans.fit_kmeans(points, ["x"], [2])[2].sizes.tolist() == [10, 10]
