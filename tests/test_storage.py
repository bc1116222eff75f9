"""Tests for batch tables, bucketed tables and the shared folder."""

from types import SimpleNamespace

import pytest

from lapsewatch.operators.ranges import MAX_RANGES, find_covering_ranges
from lapsewatch.sources.batch_tables import BatchTable, KeyedTable, SortedLog
from lapsewatch.sources.bucketed_table import BucketedTable
from lapsewatch.sources.folders import (
    SHARED_FOLDER_SETTING,
    new_run_folder,
    get_shared_folder,
)
from tests.builders import frame
from tests.comparison import collect_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, inject_failure

SCHEMA = {"id": "bigint", "note": "string"}


def make_notes_df(spark, **ids_by_note):
    return frame(
        spark, [{"id": key, "note": note} for note, key in ids_by_note.items()], SCHEMA
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.append(make_notes_df(spark, a=1), 1)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.append(
            inject_failure(make_notes_df(spark, b=2, c=3).repartition(2), "id", 3), 2
        )
    assert table.batches() == [1] and collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(make_notes_df(spark, b=2), 2)
    table.append(make_notes_df(spark, replayed=9), 1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_replace_supersedes_earlier_batches_and_preserves_history(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.append(make_notes_df(spark, a=1), 1)
    table.replace(make_notes_df(spark, b=2), 5)
    assert (
        collect_sorted_rows(table.read(through=4)),
        collect_sorted_rows(table.read()),
    ) == ([(1, "a")], [(2, "b")])
    with pytest.raises(ValueError, match="out of order"):
        table.append(make_notes_df(spark, c=3), 3)


@pytest.mark.parametrize("max_runs", [2, 16])
def test_upserts_and_deletes_with_and_without_compaction(spark, tmp_path, max_runs):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_runs=max_runs)
    table.upsert(make_notes_df(spark, a=1, b=2, c=3), 1)
    table.upsert(
        make_notes_df(spark, changed=1), 2, withdrawing=make_notes_df(spark, a=1, b=2)
    )
    table.upsert(make_notes_df(spark, d=4), 3, withdrawing=make_notes_df(spark, c=3))
    table.upsert(make_notes_df(spark, back=2), 4)
    assert collect_sorted_rows(table.read(through=2)) == [(1, "changed"), (3, "c")]
    assert collect_sorted_rows(table.read()) == [(1, "changed"), (2, "back"), (4, "d")]
    assert collect_sorted_rows(table.read(matching=spark.range(3, 5))) == [(4, "d")]
    assert any(tmp_path.glob("*-since*")) == (max_runs == 2)


def test_sorted_log_compacts_recent_batches_and_skips_large_initial_batch(
    spark, tmp_path
):
    log = SortedLog(spark, str(tmp_path), SCHEMA, sort_by="id", max_runs=3)
    log.append(spark.range(-5000, 0).selectExpr("id", "md5(string(id)) AS note"), 0)
    for batch_id in range(1, 9):
        log.append(make_notes_df(spark, a=batch_id), batch_id)
    reopened_log = SortedLog(spark, str(tmp_path), SCHEMA, sort_by="id", max_runs=3)
    assert collect_sorted_rows(
        reopened_log.append(make_notes_df(spark, replayed=99), 3)
    ) == [(3, "a")]
    assert [reopened_log.read(batch_id).count() for batch_id in (2, 5, None)] == [
        5002,
        5005,
        5008,
    ]
    assert (
        len({path.rpartition("/")[0] for path in reopened_log.read().inputFiles()}) <= 3
    )
    assert not any(tmp_path.glob("*-since0"))


def test_ranges_cover_all_values_and_exclude_widest_gaps(spark):
    days_df = spark.createDataFrame(
        [(day,) for day in (-3, -2, 7, 100, 101, None)], "day int"
    )
    assert find_covering_ranges(days_df, "day").bounds == ((-3, -2), (7, 7), (100, 101))
    assert days_df.filter(
        find_covering_ranges(days_df.limit(0), "day").contain("day")
    ).isEmpty()
    sparse_ids_df = spark.range(6000).selectExpr("xxhash64(id) AS id")
    ranges = find_covering_ranges(sparse_ids_df, "id")
    assert (
        len(ranges.bounds) == MAX_RANGES
        and sparse_ids_df.filter(ranges.contain("id")).count() == 6000
    )


def test_bucketed_table_is_not_shuffled_in_join_after_catalog_entry_is_dropped(
    spark, tmp_path, set_setting, capsys
):
    existing_tables = {table.name for table in spark.catalog.listTables()}
    BucketedTable(spark, str(tmp_path), SCHEMA, ["id"]).write_once(
        make_notes_df(spark, a=1, b=2, c=3)
    )
    (table_name,) = {
        table.name for table in spark.catalog.listTables()
    } - existing_tables
    spark.sql(f"DROP TABLE {table_name}")

    set_setting("spark.sql.shuffle.partitions", "2")
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    bucketed_df = BucketedTable(spark, str(tmp_path), SCHEMA, ["id"]).write_once(
        make_notes_df(spark, ignored=2)
    )
    joined_df = bucketed_df.join(make_notes_df(spark, x=2, y=3, z=4), "id", "left_semi")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(joined_df) == [(2, "b"), (3, "c")]


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)
