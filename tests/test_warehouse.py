"""Tests for the stored score table: setup, replacement, merges, and interrupted or repeated loads."""

import logging

import pytest

from lapsewatch.functions.segment_rules import (
    SEGMENT_RULES,
    Rule,
    RuleSet,
    build_label_columns,
)
from lapsewatch.plans.warehouse.merge import MergedScoreTable
from lapsewatch.schemas import DRAFT_RULES_SCHEMA, SCORES_SCHEMA
from lapsewatch.sources.database import SETTINGS_PREFIX, ScoreDatabase
from tests.builders import frame, score
from tests.comparison import collect_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, inject_failure, stopped_at


@pytest.fixture
def old_scores(spark):
    return frame(
        spark, [score(1, "555"), score(2, "111"), score(3, "144")], SCORES_SCHEMA
    )


@pytest.fixture
def new_scores(spark):
    rows = [
        score(2, "511"),
        score(3, "144"),
        score(2**63 - 1, "222", "9999999999999999.99"),
    ]
    return frame(spark, rows, SCORES_SCHEMA).repartition(3)


def test_upsert_retry_is_idempotent_after_failure_before_change_log_write(
    spark, tmp_path, old_scores, new_scores
):
    table = MergedScoreTable(spark, str(tmp_path))
    table.start_from(old_scores)
    with stopped_at(table.changes, "append"):
        table.upsert(new_scores, run=1)
    for _ in range(2):
        table.start_from(old_scores)
        table.upsert(new_scores, run=1)
    assert collect_sorted_rows(
        table.scores.read(), "customer_id", "status", "previous_rfm_segment"
    ) == [
        (1, "stale", "555"),
        (2, "updated", "111"),
        (3, "unchanged", "144"),
        (2**63 - 1, "inserted", None),
    ]
    assert collect_sorted_rows(table.changes.read(), "run", "customer_id") == [
        (1, 2),
        (1, 2**63 - 1),
    ]


def test_database_load_replaces_rows_atomically(spark, old_scores, new_scores):
    database = ScoreDatabase(spark, "jdbc:derby:memory:replacement")
    assert database.replace_scores(old_scores) == 3
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        database.replace_scores(inject_failure(new_scores, "customer_id", 3))
    assert collect_sorted_rows(database.scores()) == collect_sorted_rows(old_scores)
    # Stage duplicate rows to simulate a task that was retried after it had committed.
    assert database.replace_scores(new_scores.union(new_scores)) == 3
    assert collect_sorted_rows(database.scores()) == collect_sorted_rows(new_scores)


def test_database_view_reflects_its_source_table_across_loads(
    spark, old_scores, new_scores
):
    outlets_db, other_db = (
        ScoreDatabase(spark, "jdbc:derby:memory:views", table=name)
        for name in ("outlets", "other")
    )
    rules = RuleSet(
        [Rule("Manager's \\ pick", "r_score = 5"), *SEGMENT_RULES],
        tier_floors={"Gold": 100},
    )
    outlets_db.replace_scores(old_scores)
    outlets_db.publish_view()
    outlets_db.publish_view(rules)
    outlets_db.replace_scores(new_scores)
    other_db.replace_scores(old_scores)
    assert collect_sorted_rows(outlets_db.segments()) == collect_sorted_rows(
        new_scores.withColumns(build_label_columns(rules))
    )


def test_connection_uses_spark_config_and_omits_password_from_logs_and_repr(
    spark, old_scores, set_setting, caplog
):
    # These are dummy credentials for the test.
    for name, value in {
        "url": "jdbc:derby:memory:configured",
        "user": "app",
        "password": "made-up-word",
    }.items():
        set_setting(f"{SETTINGS_PREFIX}.{name}", value)
    set_setting(f"{SETTINGS_PREFIX}.connections", "2")
    database = ScoreDatabase.from_settings(spark)
    with caplog.at_level(logging.INFO, "lapsewatch"):
        database.replace_scores(old_scores)
    assert (database.password, database.connections) == (
        "made-up-word",
        2,
    ) and "Loaded 3 rows" in caplog.text
    assert "made-up-word" not in caplog.text + repr(database)
