"""Warehouse queries over a data folder. Each uses its own database or folder."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.segment_rules import (
    ACTION_RULES,
    LABEL_SCHEMA,
    RuleSet,
    prioritize_rule,
)
from lapsewatch.operators.lineage import materialize
from lapsewatch.plans.scoring.queries import rfm_scores
from lapsewatch.plans.warehouse.erasure import STORES, CustomerStores
from lapsewatch.plans.warehouse.lookups import (
    STANDARD_RANGES,
    ScoreLookups,
    filter_latest_posting_day,
)
from lapsewatch.plans.warehouse.merge import MergedScoreTable
from lapsewatch.plans.warehouse.restore import reconcile_scores, restore_from_audit
from lapsewatch.plans.warehouse.rule_sets import publish_rule_sets
from lapsewatch.schemas import METRICS, MONEY_TYPE
from lapsewatch.sources.database import ScoreDatabase
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.folders import new_run_folder
from lapsewatch.sources.tables import empty_table, read_table, table_path

# Marketing's proposal alongside the draft segments: prioritize win-back offers and halve the tier thresholds.
PROPOSED_RULES = RuleSet(
    actions=prioritize_rule(ACTION_RULES, "VIP Win-Back Offer"),
    tier_floors={"High Value": 2500, "Mid Value": 500},
)
RETENTION_CUTOFF = datetime(2023, 7, 1)

_RULE_SET_ROWS_SCHEMA = {
    "rule_set": "string",
    "customer_id": "bigint",
    "monetary": MONEY_TYPE,
    **LABEL_SCHEMA,
}


def score_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new run into the stored scores. Customers missing from the run are retained and marked stale."""
    table = MergedScoreTable(spark, new_run_folder(spark, "merged_scores"))
    table.start_from(read_table(spark, data_dir, "stored_scores"))
    table.upsert(rfm_scores(spark, data_dir), run=1)
    return table.scores.read()


def score_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new scores into the dashboard's relational database and return a snapshot of the loaded table."""
    database = ScoreDatabase.from_settings(spark)
    database.replace_scores(rfm_scores(spark, data_dir))
    return materialize(database.scores())


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose rows differ between the score table and its separately written audit copy."""
    return reconcile_scores(
        read_table(spark, data_dir, "stored_scores"),
        read_table(spark, data_dir, "audit_scores"),
    )


def score_lookups(
    spark: SparkSession, data_dir: str, ranges: Mapping[str, tuple] = STANDARD_RANGES
) -> DataFrame:
    """Look up stored scores for customers on the feed's latest day, and by score, recency and revenue range."""
    lookups = ScoreLookups(OutputFolder.for_one_run(spark, "lookups"))
    lookups.store(read_table(spark, data_dir, "stored_scores"))
    return lookups.answer(
        filter_latest_posting_day(read_table(spark, data_dir, "invoice_feed")), ranges
    )


def dormant_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Erase customers inactive since the cutoff from copies of the four stores, and return per-store statistics."""
    stores = CustomerStores(OutputFolder.for_one_run(spark, "stores"))
    stores.start_from({name: read_table(spark, data_dir, name) for name in STORES})
    return stores.erase_dormant(cutoff)
