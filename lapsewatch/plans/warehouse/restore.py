"""Reconcile the score table with its audit copy, and restore it from that copy."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.plans.warehouse.constraints import first_broken_check
from lapsewatch.schemas import SCORES_SCHEMA
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.warehouse import Warehouse

_VALUE_COLUMNS = [name for name in SCORES_SCHEMA if name != "customer_id"]


def validate_audit_rows(audit: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each audit row, or null if the row can be loaded.

    Identical valid rows are deduplicated by accepting only one. If a customer's valid rows conflict,
    all are rejected, since there is no way to tell which is correct.
    """
    validation_columns = {
        "reason": first_broken_check(),
        "row_id": F.monotonically_increasing_id(),
    }
    checked = materialize(audit.select(*SCORES_SCHEMA).withColumns(validation_columns))
    has_conflict = reduce(
        operator.or_,
        (
            F.min(name) != F.max(name)
            for name in _VALUE_COLUMNS
            if name != "rfm_segment"
        ),
    )
    duplicates = (
        checked.filter(F.col("reason").isNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("admitted_row"),
            has_conflict.alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("conflicting"), "conflicting_rows").when(
            F.col("row_id") != F.col("admitted_row"), "surplus_copy"
        ),
    )
    return (
        SkewAwareLookup(duplicates, "customer_id")
        .join(checked, "left")
        .select(*SCORES_SCHEMA, reason.alias("reason"))
    )


def restore_from_audit(
    audit: DataFrame, warehouse: Warehouse, output: OutputFolder
) -> DataFrame:
    """Replace the score table with the accepted audit rows and return it. Write rejected rows to ``quarantine``."""
    validated = validate_audit_rows(audit)
    output.replace("quarantine", validated.filter(F.col("reason").isNotNull()))
    warehouse.replace_scores(validated.filter(F.col("reason").isNull()))
    return warehouse.scores()


def reconcile_scores(stored: DataFrame, audit: DataFrame) -> DataFrame:
    """Return customers whose rows differ between the score table and its audit copy, with the mismatch type."""
    audit_versions = (
        audit.filter(F.col("customer_id").isNotNull()).select(*SCORES_SCHEMA).distinct()
    )
    audit_summary = audit_versions.groupBy("customer_id").agg(
        F.count("*").alias("audit_versions"),
        F.any_value(F.struct(*_VALUE_COLUMNS)).alias("audited"),
    )
    joined = stored.select(
        "customer_id", F.struct(*_VALUE_COLUMNS).alias("stored")
    ).join(audit_summary, "customer_id", "full")

    column_diffs = [
        F.when(~F.col(f"stored.{name}").eqNullSafe(F.col(f"audited.{name}")), name)
        for name in _VALUE_COLUMNS
    ]
    status = (
        F.when(F.col("stored").isNull(), "only_audit")
        .when(F.col("audited").isNull(), "only_table")
        .when(F.col("audit_versions") > 1, "conflicting")
        .when(F.col("stored") != F.col("audited"), "different")
    )
    return (
        joined.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            "customer_id",
            "status",
            F.coalesce("audit_versions", F.lit(0)).alias("audit_versions"),
            F.when(
                F.col("status") == "different", F.concat_ws(",", *column_diffs)
            ).alias("differing_columns"),
        )
    )
