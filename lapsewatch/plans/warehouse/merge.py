"""Upsert scoring runs into a score table, retaining customers who are missing from later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.schemas import SCORES_SCHEMA
from lapsewatch.sources.batch_tables import INITIAL_BATCH, BatchTable

MERGED_SCORES_SCHEMA = {
    **SCORES_SCHEMA,
    "status": "string",
    "previous_rfm_segment": "string",
}


def merge_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return each customer's latest row, status (inserted, updated, unchanged or stale) and previous RFM segment."""
    old, new = F.col("old"), F.col("new")
    joined = old_scores.select(
        "customer_id", F.struct(*SCORES_SCHEMA).alias("old")
    ).join(
        new_scores.select("customer_id", F.struct(*SCORES_SCHEMA).alias("new")),
        "customer_id",
        "full",
    )
    matched_status = F.when(old == new, "unchanged").otherwise("updated")
    status = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "stale")
        .otherwise(matched_status)
    )
    merged = joined.select(
        F.coalesce(new, old).alias("kept"),
        status.alias("status"),
        old["rfm_segment"].alias("previous_rfm_segment"),
    )
    return merged.select("kept.*", "status", "previous_rfm_segment")


class MergedScoreTable:
    """A persisted score table with a change log of the rows inserted or updated by each numbered run."""

    def __init__(self, spark: SparkSession, location: str):
        self.scores = BatchTable(spark, f"{location}/scores", MERGED_SCORES_SCHEMA)
        self.changes = BatchTable(
            spark, f"{location}/changes", {"run": "bigint", **MERGED_SCORES_SCHEMA}
        )

    def start_from(self, scores: DataFrame) -> None:
        """Write the initial scores that precede run 1, unless the table is already initialized."""
        if not self.scores.batches():
            initial_scores = scores.withColumns(
                {"status": F.lit("inserted"), "previous_rfm_segment": F.lit(None)}
            )
            self.scores.replace(initial_scores, INITIAL_BATCH)

    def upsert(self, scores: DataFrame, run: int) -> None:
        """Upsert a run's scores by customer id. Idempotent, since it always merges against the pre-run table."""
        merged = self.scores.replace(
            merge_scores(self.scores.read(run - 1), scores), run
        )
        changed = merged.filter(F.col("status").isin("inserted", "updated"))
        self.changes.append(changed.withColumn("run", F.lit(run)), run)
