"""A score table that is continuously updated from the invoice feed."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.segment_rules import build_label_columns
from lapsewatch.plans.cleaning.lines import clean
from lapsewatch.plans.incremental.metrics_store import MERGED_COLUMNS, MetricsStore
from lapsewatch.plans.scoring.scores import score_totals
from lapsewatch.schemas import SCORES_SCHEMA
from lapsewatch.sources.batch_tables import INITIAL_BATCH, BatchTable
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.streaming.job import HistoryStreamJob

LIVE_SEGMENTS_SCHEMA = {
    **SCORES_SCHEMA,
    "segment": "string",
    "recommended_action": "string",
}


class LiveSegments(HistoryStreamJob):
    """Merges each micro-batch into the customer totals, then rescores all customers from those totals.

    Customers without new lines are rescored too, because the snapshot time and quintile boundaries change.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.store = MetricsStore(spark, location)
        self.published = BatchTable(spark, f"{location}/segments", LIVE_SEGMENTS_SCHEMA)

    def start_from(self, history: DataFrame) -> None:
        self.store.start_from(history)
        if not self.published.batches():
            self._publish(INITIAL_BATCH)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_feed(clean(stream), *MERGED_COLUMNS)

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.store.merge(rows, batch)
        self._publish(batch)

    def result(self) -> DataFrame:
        return self.published.read()

    def _publish(self, batch: int) -> None:
        self.published.replace(
            score_totals(self.store.totals.read(batch)).withColumns(
                build_label_columns()
            ),
            batch,
        )
