"""Base classes for streaming jobs, providing a storage location, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.sources.batch_tables import INITIAL_BATCH


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``location``. Reuse the location to resume it.

    On restart, Spark replays the unfinished micro-batch with the same ID. Jobs write only to batch
    tables, whose writes are idempotent per batch, so no row is lost or counted twice.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, e.g. ``"1 minute"``. If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, INITIAL_BATCH + 1 + batch_id
                )
            )
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class HistoryStreamJob(StreamJob):
    """A streaming job bootstrapped from the historical lines that precede the feed."""

    @abstractmethod
    def start_from(self, history: DataFrame) -> None:
        """Initialize the stored state from raw invoice lines. This is a no-op when the job is resumed."""
