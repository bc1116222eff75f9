"""Helpers for streaming files from a landing folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process the backlog of existing files in this many micro-batches, or more if needed to keep each
# batch small enough to cache.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_CORE = 16


def build_inbox_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a stream reader that processes each file once. By default Spark would skip files over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def catch_up_batch_size(df: DataFrame) -> int:
    """Return how many of the DataFrame's input files to read per micro-batch."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(math.ceil(len(df.inputFiles()) / CATCH_UP_BATCHES), 1),
        MAX_FILES_PER_CORE * num_cores,
    )
