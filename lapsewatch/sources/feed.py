"""The Parquet invoice feed. Lines are delivered at least once, possibly out of order and arbitrarily late."""

import math
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
from pyarrow import RecordBatch
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.schemas import INVOICE_FEED_SCHEMA, to_ddl
from lapsewatch.sources.folders import new_run_folder
from lapsewatch.sources.inbox import (
    CATCH_UP_BATCHES,
    catch_up_batch_size,
    build_inbox_reader,
)
from lapsewatch.sources.tables import read_table, table_path

# A line counts as late when the delay between sale and posting exceeds this threshold.
LATE_AFTER = timedelta(hours=72)

# Maximum redelivery delay, e.g. "30 days". If unset, streams keep every line ID in state indefinitely.
REDELIVERY_HORIZON_SETTING = "spark.lapsewatch.feed.redeliveryHorizon"


def deduplicate_feed(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id`` and the given columns from a batch or streaming feed, dropping redelivered lines."""
    if not feed.isStreaming:
        return feed.select("line_id", *columns).distinct()

    # Streaming deduplication shuffles first, so a line stuck in a redelivery loop would become a hot key.
    def deduplicate_arrow_batches(
        batches: Iterator[RecordBatch],
    ) -> Iterator[RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["line_id"].to_numpy(), return_index=True)[1]
            )

    lines = feed.select("line_id", *columns)
    lines = lines.mapInArrow(deduplicate_arrow_batches, lines.schema)
    horizon = feed.sparkSession.conf.get(REDELIVERY_HORIZON_SETTING, None)
    if horizon is None:
        return lines.dropDuplicates(["line_id"])
    # Watermark on processing time, so IDs expire from state but no line is dropped as late.
    watermarked_lines = lines.withColumn(
        "arrived_at", F.current_timestamp()
    ).withWatermark("arrived_at", horizon)
    return watermarked_lines.dropDuplicatesWithinWatermark(["line_id"]).drop(
        "arrived_at"
    )


def watch_feed(spark: SparkSession, location: str, files_per_batch: int) -> DataFrame:
    """Read the feed folder as a stream."""
    return (
        build_inbox_reader(spark, files_per_batch)
        .schema(to_ddl(INVOICE_FEED_SCHEMA))
        .parquet(location)
    )


def replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed stored in ``data_dir`` as a stream of several micro-batches.

    Micro-batches consist of whole files. A multi-file feed is read in place. A single file would
    yield only one batch, so it is first split into a copy with one file per batch and core.
    """
    feed = read_table(spark, data_dir, "invoice_feed")
    location = table_path(data_dir, "invoice_feed")
    if len(feed.inputFiles()) < 2:
        location = new_run_folder(spark, "feed")
        num_files = CATCH_UP_BATCHES * spark.sparkContext.defaultParallelism
        feed.write.option(
            "maxRecordsPerFile", math.ceil(feed.count() / num_files)
        ).parquet(location)
        feed = spark.read.schema(feed.schema).parquet(location)
    return watch_feed(spark, location, catch_up_batch_size(feed))
