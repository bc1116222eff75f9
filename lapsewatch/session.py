"""The Spark settings that the jobs are tuned for."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These affect only performance, memory use and cleanup, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Customer rows are narrow but decimal arithmetic is expensive, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "192k",
    # Keep a sketch per month and country in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streaming state tracks every line seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their stages, so generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {
        **RECOMMENDED_SETTINGS,
        **_local_mode_settings(master or ""),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("lapsewatch").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def _local_mode_settings(master: str) -> dict[str, str]:
    """Return overrides for a ``local[N]`` master with small local files, since Spark's defaults target clusters."""
    local_match = re.fullmatch(r"local\[(?:(\d+)|\*)\]", master)
    if not local_match:
        return {}
    return {
        "spark.sql.shuffle.partitions": local_match[1] or str(os.cpu_count()),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
