"""Shared helpers for document tables, which have a nullable integer ``doc_id`` and a nullable ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.words import SLICE_BYTES
from lapsewatch.operators.lookups import SkewAwareLookup

# Ids may be null or duplicated, so results are joined back on a composite key of id and content hash.
KEY_COLUMNS = ("key_id", "key_digest")
KEY_SCHEMA = "key_id long, key_digest long"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark only ends a batch after it exceeds the limit, so leave headroom for the last text to fit in one slice.
_BATCH_BYTES = SLICE_BYTES * 15 // 16
_SMALL_INPUT_BYTES_PER_CORE = 4 * 1024 * 1024


def key_columns() -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions. Keys are never null and match only for the same id and text."""
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [key_id.alias("key_id"), F.xxhash64("doc_id", "text").alias("key_digest")]


def join_results(
    documents: DataFrame, results: SkewAwareLookup, how: str = "left"
) -> DataFrame:
    """Join results on ``KEY_COLUMNS``, nesting each input row in a ``document`` struct to avoid name collisions."""
    return results.join(
        documents.select(F.struct("*").alias("document"), *key_columns()), how
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def rebalance_documents(df: DataFrame) -> DataFrame:
    """Tune Arrow batch size and partitioning for the text operators, without affecting results.

    Sets a byte limit on Arrow batches unless the session already has one, since Spark's default of 10,000 rows
    can hold a lot of text. Only inputs too small for their scan to use every core are repartitioned.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    num_cores = spark.sparkContext.defaultParallelism
    estimated_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )
