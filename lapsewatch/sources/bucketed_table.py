"""A large, write-once bucketed table for repeated joins on the same key."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schemas import Schema, conform_to_schema, to_ddl, sql_text
from lapsewatch.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    qualify_path,
    completed_folders,
)
from lapsewatch.sources.tables import empty_table


class BucketedTable:
    """A Parquet table bucketed by ``key`` and sorted by ``sort_by``. Joins on the key shuffle only the other side.

    Spark stores bucketing metadata only in its catalog. The bucket count is encoded in the folder
    name, so a later session can re-register the table even without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        sort_by: str = "",
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.schema = schema
        self.key = list(key)
        self.sort_by = sort_by or key[0]

    def write_once(self, df: DataFrame) -> DataFrame:
        """Write ``df``, freshly aggregated by the key, unless the table is already complete. Return the table."""
        if self._buckets() is None:
            # One bucket per shuffle partition of the aggregation gives one file per bucket with no extra shuffle.
            conf = self.spark.conf
            initial_partitions = conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            num_buckets = int(
                initial_partitions or conf.get("spark.sql.shuffle.partitions")
            )
            writer = (
                conform_to_schema(df, self.schema)
                .write.bucketBy(num_buckets, *self.key)
                .sortBy(self.sort_by)
            )
            writer.saveAsTable(
                self._name(num_buckets),
                "parquet",
                "overwrite",
                path=self._folder(num_buckets),
                **SUCCESS_MARKER_OPTIONS,
            )
        return self.read()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written."""
        num_buckets = self._buckets()
        if num_buckets is None:
            return empty_table(self.spark, self.schema)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(num_buckets)} ({to_ddl(self.schema)}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.key)}) INTO {num_buckets} BUCKETS LOCATION {sql_text(self._folder(num_buckets))}"
        )
        return self.spark.table(self._name(num_buckets))

    def _buckets(self) -> int | None:
        folders = completed_folders(self.spark, self.location, "buckets-*")
        return int(folders[0].rpartition("-")[2]) if folders else None

    def _folder(self, num_buckets: int) -> str:
        return f"{self.location}/buckets-{num_buckets}"

    def _name(self, num_buckets: int) -> str:
        return f"lapsewatch_{hashlib.sha256(self._folder(num_buckets).encode()).hexdigest()[:16]}"
