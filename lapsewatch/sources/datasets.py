"""A job's output folder, containing named datasets that each run overwrites."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewatch.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    completed_folders,
    glob_paths,
    new_run_folder,
)

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Four years of monthly partitions. Each open file holds a few MB of buffers plus its current compressed row group.
MAX_WRITERS_PER_TASK = 48


@dataclass(frozen=True)
class OutputFolder:
    """Writes each dataset to its own subfolder, leaving other files in ``location`` untouched."""

    spark: SparkSession
    location: str

    @classmethod
    def for_one_run(cls, spark: SparkSession, prefix: str) -> "OutputFolder":
        """Return an output folder unique to this run, under the shared folder."""
        return cls(spark, new_run_folder(spark, prefix))

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.location.rstrip('/')}/{name}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet dataset. The explicit schema allows empty datasets to be read."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the dataset exists and its last ``replace`` has finished."""
        return bool(completed_folders(self.spark, self.location, name))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | list[str] | None = None
    ) -> DataFrame:
        """Overwrite the Parquet dataset with ``df`` and read it back."""
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
        )
        if partition_by:
            _enable_concurrent_writers(df.sparkSession)
        writer.parquet(self.path(name), partitionBy=partition_by)
        stored_df = self.read(name, df.schema)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def replace_all(self, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several datasets concurrently, so small writes do not leave the cluster idle."""
        with ThreadPoolExecutor(len(datasets)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self.replace), name, df
                )
                for name, df in datasets.items()
            }
            return {name: future.result() for name, future in futures.items()}

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df``. Each folder is moved into place when complete."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        _enable_concurrent_writers(df.sparkSession)
        writer.parquet(self.path(name), partitionBy=partition_by)

    def partitions(self, name: str, partition_by: str) -> list[str]:
        """List the dataset's partition values as they appear in its folder names."""
        folders = glob_paths(self.spark, self.path(name), f"{partition_by}=*")
        return [folder.rpartition("=")[2] for folder in folders]

    def replace_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite the dataset as CSV files with a header. File names follow partition order."""
        df.write.mode("overwrite").csv(self.path(name), header=True, escape='"')


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    By default a task first sorts all its rows by partition, uncompressed, which takes about 15 times the
    size of its Parquet input. With this setting, a task sorts only the rows left after it reaches the writer limit.
    The setting is never restored, since that would break another thread's write that was planned without a sort.
    """
    if spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(CONCURRENT_WRITERS_SETTING, MAX_WRITERS_PER_TASK)
