"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is an immutable folder that becomes visible only once Spark has written its success
marker. A job that fails midway therefore leaves the table unchanged, replaying a batch has no
effect, and a retry can read the table as of the preceding batch.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.schemas import Schema, conform_to_schema, to_ddl
from lapsewatch.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    completed_folders,
    get_folder_size_bytes,
)
from lapsewatch.sources.tables import empty_table

# The batch number of a job's initial state; later batches have higher numbers.
INITIAL_BATCH = 0

MAX_RUNS = 8

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_MERGED = "since"


class _BatchFolder(NamedTuple):
    batch: int
    kind: str
    path: str

    @property
    def first_batch(self) -> int:
        """The first batch this folder covers. It supersedes all earlier folders from that batch on."""
        if self.kind.startswith(_MERGED):
            return int(self.kind.removeprefix(_MERGED))
        return self.batch if self.kind == _CHANGES else INITIAL_BATCH


class BatchTable:
    """A table that each batch appends to or overwrites. Assumes a single writer, which caches the folder listing."""

    def __init__(self, spark: SparkSession, location: str, schema: Schema):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self._known: list[_BatchFolder] = []

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted({folder.batch for folder in self._folders()})

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Append the batch's rows, and return them as stored."""
        return self._apply(rows, batch, _CHANGES)

    def replace(self, rows: DataFrame, batch: int) -> DataFrame:
        """Overwrite the table with the batch's rows, and return them as stored."""
        return self._apply(rows, batch, _SNAPSHOT)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through`` (inclusive), or the latest version by default."""
        return self._scan(self._live(through))

    def _live(self, through: int | None) -> list[_BatchFolder]:
        """Return the folders that make up the table as of batch ``through``, oldest first."""
        live_folders: list[_BatchFolder] = []
        for folder in reversed(self._folders(through)):
            if through is None or folder.batch <= through:
                live_folders.append(folder)
                through = folder.first_batch - 1
        return live_folders[::-1]

    def _folders(self, through: int | None = None) -> list[_BatchFolder]:
        """Return all committed folders, refreshing the cached listing unless it already covers batch ``through``."""
        if through is None or not self._known or self._known[-1].batch < through:
            paths = completed_folders(self.spark, self.location, "[0-9]*-*")
            name_parts = (path.rpartition("/")[2].split("-") for path in paths)
            self._known = sorted(
                _BatchFolder(int(batch), kind, path)
                for (batch, kind), path in zip(name_parts, paths)
            )
        return self._known

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(folder.path for folder in folders)
        )

    def _apply(self, rows: DataFrame, batch: int, kind: str) -> DataFrame:
        folders = self._folders(batch - 1)
        if not folders or folders[-1].batch < batch:
            return self._write(rows, batch, kind)
        committed = [folder for folder in folders if folder.batch == batch]
        if not committed:
            raise ValueError(
                f"Batch {batch} is out of order: {self.location} is past it."
            )
        # Stateful streaming operators commit only once their batch is fully consumed, even on a replay.
        rows.write.format("noop").mode("append").save()
        return self._scan(committed[:1])

    def _write(self, rows: DataFrame, batch: int, kind: str) -> DataFrame:
        folder = _BatchFolder(batch, kind, f"{self.location}/{batch:010d}-{kind}")
        conform_to_schema(rows, self.schema).write.mode("overwrite").options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(folder.path)
        self._known = sorted([*self._known, folder])
        return self._scan([folder])


class SortedLog(BatchTable):
    """An append-only table of sorted runs, with data skipping and size-tiered compaction.

    Files are sorted by ``sort_by``, so a filter on that column skips non-matching row groups and pages.
    Beyond ``max_runs`` folders, the newest are compacted with each older one that is no larger than their
    combined size. This keeps the number of folders to read low, and rewrites old rows less and less often.
    ``condense`` may reduce the rows during compaction, as long as readers see the same results.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        sort_by: str,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_runs: int = MAX_RUNS,
    ):
        super().__init__(spark, location, schema)
        self.sort_by = sort_by
        self.condense = condense
        self.max_runs = max_runs

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        stored = super().append(rows.sortWithinPartitions(self.sort_by), batch)
        runs = self._live(batch)
        if len(runs) > self.max_runs:
            run_sizes = [get_folder_size_bytes(self.spark, run.path) for run in runs]
            start_idx = len(runs) - 2
            while start_idx > 0 and run_sizes[start_idx - 1] <= sum(
                run_sizes[start_idx:]
            ):
                start_idx -= 1
            # The row hash acts as a salt, so a skewed sort key can spread across several files.
            compacted = self.condense(self._scan(runs[start_idx:])).select(*self.schema)
            compacted = compacted.repartitionByRange(
                self.sort_by, F.xxhash64(*self.schema)
            )
            self._write(
                compacted.sortWithinPartitions(self.sort_by),
                batch,
                f"{_MERGED}{runs[start_idx].first_batch}",
            )
        return stored


class KeyedTable:
    """A merge-on-read table with one row per key, in which each batch writes only its changed rows.

    Reads return the latest version of each key. Versions are stored in a ``SortedLog``, sorted by the
    first key column by default, and compaction drops the superseded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        sort_by: str | None = None,
        max_runs: int = MAX_RUNS,
    ):
        self.schema = schema
        self.key = list(key)
        versioned_schema = {**schema, "_batch": "bigint", "_withdrawn": "boolean"}
        self._versions = SortedLog(
            spark, location, versioned_schema, sort_by or key[0], self._newest, max_runs
        )

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return self._versions.batches()

    def read(
        self,
        through: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table as of batch ``through``, optionally restricted to the keys in ``matching``.

        ``where`` is pushed down to the scan. If it matches one version of a row, it must match all later ones.
        """
        versions = self._versions.read(through)
        if where is not None:
            versions = versions.filter(where)
        if matching is not None:
            versions = versions.join(matching, matching.columns, "left_semi")
        return self._newest(versions).filter("NOT _withdrawn").select(*self.schema)

    def upsert(
        self, rows: DataFrame, batch: int, withdrawing: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows``, and delete the rows in ``withdrawing`` unless their keys are also in ``rows``."""
        changes = conform_to_schema(rows, self.schema).withColumn(
            "_withdrawn", F.lit(False)
        )
        if withdrawing is not None:
            changes = changes.union(
                conform_to_schema(withdrawing, self.schema).withColumn(
                    "_withdrawn", F.lit(True)
                )
            )
        self._versions.append(changes.withColumn("_batch", F.lit(batch)), batch)

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(
            F.desc("_batch"), "_withdrawn"
        )
        return versions.withColumn("_age", F.row_number().over(version_window)).filter(
            "_age = 1"
        )
