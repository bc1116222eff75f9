"""Join small lookup tables to a large table without shuffling the large side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lapsewatch.functions.periods import moment
from lapsewatch.operators.lineage import Materializer, materialize, materialize_and_sum

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_VALUE = 24


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is within the limit.

    A larger table is returned without the hint, so the join shuffles. If the other side may have a hot
    key, use ``SkewAwareLookup`` instead.
    """
    lookup, is_small = _materialize_and_check_size(lookup, materialize)
    return F.broadcast(lookup) if is_small else lookup


class SkewAwareLookup:
    """A materialized lookup table with few rows per key, for joining to data that may be skewed.

    It is broadcast if its measured size is within the limit. Otherwise the join shuffles, and each hot
    key, including null, is salted across several tasks. ``store`` materializes intermediate results.
    """

    def __init__(self, table: DataFrame, *keys: str, store: Materializer = materialize):
        self.table, self._small = _materialize_and_check_size(table, store)
        self._keys, self._store = list(keys), store

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table with an inner, left, semi or anti join. A shuffle join reads ``rows`` twice."""
        if self._small:
            return rows.join(F.broadcast(self.table), self._keys, how)
        key_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in self._keys)
        )
        hot_keys = _find_hot_keys(rows.select(key_hash.alias("_key_hash")), self._store)
        num_salts = F.coalesce("_parts", F.lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.withColumn("_key_hash", key_hash).join(
                hot_keys, "_key_hash", "left"
            )
            return joined_df.withColumn("_part", salt).drop("_key_hash", "_parts")

        # Salting by partition id also spreads identical rows, and is stable across task retries.
        salted_df = with_salt(rows, F.spark_partition_id() % num_salts)
        replicated_lookup = with_salt(
            self.table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self._keys, "_part"], how).drop(
            "_part"
        )


def constants(row: Row, schema: StructType) -> dict[str, Column]:
    """Convert a collected row to literal columns with the same names and types."""
    return {
        field.name: _literal(row[field.name], field.dataType).cast(field.dataType)
        for field in schema
    }


def join_summary(
    rows: DataFrame, summary: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's summary. Without ``groups``, add the single summary row as literal columns."""
    if groups:
        return rows.join(broadcast_if_small(summary), list(groups))
    return rows.withColumns(constants(summary.first(), summary.schema))


def _materialize_and_check_size(
    table: DataFrame, store: Materializer
) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast."""
    row_bytes = sum(
        map(_variable_width_bytes, table.schema),
        F.lit(_BYTES_PER_VALUE * len(table.columns)),
    )
    table, total_bytes = materialize_and_sum(table, row_bytes, store)
    return table, total_bytes <= BROADCAST_LIMIT_BYTES


def _find_hot_keys(key_hashes: DataFrame, store: Materializer) -> DataFrame:
    """Return the keys with more rows than half an average shuffle partition, and the number of salts for each.

    There are at most two such keys per shuffle partition, so they can be broadcast.
    """
    key_counts, total_rows = materialize_and_sum(
        key_hashes.groupBy("_key_hash").count(), F.col("count"), store
    )
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = max(total_rows / (2 * num_partitions), 1)
    num_salts = F.ceil(F.col("count") / rows_per_salt).cast("int")
    return F.broadcast(
        key_counts.filter(num_salts > 1).select("_key_hash", num_salts.alias("_parts"))
    )


def _variable_width_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType, ArrayType, StructType)):
        return F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
    return 0


def _literal(value, data_type: DataType) -> Column:
    if value is None:
        return F.lit(None)
    if isinstance(data_type, ArrayType):
        return F.array(*(_literal(item, data_type.elementType) for item in value))
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _literal(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return moment(value) if isinstance(data_type, TimestampNTZType) else F.lit(value)
