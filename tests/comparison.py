"""Compare a DataFrame with the result of running a query's reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lapsewatch.catalog import load_reference_sql
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import INPUT_SCHEMAS, table_path

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(sql: str, data_dir) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def to_spark_dtypes(result: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return a DuckDB result's schema in ``DataFrame.dtypes`` format."""
    type_names = (str(data_type).lower() for data_type in result.types)
    return [
        (column, _SPARK_TYPE_NAMES.get(name, name))
        for column, name in zip(result.columns, type_names)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order does not depend on partitioning."""
    return _sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def read_output_dataset(output: OutputFolder, name: str) -> DataFrame:
    """Read a job's output dataset without enforcing a schema."""
    return output.spark.read.parquet(output.path(name))


def assert_matches_definition(df: DataFrame, query_name: str, data_dir) -> None:
    """Run ``assert_matches_sql`` against the named query's reference SQL."""
    assert_matches_sql(df, load_reference_sql(query_name), data_dir)


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance for doubles."""
    expected = run_sql(sql, data_dir)
    assert df.dtypes == to_spark_dtypes(
        expected
    ), f"{df.dtypes} != {to_spark_dtypes(expected)}"
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
