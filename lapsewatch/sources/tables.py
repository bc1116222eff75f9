"""Input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schemas
from lapsewatch.functions.segment_rules import build_label_columns
from lapsewatch.schemas import Schema, conform_to_schema, to_ddl

INPUT_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES_SCHEMA,
    "invoice_feed": schemas.INVOICE_FEED_SCHEMA,
    "invoice_export": schemas.INVOICE_EXPORT_SCHEMA,
    "stored_scores": schemas.SCORES_SCHEMA,
    "audit_scores": schemas.SCORES_SCHEMA,
    "slicer_states": schemas.SLICER_STATES_SCHEMA,
    "draft_rules": schemas.DRAFT_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, matching columns by name."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored scores and add the segment view's labels, bypassing the catalog."""
    return read_table(spark, data_dir, "stored_scores").withColumns(
        build_label_columns()
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return conform_to_schema(
        spark.range(1)
        .filter("false")
        .selectExpr(*(f"NULL AS {name}" for name in schema)),
        schema,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow keeps Python workers out of the plan."""
    columns = list(zip(*rows))
    if not columns:
        return empty_table(spark, schema)
    return conform_to_schema(
        spark.createDataFrame(pyarrow.table(dict(zip(schema, columns)))), schema
    )
