"""Helpers for building small test tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schemas import INVOICE_LINES_SCHEMA, SCORES_SCHEMA, Schema, to_ddl
from lapsewatch.sources.tables import INPUT_SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(38,4)": pa.decimal128(38, 4),
    "array<string>": pa.list_(pa.string()),
}


def make_line(
    customer=1,
    when="2024-01-01 10:00",
    price="10",
    quantity=1,
    invoice="100",
    product="A1",
    **overrides
) -> dict:
    """Build an invoice line."""
    return {
        "invoice_no": invoice,
        "stock_code": product,
        "description": "MUG",
        "quantity": quantity,
        "invoice_date": datetime.fromisoformat(when) if isinstance(when, str) else when,
        "unit_price": None if price is None else Decimal(price),
        "customer_id": customer,
        "country": "Brevland",
        **overrides,
    }


def score(
    customer, rfm_segment="333", monetary="100", recency=10, frequency=2, **overrides
) -> dict:
    """Build a score table row, internally consistent unless ``overrides`` replaces a column."""
    r, f, m = map(int, rfm_segment)
    return (
        dict(
            zip(
                SCORES_SCHEMA,
                (
                    customer,
                    recency,
                    frequency,
                    Decimal(monetary),
                    r,
                    f,
                    m,
                    r + f + m,
                    rfm_segment,
                ),
            )
        )
        | overrides
    )


def make_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
        ),
    )


def frame(
    spark: SparkSession, rows: list[dict], schema: Schema = INVOICE_LINES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_parquet(path, rows: list[dict], schema: Schema) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(table_path(data_dir, name), tables.get(name, []), schema)
    return str(data_dir)
