"""Column names and Spark SQL types of the tables shared between jobs."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Money uses decimals throughout: float sums depend on partitioning, which would make ranks nondeterministic.
AMOUNT_TYPE = "decimal(38,4)"
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

INVOICE_LINES_SCHEMA: Schema = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "bigint",
    "country": "string",
}

INVOICE_FEED_SCHEMA: Schema = {
    "line_id": "bigint",
    "posted_at": "timestamp_ntz",
    **INVOICE_LINES_SCHEMA,
}

INVOICE_EXPORT_SCHEMA: Schema = {
    "record_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "raw_line": "binary",
}

SCORES_SCHEMA: Schema = {
    "customer_id": "bigint",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": MONEY_TYPE,
    "r_score": "int",
    "f_score": "int",
    "m_score": "int",
    "rfm_score": "int",
    "rfm_segment": "string",
}

SLICER_STATES_SCHEMA: Schema = {
    "slicer_id": "bigint",
    "segments": "array<string>",
    "tiers": "array<string>",
}

DRAFT_RULES_SCHEMA: Schema = {
    "rule_id": "bigint",
    "rule_set": "string",
    "rule_order": "int",
    "segment_name": "string",
    **{f"{score}_{bound}": "int" for score in "rfm" for bound in ("min", "max")},
}

METRICS = ("recency", "frequency", "monetary")
SCORE_DIGITS = ("r_score", "f_score", "m_score")
MAX_SCORE = 5


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def sql_text(text: str) -> str:
    """Quote text as a Spark SQL string literal. Dollar signs are escaped to prevent ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def validate_identifier(name: str, object_type: str) -> str:
    """Return a database, table or view name, or raise ``ValueError`` if it is unsafe to use unquoted in SQL."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"A {object_type} name may hold only letters, digits and underscores, unlike {name!r}."
        )
    return name


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
