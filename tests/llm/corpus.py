"""Helpers for small test corpora. All texts, names and credentials are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.queries import load_reference_sql

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document key_id key_digest count score spans secrets found root fingerprint host vector length offset row "
    "owner prediction matches _part document.text"
).split()

_SYLLABLES = {
    "north": "sk ag bj or ny fj ek ul kv".split(),
    "south": "la mi do ção pe ri ña so te".split(),
    "east": "жи ва но ту ро ск ли ме да".split(),
}


def prose(seed: int, num_words: int, lang: str = "north") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build regular documents plus nulls in every column, empty, blank and very long texts, and duplicate ids and rows."""
    languages = list(_SYLLABLES)
    rows = [
        document(index, prose(index, 60, languages[index % 3]), languages[index % 3])
        for index in range(30)
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        document(1, prose(100, 50)),
        document(-7, rows[3][1]),
        document(None, prose(101, 50)),
        document(None, None, None, None),
        document(40, None),
        document(41, ""),
        document(42, " \t\r\n\x0b\x0c"),
        document(43, "12 345 !?"),
        document(44, "ÉCOLE École école 😀 é \x00 \x1c İ <|endoftext|>", None, None),
        document(45, "echo " * 200),
        document(2**63 - 1, prose(102, 20_000)),
    ]


def table(name: str, rows: list[tuple], extra_columns=()) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in extra_columns:
        rows = rows.append_column(column, pa.array(["mine"] * len(rows), pa.string()))
    return rows


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a three-partition documents DataFrame from the texts, with ids starting at 0."""
    return spark.createDataFrame(
        table("documents", [document(*row) for row in enumerate(texts)])
    ).repartition(3)


def write_corpus(data_dir: Path, extra_columns=(), **tables: list[tuple]) -> str:
    """Write every corpus table; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, []), extra_columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def stored(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table_name, schema in SCHEMAS.items():
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").select(
            *schema
        ).create_view(table_name)
    expected = connection.sql(load_reference_sql(query_name))
    assert df.columns == expected.columns
    assert collect_row_counts(df) == Counter(expected.fetchall())
