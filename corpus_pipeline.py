"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, regardless of column names. Every stage accepts null IDs, texts,
languages and sources, as well as duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.documents import rebalance_documents
from lapsewatch.llm.language_id import fit_language_identifier
from lapsewatch.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    scan_secrets_by_source,
)
from lapsewatch.llm.secret_scan import redacted
from lapsewatch.llm.simhash import drop_near_duplicates
from lapsewatch.sources.datasets import OutputFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those it cannot classify.

    A document is dropped if it has no letters or no language has a probability above 0.5.
    If no document is labelled, the result is empty.
    """
    docs = rebalance_documents(docs)
    return fit_language_identifier(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(rebalance_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop whole documents that contain benchmark text, since the surrounding context may leak the answer."""
    return drop_contaminated(
        rebalance_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder and update ``n_chars``. No rows are dropped."""
    document = F.col("document")
    secrets = F.col("secrets")
    scanned = scan_secrets_by_source(rebalance_documents(docs)).withColumn(
        "text", redacted(document["text"], secrets)
    )
    n_chars = F.when(F.size(secrets) > 0, F.length("text")).otherwise(
        document["n_chars"]
    )
    redacted_document = document.withField("text", F.col("text")).withField(
        "n_chars", n_chars
    )
    return scanned.select(redacted_document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_manifest(rebalance_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back for the next."""
    output = OutputFolder.for_one_run(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.replace(name, stage(spark, docs, sf_dir))
    return docs
