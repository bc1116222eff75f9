"""Predefined corpus queries. Each applies one operator to a full table using its production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.documents import KEY_COLUMNS, in_fold, rebalance_documents
from lapsewatch.llm.html_extraction import extract_main_text
from lapsewatch.llm.language_id import fit_language_identifier
from lapsewatch.llm.licence_scan import match_licences
from lapsewatch.llm.lm_scoring import BloomLanguageModel
from lapsewatch.llm.packing import Vocabulary, chunk_documents, pack_chunks
from lapsewatch.llm.secret_scan import BASE_DETECTORS, scan_secrets
from lapsewatch.llm.simhash import find_near_duplicate_groups
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.unigram_baseline import unigram_scores
from lapsewatch.llm.vector_search import quantise, top_inner_products
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.sources.tables import table_path

END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for ``nearest_vectors``, ``repeated_passages`` or ``benchmark_overlap``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(
        rebalance_documents(read_corpus_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantised in steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), scale=64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4096-token training sequences."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per chunk, with its token ids replaced by their CRC-32.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    chunks = chunk_documents(
        documents, Vocabulary(path, END_OF_DOCUMENT, word_by_word=True)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is held out of training to measure accuracy."""
    documents = _read_documents(spark, data_dir)
    is_held_out = in_fold(2, folds=4)
    prediction = fit_language_identifier(documents.filter(~is_held_out)).predict(
        F.col("text")
    )
    predicted = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best ``licence`` and its ``dice`` score (null if no match), plus all ``licences``."""
    scanned = _read_documents(spark, data_dir).select(
        "doc_id", match_licences(F.col("text")).alias("matches")
    )
    max_dice = F.array_max("matches.dice")
    return scanned.select(
        "doc_id",
        F.get(
            "matches.licence",
            (F.array_position("matches.dice", max_dice) - 1).cast("int"),
        ).alias("licence"),
        max_dice.alias("dice"),
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("matches.licence")), ",").alias(
            "licences"
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document: base detector counts and span digest, all spans, and live/example counts.

    Base detector spans cover the full match, so assignments start at the keyword. Other spans cover only the value.
    """
    secrets = F.col("secrets")

    def count_equal(values: Column, target: str | bool) -> Column:
        return F.size(F.filter(values, lambda value: value == target)).cast("long")

    def to_span(secret: Column) -> Column:
        start = F.when(secret.base, secret.match_start).otherwise(secret.start)
        return secret.withField("start", start)

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_span))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets_by_source(_read_documents(spark, data_dir)).select(
        "document.doc_id",
        *(
            count_equal(secrets["kind"], detector.kind).alias(f"n_{detector.kind}")
            for detector in BASE_DETECTORS
        ),
        F.sha2(format_spans(F.filter(secrets, lambda secret: secret.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
        count_equal(secrets["live"], True).alias("n_live"),
        count_equal(secrets["live"], False).alias("n_examples"),
    )


def scan_secrets_by_source(documents: DataFrame) -> DataFrame:
    """Scan for secrets, using ``doc_id`` as the repository and ``source`` as the owner."""
    return scan_secrets(documents, repository=F.col("doc_id"), owner=F.col("source"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities under the bigram model and unigram baseline, holding out 1 of 7 folds."""
    documents = _read_documents(spark, data_dir)
    is_held_out = in_fold(2, folds=7)
    training = documents.filter(~is_held_out)
    bigram_scores = materialize(BloomLanguageModel.fit(training).score(documents))
    joined_scores = (
        SkewAwareLookup(unigram_scores(documents, training), *KEY_COLUMNS)
        .join(bigram_scores)
        .withColumn("held_out", is_held_out)
    )
    return joined_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_documents(read_corpus_table(spark, data_dir, "documents"))
