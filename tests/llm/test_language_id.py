"""Test the GRU gradients and the language identifier's held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.gru import PADDING, ByteGru, extract_windows
from lapsewatch.llm.language_id import _sample_per_language, fit_language_identifier
from lapsewatch.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import (
    collect_row_counts,
    document,
    make_edge_case_documents,
    prose,
    stored,
    table,
    make_documents_df,
    write_corpus,
)


@pytest.fixture(scope="module")
def identifier(spark, odd_corpus):
    return fit_language_identifier(read_corpus_table(spark, odd_corpus, "documents"))


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    windows[4:, 0] = PADDING

    def loss(model: ByteGru) -> float:
        return -np.log(model.probabilities(windows)[:, labels, np.arange(6)])[
            windows != PADDING
        ].mean()

    for (name, weights), gradient in zip(
        network._asdict().items(), network.gradients(windows, labels)
    ):
        delta = 1e-6 * rng.standard_normal(weights.shape) * (weights != 0)
        loss_diff = loss(network._replace(**{name: weights + delta})) - loss(
            network._replace(**{name: weights - delta})
        )
        assert loss_diff == pytest.approx(2 * np.sum(gradient * delta), rel=1e-5)


def test_held_out_accuracy_exceeds_threshold(spark, medium_shop):
    true_labels = dict(stored(medium_shop, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_shop).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, odd_corpus, tmp_path
):
    rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang, "other", 0)
        for doc_id, text, lang, _, _ in make_edge_case_documents()
    ]
    predictions = collect_row_counts(document_languages(spark, odd_corpus))
    assert (
        collect_row_counts(
            document_languages(spark, write_corpus(tmp_path, documents=rows[::-1]))
        )
        == predictions
    )
    assert predictions.total() == len(rows)
    undetermined = {
        (doc_id, score) for doc_id, _, lang, score in predictions if lang == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (None, 40, 41, 42, 43)}


def test_language_sampling_ignores_duplicates_and_non_alphabetic_texts(spark):
    sizes = {"north": 400, "south": 30}
    clean_rows = [
        document(seed, prose(seed, 20, lang), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    non_alpha_rows = [
        document(doc_id, text, "south")
        for doc_id in range(1000)
        for text in (None, str(doc_id))
    ]
    samples = [
        _sample_per_language(
            spark.createDataFrame(table("documents", rows)),
            per_language=100,
            most=1000,
            excerpt_chars=1024,
        )
        for rows in (clean_rows, clean_rows + clean_rows[-1:] * 20_000 + non_alpha_rows)
    ]
    assert collect_row_counts(samples[1]) == collect_row_counts(samples[0])
    assert collect_row_counts(samples[1], "lang") == {
        ("north",): pytest.approx(100, abs=30),
        ("south",): 30,
    }


def test_predicts_language_per_byte_position(identifier):
    text_bytes = np.frombuffer(
        (prose(1, 40)[:100] + prose(2, 40, "south")).encode(), np.uint8
    )
    labels = identifier.network.probabilities(
        extract_windows(text_bytes, np.array([0]), np.array([200]), 200)
    ).argmax(axis=1)
    assert [identifier.languages[labels[pos, 0]] for pos in (0, 70, 130, 199)] == [
        "north"
    ] * 2 + ["south"] * 2


def test_long_text_is_not_truncated(identifier):
    north_text = prose(1, 20_000)
    south_text = prose(2, 60_000, "south")
    (probabilities,) = identifier.probabilities(pa.array([north_text + south_text]))
    expected = len(south_text.encode()) / len((north_text + south_text).encode())
    assert probabilities[identifier.languages.index("south")] == pytest.approx(
        expected, abs=0.03
    )


def test_keeps_only_monolingual_texts_in_known_languages(spark, identifier):
    mixed_text = " ".join(
        prose(3, 300, lang).encode()[:999].decode(errors="ignore")
        for lang in identifier.languages
    )
    documents_df = make_documents_df(
        spark, [prose(50, 30, "east"), prose(51, 30).upper(), mixed_text, "404", None]
    )
    assert sorted(
        collect_row_counts(identifier.keep_identified(documents_df), "doc_id")
    ) == [(0,), (1,)]


def test_predicts_undetermined_without_training_labels(spark, empty_corpus):
    assert document_languages(spark, empty_corpus).collect() == []
    unlabelled_df = make_documents_df(spark, ["some words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert unlabelled_df.select(
        fit_language_identifier(unlabelled_df).predict(F.col("text"))
    ).first()[0] == ("und", 0)
