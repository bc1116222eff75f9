"""Test the Bloom filter language model against exact in-memory n-gram counts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm.frequency_filter import build_filter, probe_codes
from lapsewatch.llm.lm_scoring import BloomLanguageModel
from lapsewatch.llm.queries import language_model_scores, read_corpus_table
from lapsewatch.llm.unigram_baseline import unigram_scores
from tests.llm.corpus import collect_row_counts, prose, stored, make_documents_df

END = b""


def tokenize(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), END]


def phrased(seed: int) -> str:
    """Generate text from a fixed set of phrases so that word order is predictive."""
    return " ".join(
        prose(phrase_seed, 4)
        for phrase_seed in random.Random(seed).choices(range(60), k=25)
    )


def test_unigram_baseline_matches_exact_counts(spark, corpus):
    rows = [
        (doc_id, tokenize(text))
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    ]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, tokens in rows
        if doc_id not in held_out_ids
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in rows:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    actual = language_model_scores(spark, corpus).collect()
    assert len(actual) == len(expected) and all(
        -math.inf < row.score <= 0 for row in actual
    )
    for row, expected_row in zip(
        sorted((row[:6] for row in actual), key=str), sorted(expected, key=str)
    ):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(expected_row[5])


def test_unigram_baseline_is_independent_of_broadcast_vocabulary_size(
    spark, odd_corpus, without_broadcasts
):
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    low_limit_rows, high_limit_rows = (
        sorted(unigram_scores(documents_df, documents_df, limit).collect())
        for limit in (3, 10**6)
    )
    assert [row[:-1] for row in low_limit_rows] == [row[:-1] for row in high_limit_rows]
    assert [row.base_score for row in low_limit_rows] == pytest.approx(
        [row.base_score for row in high_limit_rows]
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bloom_filter = build_filter(keys, counts)
    errors = probe_codes(bloom_filter, keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.02
        and np.mean(probe_codes(bloom_filter, absent_keys) > 0) < 0.02
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantised_count_reference(spark, order):
    def ngrams_at(tokens: list[bytes], end: int) -> list[tuple]:
        return [
            tuple([END, *tokens][end + 2 - size : end + 2])
            for size in range(1, min(order, end + 2) + 1)
        ]

    texts = [phrased(seed) for seed in range(80)]
    train_docs = [tokenize(text) for text in texts[:60]]
    counts = Counter(
        ngram
        for tokens in train_docs
        for end in range(len(tokens))
        for ngram in ngrams_at(tokens, end)
    )
    quantised_counts = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def log_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        probability = (quantised_counts[unigram] + 1) / denominator
        for ngram in higher_order_ngrams:
            probability = (quantised_counts[ngram] + 50 * probability) / (
                quantised_counts[ngram[:-1]] + 50
            )
        return math.log10(probability)

    model = BloomLanguageModel.fit(
        make_documents_df(spark, texts[:60]), order, prior=50, shard_text_bytes=5000
    )
    for row in model.score(make_documents_df(spark, texts)).collect():
        tokens = tokenize(texts[row.doc_id])
        expected = sum(
            log_probability(*ngrams_at(tokens, end)) for end in range(len(tokens))
        )
        assert row.score == pytest.approx(expected, rel=0.03)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    model = BloomLanguageModel.fit(make_documents_df(spark, map(phrased, range(400))))
    words = phrased(999).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        prose(0, len(words), "east"),
    ]
    original_score, shuffled_score, foreign_score = (
        row.score
        for row in sorted(model.score(make_documents_df(spark, texts)).collect())
    )
    assert original_score > shuffled_score + 20 > foreign_score + 40


def test_scores_match_with_and_without_filter_broadcast(spark, odd_corpus, set_setting):
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    model = BloomLanguageModel.fit(
        documents_df.filter("doc_id BETWEEN 5 AND 20"), order=3, shard_text_bytes=1000
    )
    assert collect_row_counts(
        model.score(documents_df, broadcast_bytes=0)
    ) == collect_row_counts(model.score(documents_df))


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    model = BloomLanguageModel.fit(make_documents_df(spark, []))
    assert collect_row_counts(
        model.score(make_documents_df(spark, ["a b", None])), "score"
    ) == {(0,): 2}
