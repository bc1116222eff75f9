"""Test substring deduplication against brute-force sliding window counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.arrays import combine_hashes
from lapsewatch.llm.queries import repeated_passages
from lapsewatch.llm.recompression import select_window_anchors
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.words import VERBATIM, Words
from tests.llm.corpus import (
    assert_matches_sql,
    collect_row_counts,
    prose,
    make_documents_df,
)


def brute_force_deduplicate(texts: list[str], width: int) -> list[str]:
    tokenized_docs = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated_texts = []
    for words, doc_windows in zip(tokenized_docs, windows):
        duplicate_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduplicated_texts.append(
            " ".join(
                word for pos, word in enumerate(words) if pos not in duplicate_positions
            )
        )
    return deduplicated_texts


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(repeated_passages(spark, corpus), "repeated_passages", corpus)


def test_query_matches_reference_sql_with_shuffle_joins(
    spark, odd_corpus, without_broadcasts
):
    assert_matches_sql(
        repeated_passages(spark, odd_corpus), "repeated_passages", odd_corpus
    )


@pytest.mark.parametrize("width", [1, 8, 35])
def test_matches_brute_force_on_spliced_periodic_and_small_alphabet_texts(spark, width):
    rng = random.Random(width)
    texts = [
        rng.choices("abcdefgh"[: rng.randint(2, 8)], k=rng.randint(0, 150))
        for _ in range(60)
    ]
    texts += [prose(seed, 200).split() for seed in range(60)]
    texts += [
        prose(period, period).split() * (width // period + 2)
        for period in (1, 2, 7, 20, 34, 35)
    ]
    for target in texts[::2]:
        source = rng.choice(texts)
        insert_pos = rng.randint(0, len(target))
        start = rng.randint(0, len(source))
        target[insert_pos:insert_pos] = source[
            start : start + width + rng.randint(-1, 2)
        ]
    texts = [" ".join(words) for words in texts]
    result_df = remove_repeated_passages(make_documents_df(spark, texts), width)
    assert collect_row_counts(result_df, "doc_id", "kept_text") == Counter(
        enumerate(brute_force_deduplicate(texts, width))
    )


def test_reports_spans_as_word_offsets_and_keeps_passages_below_min_length(spark):
    passage = [f"w{index}" for index in range(35)]
    texts = [
        " ".join(["a", *passage, "b"]),
        "\n".join(passage),
        " ".join(["c", *passage[:-1], "d"]),
    ]
    first, second, third = sorted(
        remove_repeated_passages(make_documents_df(spark, texts)).collect()
    )
    assert (first.removed_spans, first.kept_text) == ([(1, 36)], "a b")
    assert (second.removed_spans, third.removed_spans) == ([(0, 35)], [])


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 50), st.integers(4, 40))
def test_identical_windows_select_distinct_anchors_with_same_hash(
    seed, alphabet_size, width
):
    rng = np.random.default_rng(seed)
    passage = rng.integers(alphabet_size, size=width + 20)
    fillers = [rng.integers(alphabet_size, size=rng.integers(30)) for _ in range(4)]
    words = np.concatenate(
        [part for filler in fillers for part in (filler, passage[rng.integers(10) :])]
    )
    window_anchors, symbol_hashes = select_window_anchors(
        combine_hashes(words.astype(np.uint64), seed), width
    )
    anchors_by_window = defaultdict(list)
    for start in range(len(words) - width + 1):
        anchors_by_window[tuple(words[start : start + width])].append(
            window_anchors[start]
        )
    for anchors in anchors_by_window.values():
        assert len(set(symbol_hashes[anchors])) == 1
        assert not any(anchors) or len(set(anchors)) == len(anchors)


def test_anchors_are_sparse_and_mostly_unique_in_non_repeating_text():
    words = Words(pa.array([prose(0, 50_000)]), VERBATIM)
    window_anchors, symbol_hashes = select_window_anchors(words.hashes(), 35)
    anchors = np.unique(window_anchors[words.window_starts(35)])
    assert len(anchors) < len(words) / 7
    assert len(set(symbol_hashes[anchors])) > 0.97 * len(anchors)
