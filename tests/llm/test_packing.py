"""Test sequence packing against the reference tokenizer, per-item best fit and exhaustive search."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_instance
from lapsewatch.llm.packing import (
    Vocabulary,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from lapsewatch.llm.queries import packed_sequences
from lapsewatch.llm.tokenizing import WordEncoder, encode_texts
from tests.llm.corpus import collect_row_counts, prose, stored, make_documents_df


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expand_bins(patterns) -> list[list[int]]:
    bin_contents = (
        [length for length, count in pattern.contents for _ in range(count)]
        for pattern in patterns
    )
    return [
        lengths
        for lengths, pattern in zip(bin_contents, patterns)
        for _ in range(pattern.bins)
    ]


@cache
def fewest_bins(lengths: tuple, capacity: int, rooms: tuple = ()) -> int:
    if not lengths:
        return len(rooms)
    next_states = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(1, 30), st.integers(7, 16)), max_size=10))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remainder = reduce_instance(Counter(lengths), 30)
    remaining_lengths = tuple(Counter(remainder).elements())
    assert sorted(
        [*sum(expand_bins(fixed_patterns), []), *remaining_lengths]
    ) == sorted(lengths)
    assert all(sum(items) <= 30 for items in expand_bins(fixed_patterns))
    assert len(expand_bins(fixed_patterns)) + fewest_bins(
        remaining_lengths, 30
    ) == fewest_bins(tuple(lengths), 30)


def test_reduction_packs_single_items_pairs_and_triples():
    assert expand_bins(reduce_instance({40: 1, 30: 2}, 100)[0]) == [[40, 30, 30]]
    fixed_patterns, remainder = reduce_instance(
        {70: 5, 30: 3, 95: 2, 50: 1, 26: 1, 24: 1}, 100
    )
    assert Counter(map(tuple, expand_bins(fixed_patterns))) == {
        (95,): 2,
        (70, 30): 3,
        (70, 26): 1,
        (70, 24): 1,
        (50,): 1,
    }
    assert remainder == {}


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_batched_best_fit_matches_per_item_best_fit(histogram):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 30), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    assert sorted(map(sum, expand_bins(best_fit_decreasing(histogram, 30)))) == sorted(
        loads
    )


def test_plan_for_trillions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 4097)}
    patterns = plan_bins(histogram, 4096)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) <= 4 * 4096
    assert (
        sum(
            length * count * bins
            for contents, bins in patterns
            for length, count in contents
        )
        == total_tokens
    )
    assert sum(pattern.bins for pattern in patterns) < 1.001 * total_tokens / 4096


def test_query_packs_each_chunk_once_without_gaps(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in stored(corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())
            ] += 1
    packed_df = packed_sequences(spark, corpus)
    assert (
        collect_row_counts(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )

    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_row_counts(packed_df, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 4096
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


@cache
def word_tokenizer() -> tuple[Tokenizer, WordEncoder]:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return tokenizer, WordEncoder(tokenizer)


def test_word_encoder_matches_tokenizer_on_european_alphabets():
    tokenizer, encoder = word_tokenizer()
    letters = filter(str.isalpha, map(chr, range(0x530)))
    texts = pa.array(
        [f"{letter} a{letter}{letter}z, {letter}é so{letter}!" for letter in letters]
    )
    assert next(encoder([texts])) == encode_texts(tokenizer, texts)


FRAGMENTS = st.sampled_from(
    [
        *"aB.,!'sİΣß1 \n\xa0\u0301\u0338=",
        "<|endoftext|>",
        "<|EndOfText|>",
        "'RE",
        "Word",
    ]
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.none(), st.text(), st.lists(FRAGMENTS).map("".join)), min_size=1
    )
)
def test_word_encoder_matches_tokenizer_on_arbitrary_text(texts):
    tokenizer, encoder = word_tokenizer()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded = pa.concat_arrays(
        list(
            encoder([pa.array(batch, pa.string()) for batch in (texts[:2], texts[2:])])
        )
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected


def test_word_encoder_matches_tokenizer_on_characters_before_punctuation():
    tokenizer, encoder = word_tokenizer()
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    texts = pa.array(
        [f"a{character}. {character}A, {character}" for character in characters]
    )
    assert next(encoder([texts])).equals(encode_texts(tokenizer, texts))


def test_assembled_sequences_decode_to_original_documents(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [f" {prose(seed, seed, 'south')}\n" for seed in range(40)]
    packed_df = pack_chunks(
        chunk_documents(
            make_documents_df(spark, texts), Vocabulary(path, end_id=50256), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert (
        Tokenizer.from_file(path).decode_batch(list(token_ids_by_doc.values())) == texts
    )


@pytest.mark.parametrize("length", [0, 65, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            64,
        )
