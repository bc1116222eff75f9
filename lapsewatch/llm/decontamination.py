"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds an FM-index over each shard's words. Benchmark
phrases are matched by backward search, their occurrences are located using the sampled suffix array,
and the matched words are merged into spans to remove. The documents are never shuffled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    range_coverage_mask,
    expand_ranges,
    find_runs,
    value_counts,
)
from lapsewatch.llm.fm_index import FMIndex
from lapsewatch.llm.words import ALPHANUMERIC, Words, as_bytes, make_text_udf
from lapsewatch.operators.lineage import materialize

SHARD_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 16 * 1024 * 1024

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_ITEM_OVERHEAD_BYTES = 16
_DOCUMENT_SEPARATOR = 1
_FIRST_WORD_SYMBOL = 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter.

    Returns one row per input row, with the original row nested in a ``document`` struct to avoid column name
    collisions, plus ``n_words``, ``n_hit``, the merged ``spans`` (word offsets, end exclusive) and the distinct
    ``item_ids``, sorted as strings. Null text in either input is treated as empty. Items with a null id still
    match but are omitted from ``item_ids``. Duplicate rows are preserved; an empty benchmark matches nothing.

    The benchmark is sized eagerly and broadcast in blocks of about ``block_bytes``, with one pass per block.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text").isNotNull()
    )
    items = materialize(items.distinct())
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    empty_results = {
        "spans": F.array().cast(_SPANS_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    results = documents.select(F.struct("*").alias("document")).withColumns(
        empty_results
    )
    for block_id in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        phrases = documents.sparkSession.sparkContext.broadcast(
            _encode_benchmark_block(block_items.toArrow(), window_words)
        )
        result_schema = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
        search_udf = make_text_udf(
            partial(_search_shard, phrases=phrases), result_schema, SHARD_BYTES
        )
        results = results.withColumn("found", search_udf("document.text", "spans"))
        item_ids = F.array_sort(
            F.array_union("item_ids", F.array_compact("found.item_ids"))
        )
        results = results.select(
            "document", "found.n_words", "found.spans", item_ids.alias("item_ids")
        )
        if block_id < num_blocks - 1:
            results = materialize(results)
            phrases.destroy()
    zero = F.lit(0).cast("long")
    return results.withColumn(
        "n_hit",
        F.aggregate("spans", zero, lambda acc, span: acc + span.end - span.start),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""
    return (
        find_contamination(documents, benchmark, window_words)
        .filter(F.size("spans") == 0)
        .select("document.*")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows and all other characters."""
    clean_text = make_text_udf(_remove_spans, "string")("document.text", "spans")
    results = find_contamination(documents, benchmark, window_words)
    return results.select(
        F.col("document").withField("text", clean_text).alias("document")
    ).select("document.*")


def _encode_benchmark_block(items: pa.Table, window_words: int) -> dict:
    """Dictionary-encode a benchmark block's words and compute each window's start, length and item index."""
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
    word_ids, vocabulary = words.encoded()
    window_lengths = np.clip(words.counts, 1, window_words)
    window_counts = words.counts - window_lengths + 1
    return {
        "words": word_ids,
        "vocabulary": vocabulary,
        "starts": expand_ranges(words.bounds[:-1], window_counts).astype(np.int32),
        "lengths": np.repeat(window_lengths.astype(np.int32), window_counts),
        "items": np.repeat(np.arange(len(items), dtype=np.int32), window_counts),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(
    texts: pa.Array, earlier_spans: pa.ListArray, phrases: Broadcast
) -> pa.StructArray:
    block = phrases.value
    words = Words(texts, ALPHANUMERIC)
    word_ids, vocabulary = words.encoded()
    index = FMIndex(
        np.insert(word_ids + _FIRST_WORD_SYMBOL, words.bounds[1:], _DOCUMENT_SEPARATOR)
    )
    first_rows, occurrences, lengths, items = _find_matching_windows(
        index, vocabulary, block
    )

    # Identical windows from different items match the same index rows, so deduplicate before locating them.
    run_starts, run_sizes = find_runs(first_rows << 32 | lengths)
    positions = index.locate(
        expand_ranges(first_rows[run_starts], occurrences[run_starts])
    )
    run_ids = np.repeat(np.arange(len(run_starts)), occurrences[run_starts])
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - doc_indices
    hit_mask = range_coverage_mask(
        starts, starts + lengths[run_starts][run_ids], len(words)
    )
    hit_mask |= range_coverage_mask(*_span_bounds(words, earlier_spans), len(words))

    doc_indices, run_ids = _distinct_pairs(doc_indices, run_ids)
    item_indices = items[expand_ranges(run_starts[run_ids], run_sizes[run_ids])]
    doc_indices, item_indices = _distinct_pairs(
        np.repeat(doc_indices, run_sizes[run_ids]), item_indices
    )
    item_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    item_ids = pa.ListArray.from_arrays(
        item_offsets, block["item_ids"].take(item_indices)
    )
    return pa.StructArray.from_arrays(
        [words.counts, words.spans(hit_mask), item_ids],
        ["n_words", "spans", "item_ids"],
    )


def _find_matching_windows(
    index: FMIndex, vocabulary: pa.Array, block: dict
) -> tuple[np.ndarray, ...]:
    """Return each matching window's first index row, row count, length and item; identical windows are adjacent."""
    word_ids = (
        pc.index_in(block["vocabulary"], vocabulary)
        .fill_null(-1)
        .to_numpy()[block["words"]]
    )
    # Most windows contain a word outside the shard's vocabulary and can skip the search.
    oov_cumsum = np.concatenate([[0], np.cumsum(word_ids < 0)])
    candidates = np.flatnonzero(
        oov_cumsum[block["starts"]] == oov_cumsum[block["starts"] + block["lengths"]]
    )
    lengths = block["lengths"][candidates]
    first_rows, occurrences = index.search(
        word_ids + _FIRST_WORD_SYMBOL, block["starts"][candidates], lengths
    )
    matches = np.flatnonzero(occurrences)
    matches = matches[np.lexsort([lengths[matches], first_rows[matches]])]
    return (
        first_rows[matches],
        occurrences[matches],
        lengths[matches],
        block["items"][candidates[matches]],
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(value_counts(left << 32 | right)[0], 1 << 32)


def _span_bounds(words: Words, spans: pa.ListArray) -> list[np.ndarray]:
    """Convert per-document spans to start and end offsets in the flattened word array."""
    doc_offsets = np.repeat(words.bounds[:-1], pc.list_value_length(spans).to_numpy())
    return [doc_offsets + bounds.to_numpy() for bounds in spans.flatten().flatten()]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    starts, ends = _span_bounds(words, spans)
    byte_ends = words.byte_offsets(ends - 1) + words.sizes[ends - 1]
    bounds_by_row = [[0] for _ in range(len(texts))]
    for row, start, end in zip(
        words.text_of(starts), words.byte_offsets(starts), byte_ends
    ):
        bounds_by_row[row] += [start, end]
    clean_texts = [
        b"".join(
            text[start:end] for start, end in zip(bounds[0::2], [*bounds[1::2], None])
        )
        for text, bounds in zip(as_bytes(texts), bounds_by_row)
    ]
    return pa.array(
        clean_texts, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
