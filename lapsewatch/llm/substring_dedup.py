"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

Recompression anchors each word window to a high-level interior symbol whose hash is consistent across
documents. If a symbol occurs only once, its windows are unique. Shared symbols identify candidate
duplicates, and only their windows are verified, using 128-bit fingerprints of their words.

Both steps find the keys that occur exactly once. This takes a single pre-aggregated count with no join
back, so even a passage that appears in a third of all documents costs only one row per task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    combine_hashes,
    range_coverage_mask,
    find_runs,
    window_hashes,
)
from lapsewatch.llm.documents import KEY_COLUMNS, KEY_SCHEMA, key_columns
from lapsewatch.llm.recompression import select_window_anchors
from lapsewatch.llm.words import VERBATIM, Words, make_text_udf, slice_text_batches
from lapsewatch.operators.lookups import SkewAwareLookup

# Recompression makes many passes over its arrays, so they should fit in the CPU cache.
_SLICE_BYTES = 512 * 1024
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including within
    a single document, and duplicates are detected on the original input. For each input row, returns ``doc_id``,
    ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end exclusive) and ``kept_text``, the
    remaining words joined by single spaces.

    Null text has no words, and text shorter than a window keeps all its words. Duplicate rows count as repeats of
    each other. Ids may be null or non-unique, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "text", *key_columns())
    position_schema = f"{KEY_SCHEMA}, start int"

    anchors = texts.mapInArrow(
        partial(_extract_anchors, width=window_words),
        f"{position_schema}, windows int, symbol long",
    )
    unique_by_anchor = SkewAwareLookup(
        _merge_window_ranges(_filter_singletons(anchors, "symbol")), *KEY_COLUMNS
    )

    extract_candidates = partial(_extract_candidate_windows, width=window_words)
    candidates = unique_by_anchor.join(texts, "left").mapInArrow(
        extract_candidates, f"{position_schema}, high long, low long"
    )
    unique_by_fingerprint = _merge_window_ranges(
        _filter_singletons(candidates, "high", "low").withColumn("windows", F.lit(1))
    )

    by_document = unique_by_anchor.table.unionByName(unique_by_fingerprint).groupBy(
        *KEY_COLUMNS
    )
    unique_ranges = SkewAwareLookup(
        by_document.agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("starts", "ends")
            )
        ),
        *KEY_COLUMNS,
    )
    dedup_result = make_text_udf(
        partial(_remove_duplicate_spans, width=window_words), _RESULT_SCHEMA
    )("text", "starts", "ends")
    return (
        unique_ranges.join(texts, "left")
        .select("doc_id", dedup_result.alias("cut"))
        .select("doc_id", "cut.*")
    )


def _filter_singletons(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose key occurs exactly once, and drop the key columns."""
    value_aggs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("occurrences"), *value_aggs)
    return key_counts.filter("occurrences = 1").drop("occurrences", *keys)


def _merge_window_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint window ranges into ``starts`` and ``ends``, merging adjacent ranges."""

    def collect_outer_bounds(bounds: Column, opposite_bounds: Column) -> Column:
        return F.array_except(F.collect_list(bounds), F.collect_list(opposite_bounds))

    start = F.col("start")
    end = F.col("start") + F.col("windows")
    # A document's ranges are spread across all partitions, so map-side aggregation would not reduce the shuffle.
    by_document = ranges.repartition(*KEY_COLUMNS).groupBy(*KEY_COLUMNS)
    return by_document.agg(
        collect_outer_bounds(start, end).alias("starts"),
        collect_outer_bounds(end, start).alias("ends"),
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows anchored to the same symbol occurrence."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"], VERBATIM)
        starts = words.window_starts(width)
        if len(starts):
            anchor_ids, symbol_hashes = select_window_anchors(words.hashes(), width)
            run_starts, run_lengths = find_runs(anchor_ids[starts])
            has_anchor = anchor_ids[starts[run_starts]] > 0
            starts = starts[run_starts[has_anchor]]
            run_lengths = run_lengths[has_anchor].astype(np.int32)
            yield _build_position_batch(
                batch,
                words,
                starts,
                windows=run_lengths,
                symbol=symbol_hashes[anchor_ids[starts]].view(np.int64),
            )


def _extract_candidate_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"], VERBATIM)
        starts = _find_uncovered_windows(words, batch["starts"], batch["ends"], width)
        if len(starts):
            hashes = words.hashes()
            high, low = (
                window_hashes(combine_hashes(hashes, seed), width)[starts].view(
                    np.int64
                )
                for seed in (1, 2)
            )
            yield _build_position_batch(batch, words, starts, high=high, low=low)


def _build_position_batch(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    row_indices = words.text_of(starts)
    keys = {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
    return pa.record_batch(
        {
            **keys,
            "start": (starts - words.bounds[row_indices]).astype(np.int32),
            **columns,
        }
    )


def _find_uncovered_windows(
    words: Words, starts: pa.ListArray, ends: pa.ListArray, width: int
) -> np.ndarray:
    """Return the start indices of the windows not covered by any of their text's ranges."""
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    is_covered = range_coverage_mask(
        text_offsets + starts.flatten().to_numpy(),
        text_offsets + ends.flatten().to_numpy(),
        len(words),
    )
    window_starts = words.window_starts(width)
    return window_starts[~is_covered[window_starts]]


def _remove_duplicate_spans(
    texts: pa.Array, unique_starts: pa.ListArray, unique_ends: pa.ListArray, width: int
) -> pa.StructArray:
    words = Words(texts, VERBATIM)
    duplicate_starts = _find_uncovered_windows(words, unique_starts, unique_ends, width)
    is_removed = range_coverage_mask(
        duplicate_starts, duplicate_starts + width, len(words)
    )

    text_buffer, offsets = words.spaced()
    starts, ends = words.stretches(~is_removed)
    kept_segments = [[] for _ in range(len(texts))]
    for row, start, end in zip(
        words.text_of(starts), offsets[starts], offsets[ends] - 1
    ):
        kept_segments[row].append(text_buffer[start:end])
    kept_texts = pa.array(map(b" ".join, kept_segments), pa.string())
    removed_counts = np.diff(np.searchsorted(np.flatnonzero(is_removed), words.bounds))
    columns = [words.counts, removed_counts, words.spans(is_removed), kept_texts]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed_spans", "kept_text"]
    )
