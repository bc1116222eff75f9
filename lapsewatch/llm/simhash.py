"""Near-duplicate detection with SimHash and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes.
The index maps each (position, byte value) to a posting list of fingerprints. Scanning the lists counts
the bytes each pair shares; pairs that reach the minimum are verified by exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is sharded. A pair's first few shared
bytes (its anchor) determine the bucket (``cell``) that counts it, and the bucket indexes the later positions.
Oversized buckets are split into blocks that are compared pairwise. Tasks emit spanning trees, never all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewatch.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    split_by_budget,
    find_runs,
    value_counts,
)
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.documents import KEY_COLUMNS, key_columns, join_results
from lapsewatch.llm.words import LOWER_CASE, Words, make_text_udf
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup

_SEED = 42
_FINGERPRINT_BYTES = 8
_PAIRS_PER_BATCH = 1_000_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts that are null or have no words get fingerprint 0 and are matched normally. Duplicate rows are all returned.
    Rows with a null id still connect other rows; a component with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component_id_lookup = SkewAwareLookup(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root"
    )
    return component_id_lookup.join(members).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the smallest id (nulls last)."""
    row_counts = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("root", "doc_id", *KEY_COLUMNS)
        .count()
    )
    min_key = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), *KEY_COLUMNS, "count")
    )
    canonical_keys = (
        row_counts.groupBy("root")
        .agg(min_key.alias("first"))
        .select("first.*")
        .drop("unnamed")
    )
    canonical_rows = join_results(
        documents, SkewAwareLookup(canonical_keys, *KEY_COLUMNS), "inner"
    )
    # Deduplicate only the rows that have exact duplicates, so the rest avoid a shuffle.
    unique_rows = canonical_rows.filter("count = 1")
    deduplicated_rows = canonical_rows.filter("count > 1").dropDuplicates(
        list(KEY_COLUMNS)
    )
    return unique_rows.unionByName(deduplicated_rows).select("document.*")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed long.

    Shingles are runs of ``shingle_words`` words with A-Z lower-cased, joined by spaces; a shorter text
    is one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes, including duplicates.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 2048
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    No task compares more than about twice ``block_size`` fingerprints with each other.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Fingerprints must share a byte, so max_distance is 0 to 7, not {max_distance}."
        )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    # Use enough anchor bytes for an average bucket to hold at most 256 fingerprints.
    anchor_bytes = min(
        max(2, math.ceil(math.log(distinct_fingerprints.count() + 1, 256)) - 1),
        min_shared_bytes - 1,
    )
    tiles = _split_into_tiles(
        _assign_buckets(distinct_fingerprints, anchor_bytes, max_distance), block_size
    )
    find_edges = partial(
        _find_tile_edges,
        wanted=min_shared_bytes - anchor_bytes,
        max_distance=max_distance,
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.withColumn("priority", F.xxhash64("fingerprint")).mapInArrow(
        find_edges, "node long, other long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus the ``root`` fingerprint of its connected component."""
    fingerprint_column = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", *key_columns(), fingerprint_column)
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return (
        SkewAwareLookup(roots, "fingerprint")
        .join(fingerprints, "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    text_buffer, offsets = words.spaced()
    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    digests = (
        xxh64_intdigest(text_buffer[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(starts))
        .view(np.uint8)
        .reshape(-1, _FINGERPRINT_BYTES)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS.astype(float)
        for byte_values in hash_bytes.T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _assign_buckets(
    fingerprints: DataFrame, anchor_bytes: int, max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per set of positions that could be a matching pair's first shared bytes."""
    anchors = [
        F.struct(
            F.lit(sum(0xFF << 8 * position for position in positions))
            .cast("long")
            .alias("mask"),
            F.lit(max(positions, default=-1) + 1).alias("indexed_from"),
        )
        for positions in combinations(range(max_distance + anchor_bytes), anchor_bytes)
    ]
    bucket_id = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    with_anchors = fingerprints.select("fingerprint", F.inline(F.array(*anchors)))
    return with_anchors.select(bucket_id.alias("cell"), "indexed_from", "fingerprint")


def _split_into_tiles(buckets: DataFrame, block_size: int) -> DataFrame:
    """Split buckets into units of work (tiles): either a whole bucket or a pair of blocks from an oversized one."""
    block_counts = buckets.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    members = SkewAwareLookup(block_counts.filter("blocks > 1"), "cell").join(
        buckets, "left"
    )
    block_id = F.pmod(F.xxhash64("fingerprint", "cell"), F.col("blocks"))
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    tile_ids = F.transform(
        other_block_ids,
        lambda other_id: F.xxhash64(
            "cell", F.least(block_id, other_id), F.greatest(block_id, other_id)
        ),
    )
    return members.select(
        F.explode(F.coalesce(tile_ids, F.array("cell"))).alias("tile"),
        "indexed_from",
        "fingerprint",
    )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], wanted: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        # Choose the same roots as the later graph contraction, so that it needs fewer iterations.
        _, first_rows, nodes = np.unique(
            batch["priority"].to_numpy(), return_index=True, return_inverse=True
        )
        roots = np.arange(len(first_rows))
        for left, right in _generate_candidate_pairs(batch):
            roots_differ = roots[nodes[left]] != roots[nodes[right]]
            pairs, shared_bytes = value_counts(
                left[roots_differ] * len(fingerprints) + right[roots_differ]
            )
            left, right = np.divmod(pairs[shared_bytes >= wanted], len(fingerprints))
            within_distance = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_roots(
                roots, nodes[left[within_distance]], nodes[right[within_distance]]
            )
        child_nodes = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "node": fingerprints[first_rows[child_nodes]],
                "other": fingerprints[first_rows[roots[child_nodes]]],
            }
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = find_runs(rows["tile"].to_numpy())[0][-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _generate_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs, once per shared posting list. All occurrences of a pair are in the same chunk."""
    tile_indices = np.unique(batch["tile"].to_numpy(), return_inverse=True)[1]
    byte_values = (
        batch["fingerprint"]
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, _FINGERPRINT_BYTES)
    )
    indexed_from = batch["indexed_from"].to_numpy()
    rows, positions = np.nonzero(np.arange(_FINGERPRINT_BYTES) >= indexed_from[:, None])
    posting_keys = (
        tile_indices[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + byte_values[rows, positions]

    order = np.argsort(posting_keys, kind="stable")
    postings = rows[order]
    posting_indices = np.argsort(order)
    starts, lengths = find_runs(posting_keys[order])
    pair_counts = (
        np.repeat(starts + lengths, lengths)[posting_indices] - posting_indices - 1
    )

    row_offsets = sizes_to_offsets(_FINGERPRINT_BYTES - indexed_from)
    for chunk in split_by_budget(
        np.add.reduceat(pair_counts, row_offsets[:-1]), _PAIRS_PER_BATCH
    ):
        entries = slice(row_offsets[chunk.start], row_offsets[chunk.stop])
        yield np.repeat(rows[entries], pair_counts[entries]), postings[
            expand_ranges(posting_indices[entries] + 1, pair_counts[entries])
        ]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each node pair and compress paths, so every node points to the smallest node in its tree."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
