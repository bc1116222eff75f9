"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. All training n-grams
are counted exactly per shard, then quantised into the filter. Scoring retrieves the counts with
membership probes and interpolates each order with the next lower one:

    P(word | history) = (count(history, word) + prior * P(word | shorter history)) / (count(history) + prior)

Unigrams use add-one smoothing. The filter is broadcast if its measured size is within the limit; otherwise
lookups are shuffled to its shards. Both strategies give the same results.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    combine_hashes,
    expand_ranges,
    sizes_to_offsets,
    find_runs,
    value_counts,
)
from lapsewatch.llm.documents import KEY_COLUMNS, KEY_SCHEMA, key_columns
from lapsewatch.llm.frequency_filter import (
    build_filter,
    split_by_shard,
    expected_counts,
    probe_codes,
)
from lapsewatch.llm.words import (
    LOWER_CASE,
    SLICE_BYTES,
    Words,
    as_bytes,
    slice_text_batches,
)
from lapsewatch.operators.lineage import materialize

SHARD_TEXT_BYTES = 4 * 1024 * 1024
FILTER_BROADCAST_BYTES = 128 * 1024 * 1024

# Bytes of text per batch. Scoring keeps about twenty per-token arrays in memory in addition to the full filter.
_SCORING_BATCH_BYTES = 1024 * 1024
_ROUTED_PARTS = 4

_END_TOKEN = 1
# A key's lowest bit is set for all orders above unigrams, so each shard can count its tokens and types.
_HIGHER_ORDER_FLAG = np.uint64(1)
_SCORE_SCHEMA = f"doc_id long, {KEY_SCHEMA}, n_tokens long, score double"


class _Smoothing(NamedTuple):
    order: int
    prior: float
    tokens: int
    types: int


@dataclass(frozen=True)
class BloomLanguageModel:
    """A sharded Bloom filter n-gram model. ``filters`` stores the bit array (``words``) of each non-empty shard."""

    filters: DataFrame
    shards: int
    filter_bytes: int
    smoothing: _Smoothing

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        order: int = 2,
        prior: float = 2000.0,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "BloomLanguageModel":
        """Count n-grams up to ``order`` in ``text``, treating null as empty. Filter size grows with the n-grams."""
        texts_df = training_df.select("text")
        text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        shards = math.ceil(text_bytes / shard_text_bytes)
        counts_df = texts_df.mapInArrow(
            partial(_count, order=order, shards=shards),
            "shard long, keys binary, counts binary",
        )
        schema = "shard long, words binary, tokens long, types long"
        filters_df = materialize(
            counts_df.groupBy("shard").applyInArrow(_build_shard, schema)
        )
        totals = filters_df.agg(
            F.sum(F.length("words")), F.sum("tokens"), F.sum("types")
        ).first()
        filter_bytes, num_tokens, vocab_size = (total or 0 for total in totals)
        return cls(
            filters_df,
            shards,
            filter_bytes,
            _Smoothing(order, prior, num_tokens, vocab_size),
        )

    def score(
        self, documents_df: DataFrame, broadcast_bytes: int = FILTER_BROADCAST_BYTES
    ) -> DataFrame:
        """Return each row's ``doc_id``, key columns, ``n_tokens`` and ``score`` (the text's log10 probability).

        A null or empty text is scored as just the end token. Rows with null or duplicate ids are preserved, other
        columns are ignored, and empty input returns no rows. A model fitted on empty data scores every text 0.
        """
        texts_df = documents_df.select(
            F.col("doc_id").cast("long"), *key_columns(), "text"
        )
        if self.filter_bytes > broadcast_bytes:
            return self._score_at_shards(texts_df)
        broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(
            self._gathered()
        )
        return texts_df.mapInArrow(
            partial(_score_with_broadcast, broadcast_filter, self.smoothing),
            _SCORE_SCHEMA,
        )

    def _gathered(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect all shards into one array of words, with each shard's offset and size. Empty shards share word 0."""
        words = np.zeros(self.filter_bytes // 8 + 1, np.uint64)
        extents = np.tile([0, 1], (self.shards, 1))
        offset = 1
        for shard, shard_bytes in self.filters.select("shard", "words").toLocalIterator(
            prefetchPartitions=True
        ):
            shard_words = np.frombuffer(shard_bytes, np.uint64)
            words[offset : offset + len(shard_words)], extents[shard] = shard_words, (
                offset,
                len(shard_words),
            )
            offset += len(shard_words)
        return words, extents

    def _score_at_shards(self, texts_df: DataFrame) -> DataFrame:
        """Bundle the texts and score one split at a time, so only one split's lookup requests are on disk at once."""
        bundles_df = texts_df.mapInArrow(
            _bundle_rows, f"rows array<{texts_df.schema.simpleString()}>"
        )
        bundles_df = materialize(
            bundles_df.withColumn("bundle", F.monotonically_increasing_id())
        )
        split_id = F.pmod(F.xxhash64("bundle"), F.lit(_ROUTED_PARTS))
        scored_dfs = (
            materialize(self._score_bundles(bundles_df.filter(split_id == i)))
            for i in range(_ROUTED_PARTS)
        )
        return reduce(DataFrame.union, scored_dfs)

    def _score_bundles(self, bundles_df: DataFrame) -> DataFrame:
        """Score each bundle with one lookup per shard, deduplicating n-grams so frequent ones do not cause skew."""
        build_requests = partial(
            _build_lookup_requests, order=self.smoothing.order, shards=self.shards
        )
        requests_df = bundles_df.mapInArrow(
            build_requests, "shard long, bundle long, keys binary"
        )
        # Replicate the shards to spread the load when scoring more text than the model was fitted on.
        num_replicas = max(
            math.ceil(
                bundles_df.count() * SLICE_BYTES / SHARD_TEXT_BYTES / self.shards
            ),
            1,
        )
        requests_df = requests_df.withColumn(
            "copy", F.pmod(F.hash("bundle"), F.lit(num_replicas))
        )
        filters_df = self.filters.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        responses = requests_df.groupBy("shard", "copy").cogroup(
            filters_df.groupBy("shard", "copy")
        )
        responses = responses.applyInArrow(
            _serve_lookup_requests, "bundle long, shard long, codes binary"
        ).groupBy("bundle")
        cogrouped = bundles_df.groupBy("bundle").cogroup(responses)
        return cogrouped.applyInArrow(
            partial(_score_with_responses, self.smoothing), _SCORE_SCHEMA
        )


class _Ngrams:
    """For each order, the hash key of the n-gram ending at each token and a mask of the n-grams with full history.

    Each text's history begins with the end token, which doubles as the start token.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words(texts, LOWER_CASE)
        self.lengths = words.counts + 1
        tokens = (
            combine_hashes(np.insert(words.hashes(), words.bounds[1:], _END_TOKEN), 0)
            & ~_HIGHER_ORDER_FLAG
        )
        self.keys = [tokens]
        for _ in range(1, order):
            self.keys.append(
                combine_hashes(np.roll(self.keys[-1], 1), tokens) | _HIGHER_ORDER_FLAG
            )
        positions = expand_ranges(0, self.lengths)
        self.whole = [
            positions + 1 >= history_length for history_length in range(order)
        ]

    def distinct(self) -> np.ndarray:
        """Return the distinct keys in ascending order."""
        return value_counts(np.concatenate(self.keys))[0]


def _count(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ngrams = _Ngrams(batch["text"], order)
        keys, counts = value_counts(
            np.concatenate(
                [keys[mask] for keys, mask in zip(ngrams.keys, ngrams.whole)]
            )
        )
        counts = counts.astype(np.uint32)
        splits = split_by_shard(keys, shards)
        rows = [
            {
                "shard": shard,
                "keys": keys[idx].tobytes(),
                "counts": counts[idx].tobytes(),
            }
            for shard, idx in splits
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        shard = batch["shard"][:1]
        keys = np.concatenate([keys, _concat_chunks(batch["keys"], np.uint64)])
        counts = np.concatenate([counts, _concat_chunks(batch["counts"], np.uint32)])
        sort_indices = np.argsort(keys)
        starts, _ = find_runs(keys[sort_indices])
        keys = keys[sort_indices[starts]]
        counts = np.add.reduceat(counts[sort_indices], starts)
    unigrams = counts[keys & _HIGHER_ORDER_FLAG == 0]
    words = build_filter(keys, counts).tobytes()
    yield pa.record_batch(
        {
            "shard": shard,
            "words": [words],
            "tokens": [unigrams.sum()],
            "types": [len(unigrams)],
        }
    )


def _concat_chunks(chunks: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(chunks)), dtype)


def _probe_filter(words: bytes | None, keys: np.ndarray) -> np.ndarray:
    return probe_codes(np.frombuffer(words or bytes(8), np.uint64), keys)


def _score_batch(
    batch: pa.RecordBatch,
    read_codes: Callable[[np.ndarray], np.ndarray],
    model: _Smoothing,
) -> pa.RecordBatch:
    ngrams = _Ngrams(batch["text"], model.order)
    distinct_keys, inverse_indices = np.unique(
        np.concatenate(ngrams.keys), return_inverse=True
    )
    codes = read_codes(distinct_keys)[inverse_indices].reshape(model.order, -1)
    counts = expected_counts(codes[0])
    probabilities = (counts + 1) / (model.tokens + model.types + 1)
    for order_codes, has_full_history in zip(codes[1:], ngrams.whole[1:]):
        history_counts = np.roll(counts, 1) * has_full_history
        # An n-gram cannot be more frequent than its prefix or suffix; capping it corrects many false positives.
        counts = np.minimum(
            expected_counts(order_codes), np.minimum(history_counts, counts)
        )
        probabilities = (counts + model.prior * probabilities) / (
            history_counts + model.prior
        )
    scores = np.add.reduceat(
        np.log10(np.minimum(probabilities, 1)), sizes_to_offsets(ngrams.lengths)[:-1]
    )
    passthrough_columns = {name: batch[name] for name in ("doc_id", *KEY_COLUMNS)}
    return pa.record_batch(
        {**passthrough_columns, "n_tokens": ngrams.lengths, "score": scores}
    )


def _score_with_broadcast(
    whole_filter: Broadcast, model: _Smoothing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SCORING_BATCH_BYTES):
        words, extents = whole_filter.value
        yield _score_batch(batch, partial(probe_codes, words, extents=extents), model)


def _bundle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {"rows": pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())}
        )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle_id, rows in zip(batch["bundle"].to_pylist(), batch["rows"]):
            keys = _Ngrams(rows.values.field("text"), order).distinct()
            splits = split_by_shard(keys, shards)
            requests = [
                {"shard": shard, "bundle": bundle_id, "keys": keys[idx].tobytes()}
                for shard, idx in splits
            ]
            yield pa.RecordBatch.from_pylist(requests)


def _serve_lookup_requests(questions: pa.Table, filters: pa.Table) -> pa.Table:
    words = filters["words"][0].as_py() if len(filters) else None
    requested_keys = questions["keys"].to_pylist()
    codes = _probe_filter(
        words, np.frombuffer(b"".join(requested_keys), np.uint64)
    ).tobytes()
    offsets = sizes_to_offsets([len(keys) // 8 for keys in requested_keys])
    responses = pa.array(
        [codes[start:end] for start, end in zip(offsets, offsets[1:])], pa.binary()
    )
    return pa.table(
        {"bundle": questions["bundle"], "shard": questions["shard"], "codes": responses}
    )


def _score_with_responses(
    model: _Smoothing, bundle: pa.Table, answers: pa.Table
) -> pa.Table:
    batch = pa.RecordBatch.from_struct_array(bundle["rows"][0].values)
    codes = _concat_chunks(answers.sort_by("shard")["codes"].combine_chunks(), np.uint8)
    return pa.Table.from_batches([_score_batch(batch, lambda _: codes, model)])
