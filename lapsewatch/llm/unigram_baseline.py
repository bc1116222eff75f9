"""Exact unigram scores with add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import sizes_to_offsets
from lapsewatch.llm.documents import KEY_COLUMNS, KEY_SCHEMA, key_columns
from lapsewatch.llm.words import LOWER_CASE, Words, slice_text_batches
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.sources.datasets import OutputFolder

MAX_COMMON_WORDS = 200_000

# Words are never empty, so the empty string is a safe end-of-text marker.
_END_TOKEN = ""
_MAX_COMMON_WORD_BYTES = 48


def unigram_scores(
    documents: DataFrame,
    training_df: DataFrame,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return ``n_known``, ``train_tokens`` and ``base_score`` for each distinct document key.

    The score sums ``log10((c + 1) / (N + V + 1))`` over the tokens, where c is the token's count, N the total
    token count and V the vocabulary size in ``training_df``. Tokenization matches the language model's.

    At most ``max_common_words`` short, frequent words are broadcast. The remaining words, a small fraction
    of any text, get their counts through a join.
    """
    partial_counts = training_df.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts = SkewAwareLookup(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "token"
    )
    total_tokens, vocab_size = counts.table.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    common = documents.sparkSession.sparkContext.broadcast(
        _select_common_words(counts.table, max_common_words).toArrow()
    )

    schema = f"{KEY_SCHEMA}, n_tokens long, known long, logs double, rare array<string>"
    partial_scores = documents.select(*key_columns(), "text").mapInArrow(
        partial(_score_common_tokens, common=common), schema
    )
    folder = OutputFolder.for_one_run(documents.sparkSession, "unigram_scores")
    partial_scores = folder.replace(
        "partly_scored", partial_scores.dropDuplicates(list(KEY_COLUMNS))
    )

    rare_df = counts.join(
        partial_scores.select(*KEY_COLUMNS, F.explode("rare").alias("token"))
    )
    rare_df = rare_df.selectExpr(
        *KEY_COLUMNS, "0 AS n_tokens", "1 AS known", "log10(count + 1) AS logs"
    )
    grouped_scores = (
        partial_scores.drop("rare").unionByName(rare_df).groupBy(*KEY_COLUMNS)
    )
    return grouped_scores.agg(
        F.sum("known").alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            F.sum("logs")
            - F.sum("n_tokens") * F.log10(F.lit(total_tokens + vocab_size + 1))
        ).alias("base_score"),
    )


def _select_common_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return the short words above the lowest frequency threshold that selects at most ``max_words``."""
    short_words = counts.filter(F.octet_length("token") <= _MAX_COMMON_WORD_BYTES)
    frequency_bucket = F.floor(8 * F.log2("count"))
    cumulative_words, min_bucket = 0, 0
    for bucket, num_words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            min_bucket = bucket + 1
            break
    return short_words.filter(frequency_bucket >= min_bucket)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each token's vocabulary index, the vocabulary, and the token count per text."""
    words = Words(texts, LOWER_CASE)
    indices, vocabulary = words.encoded()
    vocabulary_with_end = pa.concat_arrays(
        [vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
    )
    return (
        np.insert(indices, words.bounds[1:], len(vocabulary)),
        vocabulary_with_end,
        words.counts + 1,
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        indices, vocabulary, _ = _tokenize(batch["text"])
        yield pa.record_batch({"token": vocabulary, "count": np.bincount(indices)})


def _score_common_tokens(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        indices, vocabulary, lengths = _tokenize(batch["text"])
        common_indices = pc.index_in(vocabulary, common.value["token"].combine_chunks())
        counts = (
            common.value["count"].take(common_indices).fill_null(0).to_numpy()[indices]
        )
        offsets = sizes_to_offsets(lengths)
        rare_positions = np.flatnonzero(counts == 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        columns = {
            "n_tokens": lengths,
            "known": lengths - np.diff(rare_offsets),
            "logs": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, vocabulary.take(indices[rare_positions])
            ),
        }
        yield pa.record_batch({name: batch[name] for name in KEY_COLUMNS} | columns)
