"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

Spark tokenizes the documents, builds a histogram of chunk lengths and assigns row numbers ordered by length.
Bin packing is planned for the whole corpus from that histogram, which has at most one row per length, and
each chunk is mapped to its sequence by row number.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import expand_ranges, sizes_to_offsets
from lapsewatch.llm.bin_packing import BinPattern, plan_bins
from lapsewatch.llm.tokenizing import TOKEN_ID_DTYPE, WordEncoder, encode_texts
from lapsewatch.llm.words import as_bytes, slice_text_batches
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.running import with_row_number

SEQUENCE_TOKENS = 4096

_SLICES_PER_BATCH = 8


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file, needed only on the driver, and the end-of-document token id.

    Set ``word_by_word`` only if the tokenizer meets the requirements of ``WordEncoder``.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def chunk_documents(
    documents_df: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append the end token, and split those over ``capacity`` into full chunks and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces just the end token. Rows with null or duplicate
    ids are chunked independently, and other columns are ignored.
    """
    with open(vocabulary.path, encoding="utf-8") as file:
        definition = documents_df.sparkSession.sparkContext.broadcast(file.read())
    tokenize_and_chunk = partial(
        _pieces, definition=definition, vocabulary=vocabulary, capacity=capacity
    )
    texts_df = documents_df.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in it, without gaps, preserving other columns.

    ``length`` must be between 1 and ``capacity``. Chunks of equal length are assigned in order of
    ``doc_id`` and ``piece``, so results are deterministic. Empty input produces no sequences.
    """
    rows_df = chunks_df.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    rows_df = materialize(rows_df)
    length = F.col("row.length")
    histogram = dict(
        rows_df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    slots = chunks_df.sparkSession.sparkContext.broadcast(
        _build_slots(plan_bins(histogram, capacity))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slot(row_numbers: pa.Array) -> pa.Array:
        return _assign_slots(row_numbers.to_numpy() - 1, slots.value)

    assigned_df = with_row_number(
        rows_df, ["row.length", "row.doc_id", "row.piece", "serial"]
    ).withColumn("seat", assign_slot("place"))
    row = (
        F.col("row")
        .withField("sequence_id", F.col("seat.sequence_id"))
        .withField("offset", F.col("seat.offset"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .withColumn("ids", ids)
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _pieces(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    vocabulary: Vocabulary,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because each Spark task has a single core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.value)
    encode = (
        WordEncoder(tokenizer)
        if vocabulary.word_by_word
        else partial(map, partial(encode_texts, tokenizer))
    )
    slices = slice_text_batches(batches)
    while group := list(islice(slices, _SLICES_PER_BATCH)):
        for batch, encoded in zip(group, encode([batch["text"] for batch in group])):
            yield _build_chunk_batch(
                batch["doc_id"], encoded, vocabulary.end_id, capacity
            )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, capacity: int
) -> pa.RecordBatch:
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    chunk_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    documents = [ids + end_token for ids in as_bytes(encoded)]
    token_counts = np.array([len(ids) // TOKEN_ID_DTYPE.itemsize for ids in documents])
    chunk_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(documents)), chunk_counts)
    chunk_idx = expand_ranges(0, chunk_counts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": np.minimum(
                token_counts[doc_idx] - chunk_idx * capacity, capacity
            ),
            "ids": [
                documents[i][start : start + chunk_bytes]
                for i, start in zip(doc_idx, chunk_idx * chunk_bytes)
            ],
        }
    )


def _build_slots(patterns: Iterable[BinPattern]) -> np.ndarray:
    """Return rows of (length, first sequence, offset, chunks per sequence, total chunks), sorted by length."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, chunks_per_sequence in pattern.contents:
            slots.append(
                (
                    length,
                    first_sequence,
                    offset,
                    chunks_per_sequence,
                    chunks_per_sequence * pattern.bins,
                )
            )
            offset += length * chunks_per_sequence
        first_sequence += pattern.bins
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def _assign_slots(row_indices: np.ndarray, slots: np.ndarray) -> pa.StructArray:
    """Return each chunk's sequence id and offset, given its zero-based row index in length order."""
    slot_starts = sizes_to_offsets(slots[:, -1])
    slot_indices = np.searchsorted(slot_starts, row_indices, "right") - 1
    length, first_sequence, offset, chunks_per_sequence, _ = slots[slot_indices].T
    seq_idx, position = np.divmod(
        row_indices - slot_starts[slot_indices], chunks_per_sequence
    )
    return pa.StructArray.from_arrays(
        [first_sequence + seq_idx, offset + position * length],
        ["sequence_id", "offset"],
    )
