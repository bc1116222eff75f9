"""Split batches of texts into words without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import expand_ranges, sizes_to_offsets, split_by_budget

# Maximum bytes of text a task processes at a time. A longer text is processed on its own.
SLICE_BYTES = 2 * 1024 * 1024

_SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Translation tables for word splitting. Each maps its separators to spaces; case folding is ASCII-only.
VERBATIM = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class Words:
    """The words in a batch of texts, indexed from 0 across the batch. A null text has no words.

    Text ``i`` contains ``counts[i]`` words, from index ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = as_bytes(texts)
        self._bytes = np.frombuffer(
            b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
        )
        self._in_word = self._bytes != _SPACE
        word_boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self._starts = word_boundaries[0::2]
        self._text_starts = sizes_to_offsets(byte_lengths(texts) + 1)
        self.sizes = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def byte_offsets(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offset of each given word within its text."""
        return (
            self._starts[word_indices] - self._text_starts[self.text_of(word_indices)]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within one text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each maximal run of words selected by ``mask`` within one text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of selected words as ``start`` and exclusive ``end``, relative to that text."""
        starts, ends = self.stretches(mask)
        text_offsets = self.bounds[self.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.bounds), spans)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.sizes)),
            pa.py_buffer(self._bytes[self._in_word]),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(self), buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, deterministic across tasks."""
        indices, vocabulary = self.encoded()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[indices]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words with one space after each, and their start offsets followed by the total length."""
        return self._bytes[1:][
            self._in_word[1:] | self._in_word[:-1]
        ].tobytes(), sizes_to_offsets(self.sizes + 1)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text as UTF-8 ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in the ``text`` column, or a single oversized row."""
    for batch in batches:
        for batch_slice in split_by_budget(byte_lengths(batch["text"]), max_bytes):
            yield batch[batch_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices with at most ``max_bytes`` in the first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = split_by_budget(byte_lengths(columns[0]), max_bytes)
        return pa.concat_arrays(
            [
                func(*(column[batch_slice] for column in columns))
                for batch_slice in slices
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)
