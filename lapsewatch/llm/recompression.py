"""Recompression (Jeż, 2016): parse word sequences so that identical passages share interior symbols.

Each level first replaces every run of a repeated symbol, then every adjacent "left"/"right" pair, with a
new symbol. A symbol's name is a hash of what it replaces and its side is one bit of that hash, so both
are consistent across tasks without a shared dictionary.

Near passage boundaries the parse depends on the surrounding words. Each symbol therefore tracks its
context, the range of words read to form it. The same context always produces the same symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import combine_hashes, find_runs

_NUM_LEVELS = 8
# A symbol of this many words rarely recurs by chance, so longer ones are no better as anchors.
_DISTINCTIVE_WORD_COUNT = 7


class Symbols(NamedTuple):
    """Symbols that represent the words ``[start, end)`` and depend on the words ``[context_start, context_end)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))

    def consulting(self, offsets: np.ndarray) -> "Symbols":
        """Return the symbols with each context extended to cover that of the neighbour at the given offset."""
        neighbours = np.clip(np.arange(len(offsets)) + offsets, 0, len(offsets) - 1)
        return self._replace(
            context_start=np.minimum(
                self.context_start, self.context_start[neighbours]
            ),
            context_end=np.maximum(self.context_end, self.context_end[neighbours]),
        )


def generate_symbols(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols created by run compression and pair compression at each level."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for level in range(_NUM_LEVELS):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, level)
        yield symbols.take(new_indices)


def select_window_anchors(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an anchor for each window of ``width`` words: a high-level symbol whose context fits in the window.

    Returns the selected occurrence id per window start (0 if none), and the symbol hash of each occurrence.
    Selection depends only on the window's words, so identical windows at different positions select different
    occurrences of the same symbol. Adjacent windows usually share an anchor, so anchors are far fewer than words.
    """
    max_context_length = (width + 1) // 2
    best_ranks = np.zeros(len(word_hashes), np.uint64)
    symbol_hashes = [np.zeros(1, np.uint64)]
    for symbols in generate_symbols(word_hashes):
        context_fits = (symbols.context_start >= 0) & (
            symbols.context_end - symbols.context_start <= max_context_length
        )
        symbols = symbols.take(np.flatnonzero(context_fits))
        occurrence_ids = np.arange(len(symbols.name), dtype=np.uint64) + sum(
            map(len, symbol_hashes)
        )
        lengths = np.minimum(
            symbols.end - symbols.start, _DISTINCTIVE_WORD_COUNT
        ).astype(np.uint64)
        # Rank by length, then by hash. The low 32 bits store the occurrence id.
        np.maximum.at(
            best_ranks,
            symbols.context_start,
            lengths << 60 | symbols.name >> 36 << 32 | occurrence_ids,
        )
        symbol_hashes.append(symbols.name)

    num_covered = 1
    num_candidates = width - max_context_length + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        best_ranks = np.maximum(best_ranks[:-step], best_ranks[step:])
        num_covered += step
    return (best_ranks & 0xFFFFFFFF).astype(np.int64), np.concatenate(symbol_hashes)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # One adjacent word is usually enough to show that a neighbour differs, which keeps contexts short.
    may_match_left = word_hashes[symbols.start - 1] == word_hashes[symbols.end - 1]
    may_match_right = (
        word_hashes.take(symbols.end, mode="clip") == word_hashes[symbols.start]
    )
    symbols = symbols._replace(
        context_start=np.minimum(symbols.context_start, symbols.start - 1),
        context_end=np.maximum(symbols.context_end, symbols.end + 1),
    )
    symbols = symbols.consulting(-may_match_left.view(np.int8)).consulting(
        may_match_right.view(np.int8)
    )

    run_starts, run_lengths = find_runs(symbols.name)
    merged = Symbols(
        symbols.name[run_starts],
        symbols.start[run_starts],
        symbols.end[run_starts + run_lengths - 1],
        np.minimum.reduceat(symbols.context_start, run_starts),
        np.maximum.reduceat(symbols.context_end, run_starts),
    )
    new_indices = np.flatnonzero(run_lengths > 1)
    merged.name[new_indices] = combine_hashes(
        merged.name[new_indices], run_lengths[new_indices].astype(np.uint64)
    )
    return merged, new_indices


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name >> level & 1).astype(bool)
    symbols = symbols.consulting(2 * is_left.view(np.int8) - 1)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])

    merged = symbols.take(np.delete(np.arange(len(is_left)), pair_starts + 1))
    new_indices = pair_starts - np.arange(len(pair_starts))
    merged.name[new_indices] = combine_hashes(
        symbols.name[pair_starts], symbols.name[pair_starts + 1]
    )
    merged.end[new_indices] = symbols.end[pair_starts + 1]
    return merged, new_indices
