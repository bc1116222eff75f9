"""Detect licence notices using the Dice coefficient over word bigrams.

A passage with ``a`` bigrams that shares ``s`` with a template of ``b`` bigrams scores ``2s / (a + b)``. To reach
a threshold ``t``, both ``a`` and ``s`` must be at least ``b * t / (2 - t)``, and ``a`` at most
``b * (2 - t) / t``. The lower bound prunes nearly all templates for a text, and both bounds limit which
passages are compared with the remaining templates. The scan is a projection and requires no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lapsewatch.llm.arrays import expand_ranges, find_runs, value_counts
from lapsewatch.llm.licence_templates import COMMON_TEMPLATES
from lapsewatch.llm.words import ALPHANUMERIC, Words, make_text_udf

_MATCH_ARROW_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# No-break spaces, copyright signs, typographic quotes, dashes and bullets.
_TYPOGRAPHY_PATTERN = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}]"
_EPSILON = 1e-9


class _Passage(NamedTuple):
    """A bigram span ``[start, end)``; ``evidence`` counts bigrams shared with the template minus unshared ones."""

    evidence: int
    dice: float
    template: int
    start: int
    end: int


def match_licences(
    text_col: Column,
    templates: Iterable[tuple[str, str]] = COMMON_TEMPLATES,
    threshold: float = 0.85,
) -> Column:
    """Return the passages of a text that match one of the ``(licence, text)`` templates, ordered by position.

    Each match has ``licence``, ``dice``, and word offsets ``start`` and ``end`` (exclusive). Case, punctuation, line
    breaks and the spelling of "licence" are ignored, and every occurrence of a repeated bigram counts. When matches
    overlap, the strongest is kept, with ties going to the earlier template. Null and empty texts have no matches.
    """
    matcher = _Matcher(list(templates), threshold)
    return make_text_udf(
        matcher.matches,
        "array<struct<licence: string, dice: double, start: long, end: long>>",
    )(text_col)


class _Matcher:
    """Matches texts against templates using an inverted index from each bigram to the templates containing it."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self._licences = [licence for licence, _ in templates]
        self._threshold = threshold
        words = _normalise_words(pa.array([text for _, text in templates], pa.string()))
        if not templates or words.counts.min() < 2:
            raise ValueError("A scan needs templates of at least two words each.")
        self._vocabulary = words.encoded()[1]
        self._sizes = words.counts - 1
        self._fewest = np.ceil(self._sizes * threshold / (2 - threshold) - _EPSILON)
        positions, bigrams = self._bigrams(words)
        entries, self._entry_counts = value_counts(
            bigrams * len(templates) + words.text_of(positions)
        )
        self._entry_bigrams, self._entry_templates = np.divmod(entries, len(templates))

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of matches for each text."""
        words = _normalise_words(texts)
        positions, bigrams = self._bigrams(words)
        text_offsets = np.searchsorted(positions, words.bounds)
        passages = [[] for _ in range(len(texts))]
        for text_id, template_id in zip(
            *self._candidates(words.text_of(positions), bigrams)
        ):
            span = slice(text_offsets[text_id], text_offsets[text_id + 1])
            passages[text_id] += self._passages(
                template_id, positions[span] - words.bounds[text_id], bigrams[span]
            )
        return pa.array(
            [self._without_overlaps(candidates) for candidates in passages],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and integer code of each bigram whose words are both in the template vocabulary."""
        word_ids, vocabulary = words.encoded()
        vocab_ids = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[word_ids]
        )
        starts = words.window_starts(2)
        starts = starts[(vocab_ids[starts] >= 0) & (vocab_ids[starts + 1] >= 0)]
        return starts, vocab_ids[starts] * len(self._vocabulary) + vocab_ids[starts + 1]

    def _candidates(
        self, text_ids: np.ndarray, bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, template) pairs whose bigram overlap meets the lower bound."""
        num_codes = len(self._vocabulary) ** 2
        text_bigram_keys, counts = value_counts(text_ids * num_codes + bigrams)
        text_ids, bigrams = np.divmod(text_bigram_keys, num_codes)
        start, end = (
            np.searchsorted(self._entry_bigrams, bigrams, side)
            for side in ("left", "right")
        )
        entries = expand_ranges(start, end - start)
        shared_counts = np.minimum(
            np.repeat(counts, end - start), self._entry_counts[entries]
        )
        pairs = (
            np.repeat(text_ids, end - start) * len(self._sizes)
            + self._entry_templates[entries]
        )
        pairs, overlaps = value_counts(np.repeat(pairs, shared_counts))
        text_ids, template_ids = np.divmod(pairs, len(self._sizes))
        has_min_overlap = overlaps >= self._fewest[template_ids]
        return text_ids[has_min_overlap], template_ids[has_min_overlap]

    def _passages(
        self, template_id: int, positions: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the best-scoring passage starting at each shared bigram of a text, if it meets the threshold."""
        entry_mask = self._entry_templates == template_id
        template_bigrams = self._entry_bigrams[entry_mask]
        template_counts = self._entry_counts[entry_mask]
        in_template = np.isin(bigrams, template_bigrams)
        positions = positions[in_template]
        bigram_ids = np.searchsorted(template_bigrams, bigrams[in_template])
        previous_indices = _previous_occurrence_indices(
            bigram_ids, template_counts[bigram_ids]
        )

        template_size = self._sizes[template_id]
        max_length = math.floor(
            template_size * (2 - self._threshold) / self._threshold + _EPSILON
        )
        window_ends = np.searchsorted(positions, positions + max_length)
        for start in np.flatnonzero(
            window_ends - np.arange(len(positions)) >= self._fewest[template_id]
        ):
            shared_counts = np.cumsum(
                previous_indices[start : window_ends[start]] < start
            )
            lengths = positions[start : window_ends[start]] - positions[start] + 1
            dice = 2 * shared_counts / (lengths + template_size)
            best = dice.argmax()
            if dice[best] >= self._threshold - _EPSILON:
                evidence = 3 * shared_counts[best] - lengths[best] - template_size
                yield _Passage(
                    evidence,
                    dice[best],
                    template_id,
                    positions[start],
                    positions[start] + lengths[best],
                )

    def _without_overlaps(self, passages: list[_Passage]) -> list[tuple]:
        covered_positions, selected = set(), []
        for passage in sorted(
            passages,
            key=lambda match: (
                -match.evidence,
                -match.dice,
                match.template,
                match.start,
            ),
        ):
            if covered_positions.isdisjoint(span := range(passage.start, passage.end)):
                covered_positions.update(span)
                selected.append(passage)
        selected.sort(key=lambda match: match.start)
        return [
            (self._licences[match.template], match.dice, match.start, match.end + 1)
            for match in selected
        ]


def _normalise_words(texts: pa.Array) -> Words:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _TYPOGRAPHY_PATTERN, " "
    )
    return Words(pc.replace_substring(normalised, "licenc", "licens"), ALPHANUMERIC)


def _previous_occurrence_indices(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """For each element, return the index of the same value ``lags`` occurrences earlier, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    starts, lengths = find_runs(values[order])
    lagged = np.arange(len(values)) - lags[order]
    result = np.empty(len(values), np.int64)
    result[order] = np.where(
        lagged >= np.repeat(starts, lengths), order.take(lagged, mode="clip"), -1
    )
    return result
