"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled texts. At inference it classifies every byte, and
the per-byte probabilities are averaged for each text. Texts are split into consecutive windows and processed
in batches, so memory and time per byte do not grow with text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import expand_ranges, sizes_to_offsets
from lapsewatch.llm.gru import PADDING, ByteGru, extract_windows, train
from lapsewatch.llm.words import as_bytes, byte_lengths, make_text_udf
from lapsewatch.operators.lookups import SkewAwareLookup

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BYTES = 256
# Deliberately not a power of two, which would cause CPU cache conflicts between buffer rows.
_WINDOWS_PER_BATCH = 800


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels. With no languages, every text is undetermined."""

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None

    def predict(self, text_col: Column) -> Column:
        """Return a struct of the most probable language, ``lang_pred``, and its probability, ``score``.

        Null texts and texts without letters get ``und`` with score 0. Ties are broken by language name, ascending.
        """
        return make_text_udf(self._predictions, "lang_pred string, score double")(
            text_col
        )

    def keep_identified(
        self, documents_df: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose ``text`` has a top language probability above ``min_score``. Columns are unchanged."""
        return documents_df.filter(self.predict(F.col("text"))["score"] > min_score)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-byte language probabilities, with shape (text, language)."""
        texts = pc.utf8_lower(texts)
        data = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
        lengths = byte_lengths(texts)
        offsets = sizes_to_offsets(lengths)
        window_counts = -(-lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + expand_ranges(0, window_counts) * _WINDOW_BYTES
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], _WINDOW_BYTES
            )
            byte_probabilities = (
                self.network.probabilities(windows) * (windows != PADDING)[:, None, :]
            )
            np.add.at(totals, text_indices[batch], byte_probabilities.sum(axis=0).T)
        return totals / np.maximum(lengths, 1)[:, None]

    def _predictions(self, texts: pa.Array) -> pa.StructArray:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            scores[has_letter.to_numpy(zero_copy_only=False), 1:] = self.probabilities(
                texts.filter(has_letter)
            )
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        # Round off float32 noise, which varies with a text's position in the batch.
        return pa.StructArray.from_arrays(
            [languages, scores.max(axis=1).round(4)], ["lang_pred", "score"]
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 20_000,
    excerpt_chars: int = 1024,
    hidden_size: int = 12,
    num_steps: int = 200,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    Samples about ``texts_per_language`` distinct texts per language, capped at ``max_texts`` in total, and takes
    ``excerpt_chars`` characters of each from a hash-based offset. The sample depends only on the texts,
    not on ids or row order. Increase ``hidden_size`` and ``num_steps`` for more than about ten languages.
    """
    sample = _sample_per_language(
        labelled_df, texts_per_language, max_texts, excerpt_chars
    ).toArrow()
    if not len(sample):
        return LanguageIdentifier()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = as_bytes(pc.utf8_lower(sample["excerpt"].combine_chunks()))
    return LanguageIdentifier(
        tuple(languages), train(excerpts, labels, hidden_size, num_steps)
    )


def _sample_per_language(
    df: DataFrame, per_language: int, most: int, excerpt_chars: int
) -> DataFrame:
    """Return a roughly balanced sample of excerpts from the distinct texts with the lowest hashes per language."""
    valid_df = df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    text_hash = F.xxhash64("text")
    # Count duplicate texts once: they share a hash and therefore a single chance of being sampled.
    counted_df = SkewAwareLookup(
        valid_df.select("lang", text_hash).distinct().groupBy("lang").count(), "lang"
    ).join(valid_df)
    # Estimate each hash's rank within its language to avoid sorting a whole language in a single task.
    sampled_df = counted_df.withColumn(
        "rank", (text_hash / 2.0**64 + 0.5) * F.col("count")
    ).filter(F.col("rank") <= per_language)
    offset = F.pmod(
        text_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    excerpt = F.substring("text", offset + 1, excerpt_chars).alias("excerpt")
    excerpts_df = sampled_df.select("rank", "lang", excerpt).distinct()
    return (
        excerpts_df.orderBy(*excerpts_df.columns)
        .limit(most)
        .filter(F.col("excerpt").rlike(_LETTER_PATTERN))
    )
