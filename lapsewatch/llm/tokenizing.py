"""Tokenize texts into binary values of packed little-endian uint32 token ids, one value per text."""

import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import sizes_to_offsets, split_by_budget
from lapsewatch.llm.words import VERBATIM, Words, byte_lengths

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODE_BATCH_BYTES = 64 * 1024
# Letters that normalise independently. A few others emit a combining mark, which would merge with the punctuation.
_PLAIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-žα-ωА-я]"
_TRAILING_PUNCTUATION_PATTERN = (
    rf"^(?P<letters>\pL*{_PLAIN_LETTER_PATTERN})(?P<punctuation>[!-&(-/:-@]+)$"
)


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text, without adding special tokens."""
    encoded = [pa.array([], pa.large_binary())]
    for batch_slice in split_by_budget(byte_lengths(texts), _ENCODE_BATCH_BYTES):
        strings = (
            texts[batch_slice].fill_null("").to_numpy(zero_copy_only=False).tolist()
        )
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        encoded.append(
            _split_at_offsets(
                np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
                sizes_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(encoded)


class WordEncoder:
    """An alternative to ``encode_texts`` that runs several times faster by tokenizing each distinct word once.

    The ids are identical if the tokenizer is case-insensitive, drops whitespace, splits letter sequences
    at punctuation, passes each sequence to its model intact, and has no purely alphabetic added tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        letters = re.findall(
            _PLAIN_LETTER_PATTERN, "".join(map(chr, range(ord("я") + 1)))
        )
        normalise = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalise(letter))[0][0] for letter in letters
        }

    def __call__(self, text_batches: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids for each batch. Words are deduplicated across batches, so larger calls save more work."""
        batch_words = (Words(texts, VERBATIM) for texts in text_batches)
        bounds, word_indices, vocabularies = zip(
            *((words.bounds, *words.encoded()) for words in batch_words)
        )
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        index_maps = np.split(
            merged.indices.to_numpy(),
            sizes_to_offsets(list(map(len, vocabularies)))[1:-1],
        )
        ids = self._words(merged.dictionary)
        for index_map, batch_indices, batch_bounds in zip(
            index_maps, word_indices, bounds
        ):
            yield _concat_ranges(ids.take(index_map[batch_indices]), batch_bounds)

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode each word's stem and trailing punctuation separately, since many words share them."""
        letters, punctuation = pc.extract_regex(
            words, _TRAILING_PUNCTUATION_PATTERN
        ).flatten()
        stems = pc.coalesce(letters, words)
        # Lowercase only alphabetic stems, since the tokenizer matches special tokens before lowercasing.
        stems = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
        parts = pa.concat_arrays([stems, punctuation.fill_null("")]).dictionary_encode()
        is_plain = pc.match_substring_regex(
            parts.dictionary, f"^{_PLAIN_LETTER_PATTERN}+$"
        ).to_numpy(zero_copy_only=False)
        fallback_ids = encode_texts(self._tokenizer, parts.dictionary.filter(~is_plain))
        ids = pa.concat_arrays(
            [fallback_ids, self._plain(parts.dictionary.filter(is_plain))]
        )
        index_map = (
            np.where(
                is_plain, np.sum(~is_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        interleaved_indices = (
            index_map[parts.indices.to_numpy()].reshape(2, len(words)).T.ravel()
        )
        return _concat_ranges(
            ids.take(interleaved_indices), np.arange(0, len(parts) + 1, 2)
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        """Pass plain-letter words directly to the model, using a character map to normalise and pre-tokenize them."""
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for batch_slice in split_by_budget(byte_lengths(words), _ENCODE_BATCH_BYTES):
            for word in words[batch_slice].to_numpy(zero_copy_only=False):
                ids.fromlist(
                    [token.id for token in tokenize(word.translate(self._spelling))]
                )
                offsets.append(len(ids))
        return _split_at_offsets(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


def _split_at_offsets(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive bounds. A newly built array is contiguous, so only offsets change."""
    _, offsets, data = values.buffers()
    range_offsets = pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds])
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, range_offsets, data]
    )
