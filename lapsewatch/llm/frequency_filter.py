"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for 64-bit keys.

Each count is quantized to its bit length: a key with code ``q`` is inserted as the events ``(key, 1)``
to ``(key, q)``. Lookups probe these in order until the first miss, so a code can be overestimated but
never underestimated. All bits of an event are in one 64-bit word, so each probe is one memory access.
"""

from collections.abc import Iterator

import numpy as np

from lapsewatch.llm.arrays import combine_hashes, find_runs

# Together these give a false positive rate of about 1% per probe.
_BITS_PER_EVENT = 12
_NUM_HASHES = 5


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the filter as an array of 64-bit words from distinct keys and their positive counts."""
    codes = np.frexp(counts)[1]
    words = np.zeros(int(codes.sum()) * _BITS_PER_EVENT // 64 + 1, np.uint64)
    for level in range(1, codes.max(initial=0) + 1):
        keys = keys[codes >= level]
        codes = codes[codes >= level]
        np.bitwise_or.at(words, *_event_bits(keys, level, len(words)))
    return words


def probe_codes(
    words: np.ndarray, keys: np.ndarray, extents: np.ndarray | None = None
) -> np.ndarray:
    """Return the log-frequency code of each key, or 0 if the key is not found.

    ``words`` holds a single filter shard, or all shards if ``extents`` gives each one's word offset and size.
    """
    extents = np.array([[0, len(words)]]) if extents is None else extents
    shard_ids = _hash_to_index(keys, len(extents))
    shard_offsets = extents[shard_ids, 0]
    shard_sizes = extents[shard_ids, 1].astype(np.uint64)
    codes = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(1, 64):
        word_indices, masks = _event_bits(keys[active], level, shard_sizes[active])
        active = active[words[shard_offsets[active] + word_indices] & masks == masks]
        if not len(active):
            break
        codes[active] = level
    return codes


def expected_counts(codes: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each code represents."""
    return np.where(codes > 0, np.ldexp(0.75, codes) - 0.5, 0)


def split_by_shard(sorted_keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the id and key slice of each non-empty shard. Shards range-partition the key space evenly."""
    shard_ids = _hash_to_index(sorted_keys, shards)
    return (
        (int(shard_ids[start]), slice(start, start + size))
        for start, size in zip(*find_runs(shard_ids))
    )


def _hash_to_index(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _event_bits(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    event_hashes = combine_hashes(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (event_hashes >> 6 * hash_index & 63)
    return _hash_to_index(event_hashes, num_words), masks
