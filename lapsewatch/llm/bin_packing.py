"""Bin packing on a histogram of lengths: Martello and Toth's reduction (1990), then best fit decreasing.

Items of equal length are interchangeable, so both steps process them in bulk. Running time and
output size depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding the ``(length, copies)`` pairs in ``contents``."""

    contents: tuple[tuple[int, int], ...]
    bins: int


class _RemainingItems:
    """Sorted multiset of the item lengths that remain to be packed."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        """Adjust the item count for ``length`` by ``delta``, removing the entry when it reaches zero."""
        if length not in self.counts:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def shortest(self, count: int) -> list[int]:
        """Return the lengths of the ``count`` shortest items, or of all items if fewer remain."""
        return list(
            islice(
                chain.from_iterable(
                    repeat(length, self.counts[length]) for length in self.lengths
                ),
                count,
            )
        )

    def longest(self, free_space: int, besides: int = 0) -> int:
        """Return the largest item length that fits, excluding one item of length ``besides``, or 0 if none fits."""
        idx = bisect_right(self.lengths, free_space) - 1
        if idx >= 0 and self.lengths[idx] == besides and self.counts[besides] == 1:
            idx -= 1
        return self.lengths[idx] if idx >= 0 else 0


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``histogram[length]`` items of each length from 1 to ``capacity``, in at most four patterns per length."""
    fixed_patterns, remaining = reduce_instance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bin patterns guaranteed to be part of an optimal packing, and a histogram of the remaining items.

    Among the sets that can share a bin with a given item, A dominates B if B can be partitioned into subsets
    that each fit in the space of a distinct item of A. A set that dominates all others preserves optimality
    and stays dominant as items are removed, so its pattern is repeated as often as the remaining counts allow.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    previous_count = None
    while previous_count != len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in remaining.lengths[::-1]:
            while length in remaining.counts:
                remaining.change(length, -1)
                dominant_items = _find_dominant_items(remaining, capacity - length)
                remaining.change(length, 1)
                if dominant_items is None:
                    break
                fixed_patterns.append(
                    _commit_pattern(remaining, [length, *dominant_items])
                )
    return fixed_patterns, dict(remaining.counts)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    # Groups of identical bins, sorted by free space. The last group has enough empty bins for the worst case.
    groups = [(capacity, BinPattern((), sum(histogram.values())))]
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            free_space, group = groups.pop(bisect_left(groups, (length,)))
            # A bin remains the best fit until it cannot hold another item of this length.
            copies = min(free_space // length, num_remaining)
            num_bins = min(num_remaining // copies, group.bins)
            num_remaining -= num_bins * copies
            insort(
                groups,
                (
                    free_space - copies * length,
                    BinPattern((*group.contents, (length, copies)), num_bins),
                ),
            )
            if num_bins < group.bins:
                insort(groups, (free_space, group._replace(bins=group.bins - num_bins)))
    return [group for _, group in groups if group.contents]


def _find_dominant_items(
    remaining: _RemainingItems, free_space: int
) -> list[int] | None:
    """Return up to two item lengths that dominate all other feasible sets, or None if dominance cannot be proven."""
    first = remaining.longest(free_space)
    if first in (0, free_space):
        return [first] if first else []
    shortest_three = remaining.shortest(3)
    if len(shortest_three) == 3 and sum(shortest_three) <= free_space:
        return None
    # Only pairs need checking. A pair is dominated if its shorter item is <= second or its sum is <= first.
    second = remaining.longest(free_space - first, besides=first)
    for shorter in remaining.lengths[
        bisect_right(remaining.lengths, second) : bisect_right(
            remaining.lengths, free_space // 2
        )
    ]:
        longer = remaining.longest(free_space - shorter, besides=shorter)
        if longer >= shorter and longer + shorter > first:
            return None
    return [first, second] if second else [first]


def _commit_pattern(remaining: _RemainingItems, lengths: Iterable[int]) -> BinPattern:
    contents = Counter(lengths)
    num_bins = min(
        remaining.counts[length] // copies for length, copies in contents.items()
    )
    for length, copies in contents.items():
        remaining.change(length, -num_bins * copies)
    return BinPattern(tuple(contents.items()), num_bins)
