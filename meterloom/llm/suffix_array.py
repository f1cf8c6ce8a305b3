"""Find maximal repeats in a bounded set of byte strings using an enhanced suffix array.

Suffixes with a common prefix are contiguous in the suffix array, and these longest common prefix (LCP) intervals
form a tree. A single stack-based scan traverses it bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's
prefix is right-maximal. If the bytes preceding its suffixes differ (it is left-diverse), the prefix is also
left-maximal: it is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from meterloom.llm.arrays import expand_group_indices, hash_ngrams, find_run_starts

# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ.
_DIVERSE = -1


class Occurrences(NamedTuple):
    """Occurrences of maximal repeats, as offsets into the concatenated strings."""

    start: np.ndarray
    length: np.ndarray
    earliest: np.ndarray
    in_copy: np.ndarray

    def take(self, indexer: np.ndarray) -> "Occurrences":
        """Select occurrences by boolean mask or index array."""
        return Occurrences(*(column[indexer] for column in self))

    def outermost_repetitions(self) -> "Occurrences":
        """Return all but the earliest occurrence of each repeat, excluding any contained in another."""
        duplicates = self.take(self.in_copy | (self.start != self.earliest))
        duplicates = duplicates.take(
            np.lexsort((-duplicates.length, duplicates.start, duplicates.in_copy))
        )
        ends = duplicates.start + duplicates.length
        running_max_end = np.maximum.accumulate(
            ends + duplicates.in_copy * ends.max(initial=0)
        )
        return duplicates.take(find_run_starts(running_max_end))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _find_left_diverse_intervals(
    lcp_array: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start index and size of each LCP interval that is a maximal repeat.

    ``lcp_array`` holds each suffix's common prefix length with the next suffix, and ``prev_bytes`` its preceding byte.
    """
    stack = []
    for index, (lcp, prev_byte) in enumerate(zip(lcp_array, prev_bytes)):
        start = index
        while stack and stack[-1][0] >= lcp:
            length, start, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = _DIVERSE
            if length > lcp and prev_byte == _DIVERSE:
                yield length, start, index + 1 - start
        if lcp >= min_length:
            stack.append((lcp, start, prev_byte))


def _may_start_repeat(prefix_hashes: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the indices of the candidate suffixes to sort.

    A subtree whose root is not left-diverse contains no maximal repeat and is pruned. Hash collisions can only cause
    false positives.
    """
    order = np.argsort(prefix_hashes)
    run_starts = find_run_starts(prefix_hashes[order])
    sizes = np.diff(run_starts, append=len(order))
    min_byte = np.minimum.reduceat(prev_bytes[order], run_starts)
    max_byte = np.maximum.reduceat(prev_bytes[order], run_starts)
    return order[
        np.repeat(
            (sizes > 1) & ((min_byte != max_byte) | (min_byte == _DIVERSE)), sizes
        )
    ]


def find_repeats(
    data: np.ndarray, bounds: np.ndarray, has_copy: np.ndarray, min_length: int
) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes in the strings delimited by ``bounds``.

    A string flagged in ``has_copy`` is inserted twice, so the entire string is a repeat. The second occurrence is
    marked ``in_copy``.
    """
    string_idx, offset = expand_group_indices(
        np.maximum(np.diff(bounds) - min_length + 1, 0)
    )
    in_copy = np.arange(len(string_idx) + has_copy.sum()) >= len(string_idx)
    string_idx = np.append(string_idx, np.flatnonzero(has_copy))
    offset = np.append(offset, np.zeros(has_copy.sum(), int))
    start = bounds[string_idx] + offset
    prev_bytes = np.where(offset > 0, data[start - 1].astype(int), _DIVERSE)

    candidates = _may_start_repeat(hash_ngrams(data, min_length)[start], prev_bytes)
    buffer = data.tobytes()
    suffixes = [
        buffer[a:b]
        for a, b in zip(
            start[candidates].tolist(), bounds[string_idx[candidates] + 1].tolist()
        )
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffix_array = candidates[order]
    lcp_array = [
        *(_common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)),
        0,
    ]

    intervals = _find_left_diverse_intervals(
        lcp_array, prev_bytes[suffix_array].tolist(), min_length
    )
    lengths, interval_starts, sizes = np.array(list(intervals), int).reshape(-1, 3).T
    repeat_idx, occurrence_idx = expand_group_indices(sizes)
    suffix_idx = suffix_array[interval_starts[repeat_idx] + occurrence_idx]
    earliest = np.minimum.reduceat(start[suffix_idx], np.cumsum(sizes) - sizes)
    return Occurrences(
        start[suffix_idx],
        lengths[repeat_idx],
        earliest[repeat_idx],
        in_copy[suffix_idx],
    )
