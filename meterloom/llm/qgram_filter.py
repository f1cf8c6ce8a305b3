"""Approximate substring search for passages, using a q-gram filter followed by banded local alignment.

If a substring of ``m`` characters occurs with at most ``k`` edits, then ``m + 1 - q(k + 1)`` of its q-grams are
preserved (the q-gram lemma), and they lie on ``k + 1`` adjacent diagonals, where a diagonal is the difference
between a q-gram's positions in the text and in the passage. The index finds the bands of diagonals that meet this
threshold. A second filter applies the threshold for shorter q-grams over a sliding window with stride one, and the
remaining bands are verified by alignment. Relative to the edit budget, there are no false negatives or positives.

Any match of twice the minimum length has a half that also matches, so the thresholds need only hold for shorter ones.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterloom.llm.arrays import (
    to_code_points,
    expand_group_indices,
    hash_ngrams,
    find_run_starts,
)

Q = 8

# Short q-grams are too frequent to index, but within a band their threshold is much harder to meet by chance.
_SHORT_Q = 5
_HITS_AT_ONCE = 1 << 21
_CELLS_TO_FILTER = 1 << 20
_CELLS_TO_ALIGN = 1 << 16


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _is_first(group_keys: np.ndarray, sort_order: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each group according to ``sort_order``."""
    mask = np.zeros(len(group_keys), bool)
    mask[sort_order[np.unique(group_keys[sort_order], return_index=True)[1]]] = True
    return mask


def _select_best_matches(matches: np.ndarray, combine_masks: np.ufunc) -> np.ndarray:
    """Keep each passage's lowest-edit match per text, plus matches that rank best for their start and/or end.

    Each edit is penalised by ``Q`` characters, so unused edit budget does not extend a match past the quoted text.
    """
    text_ids, passage_ids, edits, start, end, offset, length = matches
    sort_order = np.lexsort((offset, end, start, edits, Q * edits - length))
    is_best = combine_masks(
        _is_first(passage_ids << 32 | start, sort_order),
        _is_first(passage_ids << 32 | end, sort_order),
    )
    is_closest = _is_first(
        passage_ids << 32 | text_ids,
        sort_order[np.argsort(edits[sort_order], kind="stable")],
    )
    return matches[:, is_best | is_closest]


class PassageIndex:
    """A q-gram index over passages, each of which must have at least ``Q`` characters and no line feeds.

    A match covers a whole passage or a substring of at least ``min_chars`` characters. Its edit budget is
    ``error_rate`` times its length, capped so that at least one q-gram stays intact.

    ``overlaps`` flags whether each passage's start and end overlap another chunk of the same source text by twice
    ``min_chars``. Matches near such a boundary are deferred to the adjacent chunk, which contains their continuation.
    """

    def __init__(
        self,
        passages: list[str],
        error_rate: float,
        min_chars: int | None = None,
        overlaps: Sequence[tuple[bool, bool]] = ((False, False),),
    ):
        self._cuts = np.broadcast_to(overlaps, (len(passages), 2))
        self.lengths = np.array([len(passage) for passage in passages])
        self._longest = int(self.lengths.max())
        self._least = min(min_chars or self._longest, self._longest)
        self._window = min(2 * self._least - 1, self._longest)
        sizes = np.arange(self._window + 1)
        self._budget_by_size = np.minimum(
            (sizes * error_rate).astype(int), sizes // Q - 1
        )
        self.budgets = self._budget_by_size.take(self.lengths, mode="clip")
        self._needed, self._needed_short = self._surviving(Q), self._surviving(_SHORT_Q)
        self._slack = int(self.budgets.max())
        self._width = 3 * self._slack + 1
        padded = to_code_points(
            "".join(passage.ljust(self._longest) for passage in passages)
        )
        self._symbols = padded.reshape(len(passages), -1).copy()
        # Pad with a sentinel that cannot match any character.
        self._symbols[np.arange(self._longest) >= self.lengths[:, None]] = np.iinfo(
            np.uint32
        ).max

        passage_ids, offsets = expand_group_indices(self.lengths - Q + 1)
        self._slot_bits = len(passage_ids).bit_length() + 3
        slots = self._slots(padded)[passage_ids * self._longest + offsets]
        sort_order = np.argsort(slots)
        self._passage = passage_ids[sort_order]
        self._offset = offsets[sort_order]
        self._slot_starts = np.append(
            0, np.cumsum(np.bincount(slots, minlength=1 << self._slot_bits))
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_starts) > 0

    def _surviving(self, q: int) -> np.ndarray:
        """Return, for each passage, the minimum number of q-grams that any match preserves."""
        thresholds = np.arange(self._window + 1) + 1 - q * (self._budget_by_size + 1)
        thresholds[self._least :] = np.minimum.accumulate(thresholds[self._least :])
        return thresholds.take(self.lengths, mode="clip")

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash table slot. Collisions add spurious hits, which cost time but lose no matches."""
        return (hash_ngrams(code_points, Q) >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )

    def _bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (passage index, lowest diagonal) rows for the bands that meet the q-gram threshold."""
        slots = self._slots(code_points)
        step = self._slack + 1
        positions = np.flatnonzero(
            self._occupied.take(slots) & (code_points[: len(slots)] != ord("\n"))
        )
        slot_starts = self._slot_starts[slots[positions]]
        hit_counts = self._slot_starts[slots[positions] + 1] - slot_starts
        # Expand hits in batches, each overlapping the previous one enough to contain a complete match.
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(hit_counts) // _HITS_AT_ONCE), len(positions)]
        ):
            start = np.searchsorted(
                positions, positions[start] - self._longest - self._slack
            )
            hit_indices, slot_offsets = expand_group_indices(hit_counts[start:end])
            entries = slot_starts[start:end][hit_indices] + slot_offsets
            keys = np.sort(
                self._passage[entries] << 32
                | positions[start:end][hit_indices] - self._offset[entries]
            )
            # A hit can be a match's lowest diagonal if the last hit needed for the threshold is within the edit budget.
            last_required = np.arange(len(keys)) + self._needed[keys >> 32] - 1
            keys = keys[
                (last_required < len(keys))
                & (keys.take(last_required, mode="clip") - keys <= self._slack)
            ]
            keys = np.unique(keys - (keys & 0xFFFFFFFF) % step)
            keys = keys[np.argsort(self.lengths[keys >> 32], kind="stable")]
            yield np.column_stack([keys >> 32, (keys & 0xFFFFFFFF) - self._slack])

    def _equal(self, code_points: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return a mask of equal text and passage characters, indexed by band, diagonal and passage position."""
        passage_ids, min_diagonals = bands.T
        max_length = self.lengths[passage_ids].max()
        text_windows = sliding_window_view(code_points, max_length + self._width - 1)[
            min_diagonals
        ]
        return (
            sliding_window_view(text_windows, max_length, axis=1)
            == self._symbols[passage_ids, None, :max_length]
        )

    def _promising(self, code_points: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Keep the bands in which at least one passage window shares enough short q-grams with the text."""
        is_shared = self._equal(code_points, bands)
        for _ in range(_SHORT_Q - 1):
            is_shared = is_shared[..., :-1] & is_shared[..., 1:]
        window_counts = np.cumsum(is_shared.any(axis=1), axis=1)
        window_counts[:, self._window :] -= window_counts[:, : -self._window].copy()
        return bands[window_counts.max(axis=1) >= self._needed_short[bands[:, 0]]]

    def _align(
        self, code_points: np.ndarray, bands: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matches in ``bands`` as stacked passage index, edits, start, end, and offset and length in the passage.

        Each iteration allows one more edit. Each cell stores the origin of the longest alignment ending there.
        """
        passage_ids, min_diagonals = bands.T
        is_equal = np.pad(self._equal(code_points, bands), [(0, 0), (0, 0), (1, 1)])
        prev_equal = is_equal[..., :-1]
        is_run_end = is_equal[..., :-1] & ~is_equal[..., 1:]
        shape = prev_equal.shape
        diagonal_bits = self._width.bit_length()
        run_start = np.maximum.accumulate(
            np.arange(prev_equal.size) * ~prev_equal.ravel()
        ).reshape(shape)
        positions = np.arange(shape[2], dtype=np.int32)
        lengths = self.lengths[passage_ids, None, None].astype(np.int32)
        min_length = np.minimum(lengths, self._least)
        in_bounds = positions <= lengths
        seed_origins = np.broadcast_to(
            positions << diagonal_bits
            | np.arange(self._width, dtype=np.int32)[:, None],
            shape,
        )
        for edits in range(int(self.budgets[passage_ids].max()) + 1):
            origins = seed_origins.take(run_start)
            length = positions - (origins >> diagonal_bits)
            is_valid = in_bounds & (
                length
                >= np.maximum(
                    min_length, int(np.searchsorted(self._budget_by_size, edits))
                )
            )
            # A match only needs a trailing edit if it would otherwise be below the minimum length.
            cells = np.unravel_index(
                np.flatnonzero(is_valid & (is_run_end | (length == min_length))), shape
            )
            band, diagonal, position = cells
            offset, start_diagonal = np.divmod(origins[cells], 1 << diagonal_bits)
            start = min_diagonals[band] + start_diagonal + offset
            end = min_diagonals[band] + diagonal + position
            yield np.stack(
                [
                    passage_ids[band],
                    np.full(len(band), edits),
                    start,
                    end,
                    offset,
                    length[cells],
                ]
            )
            seed_origins = origins.copy()
            np.minimum(
                seed_origins[..., 1:], origins[..., :-1], out=seed_origins[..., 1:]
            )
            np.minimum(
                seed_origins[:, :-1, 1:],
                origins[:, 1:, :-1],
                out=seed_origins[:, :-1, 1:],
            )
            np.minimum(seed_origins[:, 1:], origins[:, :-1], out=seed_origins[:, 1:])

    def _clear_of_cuts(self, matches: np.ndarray) -> np.ndarray:
        """Drop matches that are deferred to an adjacent chunk. No match is near both ends of an overlap."""
        _, passage_ids, *_, offset, length = matches
        start_margin, end_margin = self._cuts[passage_ids].T * (
            self._least + self._least // 2
        )
        return matches[
            :,
            (offset + length > start_margin)
            & (offset <= self.lengths[passage_ids] - end_margin),
        ]

    def search(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as arrays of text index, passage index, edits, start and end.

        Results may contain duplicates. Texts must not contain line feeds.
        """
        # Crossing the separator exceeds any edit budget, and the padding keeps every band within array bounds.
        separator = "\n" * (2 * self._slack + 1)
        padding = "\n" * (self._longest + self._width)
        code_points = to_code_points(padding + separator.join(texts) + padding)
        text_lengths = np.array([len(text) for text in texts])
        text_starts = (
            len(padding)
            + np.cumsum(text_lengths + len(separator))
            - text_lengths
            - len(separator)
        )
        cells_per_band = self._longest * self._width
        matches = []
        for bands in self._bands(code_points):
            candidate_bands = [
                self._promising(code_points, batch)
                for batch in _iter_chunks(bands, _CELLS_TO_FILTER // cells_per_band + 1)
            ]
            for batch in _iter_chunks(
                np.concatenate([bands[:0], *candidate_bands]),
                _CELLS_TO_ALIGN // cells_per_band + 1,
            ):
                passage_ids, edits, start, end, *passage_span = np.hstack(
                    list(self._align(code_points, batch))
                )
                text_ids = np.searchsorted(text_starts, (start + end) // 2, "right") - 1
                matches.append(
                    _select_best_matches(
                        np.stack(
                            [text_ids, passage_ids, edits, start, end, *passage_span]
                        ),
                        np.logical_or,
                    )
                )
        if matches:
            text_ids, passage_ids, edits, start, end, *_ = self._clear_of_cuts(
                _select_best_matches(np.hstack(matches), np.logical_and)
            )
            start, end = (
                np.clip(boundary - text_starts[text_ids], 0, text_lengths[text_ids])
                for boundary in (start, end)
            )
            yield text_ids, passage_ids, edits.astype(np.int32), start, end
