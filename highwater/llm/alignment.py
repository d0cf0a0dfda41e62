"""Approximate substring matching within an edit budget: a q-gram filter over diagonal bands, then banded alignment.

If a passage of m characters occurs with k edits, at least m + 1 - q(k + 1) of its q-grams are
intact, and they lie on k + 1 adjacent diagonals (the q-gram lemma; Rasmussen, Stoye and Myers 2006).
With bands of twice that width, overlapping by half, every occurrence lies entirely within a band.

An edit affects at most one of the m // q non-overlapping q-grams. If at least two must remain
intact, only those q-grams are indexed, which misses no matches and reduces hits by a factor of q.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from highwater.llm.arrays import (
    TILE_SIZE,
    sizes_to_offsets,
    changes,
    batch_slices,
    expand_ranges,
    rolling_hashes,
)

MAX_QGRAM_LENGTH = 8

_SLOTS_PER_CHAR = 8
_MIN_SLOT_BITS = 18
_MAX_HITS = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12


def max_allowed_edits(length: int, max_edit_rate: float) -> int:
    return int(length * max_edit_rate + 1e-9)


def qgram_length(length: int, max_edit_rate: float) -> int:
    """Return the largest q, up to `MAX_QGRAM_LENGTH`, for which the lemma guarantees an intact q-gram."""
    return min(
        length // (max_allowed_edits(length, max_edit_rate) + 1), MAX_QGRAM_LENGTH
    )


class PassageIndex:
    """Inverted q-gram index over passages. Passages and searched texts must not contain newlines."""

    def __init__(self, passages: Sequence[str], q: int, max_edit_rate: float):
        self.passages, self._gram = passages, q
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = np.array(
            [max_allowed_edits(len(passage), max_edit_rate) for passage in passages]
        )
        strides = np.where(self._lengths // q - self._budgets >= 2, q, 1)
        self._needed = (
            (self._lengths - q) // strides + 1 - self._budgets * (q // strides)
        )
        self._half_band, self._longest = int(self._budgets.max()) + 1, int(
            self._lengths.max()
        )
        code_points = _code_points(
            "".join(passage.ljust(self._longest) for passage in passages)
        )
        self._letters = code_points.reshape(len(passages), self._longest)
        positions = expand_ranges(
            np.arange(len(passages)) * self._longest, self._lengths - q + 1
        )
        self._slot_bits = max(
            (_SLOTS_PER_CHAR * len(positions)).bit_length(), _MIN_SLOT_BITS
        )
        positions = positions[
            positions % self._longest % strides[positions // self._longest] == 0
        ]
        slots = self._slots(code_points)[positions]
        self._owners, self._offsets = np.divmod(
            positions[np.argsort(slots)].astype(np.int32), self._longest
        )
        slot_counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._filled = slot_counts > 0
        self._firsts = sizes_to_offsets(slot_counts).astype(np.int32)

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, str, int]]:
        """Yield `(text index, passage, minimum edit distance)` for each match within the passage's edit budget."""
        # Newlines never match, and the separator is long enough that no band spans two texts.
        separator = "\n" * (2 * self._half_band)
        padding = "\n" * (self._longest + 4 * self._half_band)
        code_points = _code_points(padding + separator.join(texts) + padding)
        text_starts = (
            sizes_to_offsets(np.array([len(text) + len(separator) for text in texts]))
            + len(padding)
            - self._half_band
        )
        passage_ids, diagonals = np.unique(
            np.concatenate([*self._regions(code_points)], axis=1), axis=1
        )
        min_distances: dict[tuple[int, int], int] = {}
        for start in range(0, len(passage_ids), _ALIGNMENT_BATCH_SIZE):
            batch_ids = passage_ids[start : start + _ALIGNMENT_BATCH_SIZE]
            distances, match_ends = self._align(
                code_points, batch_ids, diagonals[start : start + _ALIGNMENT_BATCH_SIZE]
            )
            text_ids = (
                np.searchsorted(
                    text_starts,
                    match_ends - (self._lengths[batch_ids] + 1) // 2,
                    "right",
                )
                - 1
            )
            matches = np.column_stack([text_ids, batch_ids, distances])[
                distances <= self._budgets[batch_ids]
            ]
            for text_id, passage_id, distance in matches.tolist():
                min_distances[text_id, passage_id] = min(
                    distance, min_distances.get((text_id, passage_id), distance)
                )
        return (
            (text_id, self.passages[passage_id], distance)
            for (text_id, passage_id), distance in min_distances.items()
        )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash slot. Collisions only inflate hit counts, so they cause no false negatives."""
        return (rolling_hashes(code_points, self._gram) >> (64 - self._slot_bits)).view(
            np.int64
        )

    def _regions(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Scan overlapping tiles of text, yielding passage ids and start diagonals of bands with enough q-gram hits."""
        overlap = self._longest + self._half_band
        yield np.empty((2, 0), np.int64)
        for tile_start in range(0, len(code_points), TILE_SIZE):
            slots = self._slots(
                code_points[tile_start : tile_start + TILE_SIZE + overlap]
            )
            positions = np.flatnonzero(
                self._filled[slots]
                & (code_points[tile_start : tile_start + len(slots)] != ord("\n"))
            )
            posting_starts = self._firsts[slots[positions]]
            hit_counts = self._firsts[slots[positions] + 1] - posting_starts
            for batch in batch_slices(hit_counts, _MAX_HITS):
                batch = slice(batch.start, batch.stop + overlap)
                hits = expand_ranges(posting_starts[batch], hit_counts[batch])
                diagonals = (
                    np.repeat(tile_start + positions[batch], hit_counts[batch])
                    - self._offsets[hits]
                )
                yield self._full_bands(self._owners[hits], diagonals)

    def _full_bands(self, passage_ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        half_band_keys, hit_counts = np.unique(
            passage_ids.astype(np.int64) << 32 | diagonals // self._half_band,
            return_counts=True,
        )
        is_consecutive = ~changes(half_band_keys - np.arange(len(half_band_keys)))
        min_hits = self._needed[half_band_keys >> 32]
        band_hit_counts = hit_counts + np.roll(hit_counts, 1) * is_consecutive
        band_keys = np.concatenate(
            [
                half_band_keys[band_hit_counts >= min_hits] - 1,
                half_band_keys[hit_counts >= min_hits],
            ]
        )
        return np.stack([band_keys >> 32, (band_keys & 0xFFFFFFFF) * self._half_band])

    def _align(
        self, code_points: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance to a substring within its band, and that substring's end."""
        band_width = 2 * self._half_band
        lengths = self._lengths[passage_ids]
        regions = sliding_window_view(code_points, self._longest + band_width)[
            diagonals
        ]
        patterns = self._letters[passage_ids]
        band_offsets = np.arange(band_width, dtype=np.int32)
        costs = np.zeros((len(passage_ids), band_width), np.int32)
        # Costs never decrease, so prune a band once all its costs exceed the budget. Its final cost stays above any budget.
        final_costs = np.full_like(costs, self._half_band)
        active = np.arange(len(passage_ids))
        for row in range(lengths.max()):
            next_costs = costs + (
                regions[active, row : row + band_width] != patterns[active, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            costs = (
                np.minimum.accumulate(next_costs - band_offsets, axis=1) + band_offsets
            )
            finished = lengths[active] == row + 1
            final_costs[active[finished]] = costs[finished]
            still_active = ~finished & (
                costs.min(axis=1) <= self._budgets[passage_ids[active]]
            )
            active = active[still_active]
            costs = costs[still_active]
        return final_costs.min(axis=1), diagonals + lengths + final_costs.argmin(axis=1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
