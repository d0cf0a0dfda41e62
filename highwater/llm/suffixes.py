"""Suffix sorting for the text that one task holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from highwater.llm.arrays import changes, uint64_windows

# A perfect difference cover: every remainder modulo 31 is the difference of two of these six.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

BUCKET_SUFFIXES = 1 << 16

_MAX_COMPARISONS = 1 << 20


class _PartialOrder:
    """Items sorted by a first key, in groups of ties that further keys can split."""

    def __init__(self, keys: np.ndarray):
        self.items = np.argsort(keys)
        self.opens = np.append(changes(keys[self.items]), True)
        self.tied = self._still_tied(np.arange(len(keys)))

    def refine(self, keys: np.ndarray, bits: int) -> None:
        """Sort each group by `keys` of so many `bits`, one for each slot in `tied`."""
        keys = np.cumsum(self.opens[self.tied], dtype=np.uint64) << bits | keys.astype(
            np.uint64
        )
        order = np.argsort(keys)
        self.items[self.tied] = self.items[self.tied[order]]
        self.opens[self.tied] = changes(keys[order])
        self.tied = self._still_tied(self.tied)

    def group_starts(self, slots: np.ndarray) -> np.ndarray:
        """The first slot of each slot's group. `slots` must list whole groups."""
        return np.maximum.accumulate(slots * self.opens[slots])

    def ranks_by_doubling(self, stride: int) -> np.ndarray:
        """Finish sorting, where item i goes on with item i + stride, and return each item's rank."""
        size, step = len(self.items), stride
        # A suffix that runs out sorts before those that go on.
        ranks = np.concatenate([np.empty(size, np.int64), -1 - np.arange(stride)])
        slots = np.arange(size)
        while True:
            ranks[self.items[slots]] = self.group_starts(slots)
            slots = self.tied
            if not len(slots):
                return ranks[:size]
            self.refine(ranks[self.items[slots] + step] + stride, 32)
            step *= 2

    def _still_tied(self, slots: np.ndarray) -> np.ndarray:
        return slots[~(self.opens[slots] & self.opens[slots + 1])]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The positions of all suffixes in sorted order, by prefix doubling."""
    order = _PartialOrder(symbols)
    order.ranks_by_doubling(1)
    return order.items


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """How many leading symbols each suffix shares with the one before it in the suffix array.

    Only pairs that cannot be extended to the left are compared; the others follow from them.
    Symbols must not be negative.
    """
    size = len(symbols)
    padded = np.append(symbols, -1)
    later, earlier = suffixes[1:], suffixes[:-1]
    maximal = (padded[later] == padded[earlier]) & (
        padded[later - 1] != padded[earlier - 1]
    )
    later, earlier = later[maximal], earlier[maximal]
    reach, matched = np.arange(size), 1
    while len(later):
        ahead = matched + np.arange(
            max(min(matched, _MAX_COMPARISONS // len(later)), 1)
        )
        equal = padded.take(later[:, None] + ahead, mode="clip") == padded.take(
            earlier[:, None] + ahead, mode="clip"
        )
        ended = ~equal.all(axis=1)
        reach[later[ended]] += matched + equal[ended].argmin(axis=1)
        later = later[~ended]
        earlier = earlier[~ended]
        matched = matched + len(ahead)
    return np.maximum.accumulate(reach)[suffixes] - suffixes


class BlockwiseSorter:
    """Sorts suffixes of a byte string one bucket at a time, with a difference cover (Kärkkäinen 2007).

    Only the suffixes whose position modulo `PERIOD` is in `COVER` are ranked up front. Any two
    suffixes reach that sample after the same number of bytes, fewer than `PERIOD`. So a tie that
    outlasts `PERIOD` bytes is decided by two stored ranks, however long it would go on.
    """

    def __init__(self, data: np.ndarray):
        self._words = uint64_windows(data, 3 * PERIOD)
        periods = np.arange(len(data) // PERIOD + 2) * PERIOD
        self._sample_ranks = self._by_heads(
            (periods[:, None] + DIFFERENCE_COVER).ravel()
        ).ranks_by_doubling(len(DIFFERENCE_COVER))
        remainders = np.arange(PERIOD)
        sampled = np.isin((remainders[:, None] + remainders) % PERIOD, DIFFERENCE_COVER)
        self._shifts = (sampled[:, None] & sampled[None]).argmax(axis=2)
        self._places = np.searchsorted(DIFFERENCE_COVER, remainders)

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """The suffixes at `positions` in sorted order, as consecutive buckets of about `bucket_size`."""
        heads = self._words[positions].astype(np.uint64)
        step = max(bucket_size // 64, 1)
        splitters = np.unique(np.sort(heads[::step])[:: bucket_size // step])[1:]
        numbers = np.searchsorted(splitters, heads, "right").astype(np.int32)
        del heads
        for number in range(len(splitters) + 1):
            yield self._sorted(positions[numbers == number])

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """The indices of the pairs of suffixes that begin with the same `length` bytes."""
        pairs = np.arange(len(left))
        for depth in range(0, length, 8):
            unused_bits = 8 * max(depth + 8 - length, 0)
            same = (
                self._words[left + depth] ^ self._words[right + depth]
            ) >> unused_bits == 0
            pairs = pairs[same]
            left = left[same]
            right = right[same]
        return pairs

    def _by_heads(self, positions: np.ndarray) -> _PartialOrder:
        """Radix-sort suffixes by their first `PERIOD` bytes or a few more."""
        order = _PartialOrder(self._words[positions].astype(np.uint64))
        width = (63 - len(positions).bit_length()) // 8
        for depth in range(8, PERIOD, width):
            order.refine(
                self._words[positions[order.items[order.tied]] + depth]
                >> (64 - 8 * width),
                8 * width,
            )
        return order

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by heads, then quicksort all groups of ties at once, comparing by sample ranks."""
        order = self._by_heads(positions)
        while len(order.tied):
            members = positions[order.items[order.tied]]
            firsts = np.flatnonzero(order.opens[order.tied])
            sizes = np.diff(firsts, append=len(members))
            pivots = np.repeat(members[firsts + sizes // 2], sizes)
            shifts = self._shifts[members % PERIOD, pivots % PERIOD]
            order.refine(
                np.sign(self._rank(members + shifts) - self._rank(pivots + shifts)) + 1,
                2,
            )
        return positions[order.items]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return self._sample_ranks[
            periods * len(DIFFERENCE_COVER) + self._places[remainders]
        ]
