"""A count-min sketch that scales with its input and is sharded so that no machine holds all of it.

Each input block builds a sparse partial sketch of the cells it touches, with counts saturating
at two. Spark shuffles the partial sketches by shard and sums them. Each block then receives one
bit per touched cell, indicating whether the merged count reached two. Nothing is broadcast or
collected, and each item costs under two bytes of shuffle per sketch row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from highwater.llm.arrays import changes, mix64
from highwater.llm.blocks import Columns

SKETCH_PARTS_SCHEMA = "shard long, first long, cells binary"

_MIN_SHARD_CELLS = 1 << 10
_MAX_SHARD_CELLS = 1 << 26


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: `depth` rows, each split into `row_shards` shards of `shard_cells` counters."""

    depth: int
    row_shards: int
    shard_cells: int

    @classmethod
    def sized(cls, width: float, depth: int, tasks: int) -> CountMinSketch:
        """Create a sketch with about `width` counters per row and enough shards for `tasks` parallel tasks."""
        shard_cells = min(
            max(math.ceil(width / tasks), _MIN_SHARD_CELLS), _MAX_SHARD_CELLS
        )
        return cls(depth, max(math.ceil(width / shard_cells), 1), shard_cells)

    def parts(self, hashes: np.ndarray) -> Columns:
        """Build a block's partial sketch, with one `SKETCH_PARTS_SCHEMA` row per shard that its items touch."""
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        shards, offsets = np.divmod(cells, self.shard_cells)
        is_shard_start = changes(shards)
        deltas = np.where(is_shard_start, offsets, np.diff(offsets, prepend=0))
        entries = (2 * deltas + (counts > 1)).astype("<u4")
        shard_starts = np.flatnonzero(is_shard_start)
        compressor = zstandard.ZstdCompressor(1)
        compressed = [
            compressor.compress(_to_byte_planes(part))
            for part in np.split(entries, shard_starts)[1:]
        ]
        return {
            "shard": shards[shard_starts],
            "first": shard_starts,
            "cells": compressed,
        }

    def merge(self, parts_df: DataFrame) -> DataFrame:
        """Sum the partial sketches and return, for each block, bitmaps of its cells with a count of at least two."""
        shards = parts_df.repartition(self.depth * self.row_shards, "shard").groupBy(
            "shard"
        )
        return shards.applyInArrow(
            lambda shard: self._merge_shard(shard),
            "block long, first long, twice binary",
        )

    def estimated_twice(self, hashes: np.ndarray, bitmaps: pa.Table) -> np.ndarray:
        """Return a mask of a block's items counted at least twice in every row. There are no false negatives."""
        cells, inverse = np.unique(self._cells(hashes), return_inverse=True)
        is_repeated = np.zeros(len(cells) + 8, bool)
        for start, bits in zip(
            bitmaps["first"].to_pylist(), bitmaps["twice"].to_pylist()
        ):
            is_repeated[start : start + 8 * len(bits)] |= np.unpackbits(
                np.frombuffer(bits, np.uint8)
            ).view(bool)
        return is_repeated[inverse].reshape(self.depth, len(hashes)).all(axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        width = self.row_shards * self.shard_cells
        row_cells = [
            (mix64(hashes + row) % width).view(np.int64) + row * width
            for row in range(self.depth)
        ]
        return np.concatenate(row_cells)

    def _merge_shard(self, parts: pa.Table) -> pa.Table:
        counters = np.zeros(self.shard_cells, np.uint8)
        decompressor = zstandard.ZstdDecompressor()
        offsets_by_part = []
        for part in parts["cells"].to_pylist():
            entries = _from_byte_planes(decompressor.decompress(part))
            offsets = np.cumsum(entries >> 1, dtype=np.int64)
            counters[offsets] = np.minimum(counters[offsets] + 1 + (entries & 1), 2)
            offsets_by_part.append(offsets)
        bitmaps = [
            np.packbits(counters[offsets] > 1).tobytes() for offsets in offsets_by_part
        ]
        return parts.select(["block", "first"]).append_column(
            "twice", pa.array(bitmaps, pa.binary())
        )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group the bytes of 32-bit values by significance, lowest first, so that small values compress well."""
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
