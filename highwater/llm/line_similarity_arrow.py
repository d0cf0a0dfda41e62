"""Signatures and outlines of lines in numpy, where they cost far less than in SQL functions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.functions.matrices import as_lists
from highwater.llm import arrays
from highwater.llm.line_similarity import BITMAP_WORDS, LineSimilarity

_BATCH_CHARS = 1 << 17
# Sorting keys hold a line's number above this many bits of a shingle's hash.
_HASH_BITS = 44


@dataclass(frozen=True)
class ArrowLineSimilarity(LineSimilarity):
    """The same similarity and recall as `LineSimilarity`, with the work on single lines done on Arrow batches."""

    def band_keys(self, lines: DataFrame) -> DataFrame:
        def of_batch(texts: pa.Array) -> pa.Array:
            portions = arrays.iter_text_batches(texts, _BATCH_CHARS)
            return as_lists(
                np.concatenate(
                    [self._keys(portion.to_pylist()) for portion in portions]
                )
            )

        return lines.select(
            "id", F.arrow_udf(of_batch, "array<long>")("line").alias("buckets")
        )

    def with_outlines(self, lines: DataFrame) -> DataFrame:
        def of_batch(texts: pa.Array) -> pa.Array:
            portions = arrays.iter_text_batches(texts, _BATCH_CHARS)
            return pa.concat_arrays(
                [self._outlines(portion.to_pylist()) for portion in portions]
            )

        outline = F.arrow_udf(of_batch, "struct<size: int, words: array<long>>")
        return lines.select("id", "line", outline("line").alias("outline"))

    def _hashes(self, lines: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all shingles, line after line, and how many each line has."""
        padded = [line.ljust(self.shingle_chars, "\n") for line in lines]
        sizes = np.array([len(line) for line in padded])
        hashes = arrays.rolling_hashes(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
            self.shingle_chars,
        )
        whole = arrays.window_start_mask(
            arrays.sizes_to_offsets(sizes), self.shingle_chars
        )
        return hashes[whole[: len(hashes)]], sizes - self.shingle_chars + 1

    def _keys(self, lines: list[str]) -> np.ndarray:
        """A `lines x bands` matrix. Multiplying by an odd number permutes the 32-bit hashes of the shingles."""
        hashes, counts = self._hashes(lines)
        hashes, firsts = hashes.astype(np.uint32), arrays.sizes_to_offsets(counts)[:-1]
        factors = (
            arrays.mix64(
                np.arange(1, self.rows * self.bands + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minima = np.array(
            [np.minimum.reduceat(hashes * factor, firsts) for factor in factors]
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for row in minima.reshape(self.rows, self.bands, -1):
            keys = arrays.mix64(keys ^ row)
        return keys.view(np.int64).T

    def _outlines(self, lines: list[str]) -> pa.StructArray:
        hashes, counts = self._hashes(lines)
        numbers = np.repeat(np.arange(len(lines)) << _HASH_BITS, counts)
        keys = np.sort(numbers | (hashes >> (64 - _HASH_BITS)).view(np.int64))
        distinct = keys[arrays.changes(keys)]
        width = 64 * BITMAP_WORDS
        owners = distinct >> _HASH_BITS
        flips = np.bincount(
            owners * width + distinct % width, minlength=len(lines) * width
        )
        words = (
            np.packbits(flips.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(-1, BITMAP_WORDS)
        )
        sizes = pa.array(np.bincount(owners), pa.int32())
        return pa.StructArray.from_arrays([sizes, as_lists(words)], ["size", "words"])
