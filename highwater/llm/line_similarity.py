"""Shingle-based line similarity and MinHash LSH, using only Spark SQL functions."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame

from highwater.functions.sql import aggregate, array, number

# Lines are shingled as UTF-32, whose fixed width allows indexing a character without scanning the line.
_CHAR_BYTES = 4
# Size of a line's shingle bitmap, in 64-bit words.
BITMAP_WORDS = 32
# Donor bins tried in generated code for an empty bin, before the much slower search over all bins.
_FAST_PATH_DONORS = 3


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are similar if the Jaccard similarity of their `shingle_chars`-character shingles reaches `threshold`.

    Two lines are a candidate pair if they match in any of `bands` LSH bands of `rows` MinHash values.
    With the defaults, recall is about 99.5% at the threshold and nearly 100% at 0.9. A line shorter
    than a shingle matches only its exact duplicates.

    Substituting one character mid-line changes `shingle_chars` shingles. With the defaults, that puts
    lines of under 79 characters below the threshold, unless their shingles repeat.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and min(self.shingle_chars, self.bands, self.rows) >= 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles, bands and rows cannot be empty"
            )

    def band_keys(self, lines_df: DataFrame) -> DataFrame:
        """Return each line's `id` and LSH `buckets`, one per band. Input bucketed by `part` avoids a shuffle.

        The signature is a one-permutation MinHash: each shingle is hashed once into a bin, and each bin
        keeps its minimum hash. Empty bins are densified from the first non-empty bin in a per-bin random
        order (Shrivastava 2017), so two lines match in a bin with probability equal to their similarity.
        """
        num_bins = self.bands * self.rows

        def densify_bin(bin_index: int) -> str:
            probe_order = [
                bin_index,
                *(
                    other
                    for other in random.Random(bin_index).sample(
                        range(num_bins), num_bins
                    )
                    if other != bin_index
                ),
            ]
            fallback_donor = f"filter({array(map(str, probe_order))}, donor -> bins[donor] IS NOT NULL)[0]"
            return f"coalesce({', '.join(f'bins[{donor}]' for donor in [*probe_order[: 1 + _FAST_PATH_DONORS], fallback_donor])})"

        def hash_band(band: int) -> str:
            return f"xxhash64({band}, {', '.join(densify_bin(band * self.rows + row) for row in range(self.rows))})"

        encoded_df = lines_df.selectExpr(
            "part", "id", "encode(line, 'UTF-32') AS chars"
        )
        starts_df = encoded_df.selectExpr("*", f"explode({self._starts}) AS at")
        signatures_df = _aggregate_hash_bins(
            starts_df.selectExpr("part", "id", f"{self._hash} AS hash"),
            "min(hash)",
            num_bins,
        )
        return signatures_df.selectExpr(
            "id", f"{array(map(hash_band, range(self.bands)))} AS buckets"
        )

    def with_outlines(self, lines_df: DataFrame) -> DataFrame:
        """Return `id`, `line` and `outline`, a struct of the line's distinct shingle count and shingle bitmap.

        Each shingle toggles one bit, so shingles shared by two lines cancel out under XOR at any line length.
        """
        shingles_df = lines_df.selectExpr(
            "id", f"array_distinct({self._shingles('line')}) AS shingles"
        )
        # The arrays are never empty, but with a plain `explode` Spark would compute each one again to check.
        hashes_df = shingles_df.selectExpr(
            "id", "size(shingles) AS size", "explode_outer(shingles) AS hash"
        )
        bitmaps_df = _aggregate_hash_bins(
            hashes_df,
            "bit_xor(shiftleft(1L, int(shiftrightunsigned(hash, 58))))",
            BITMAP_WORDS,
        )
        outline_expr = "struct(size, transform(bins, bits -> coalesce(bits, 0L)) AS words) AS outline"
        return lines_df.join(bitmaps_df, "id").selectExpr("id", "line", outline_expr)

    def may_be_alike(self, left: str, right: str) -> str:
        """Build a cheap SQL prefilter on two `outline` structs that never rejects a similar pair.

        Each bit that differs between the bitmaps implies a shingle found in only one of the lines.
        """
        popcounts = f"zip_with({left}.words, {right}.words, (own, other) -> bit_count(own ^ other))"
        lower_bounds = [
            f"abs({left}.size - {right}.size)",
            f"aggregate({popcounts}, 0, (bits, more) -> bits + more)",
        ]
        max_difference = (
            f"double({left}.size) + {right}.size - 2 * {self._needed(left, right)}"
        )
        return " AND ".join(f"{bound} <= {max_difference}" for bound in lower_bounds)

    def alike(self, left: str, right: str) -> str:
        """Build the exact SQL similarity predicate for two sides of a join, each with `line` and `outline`."""
        outlines = f"{left}.outline", f"{right}.outline"
        overlap = f"size(array_intersect({self._shingles(f'{left}.line')}, {self._shingles(f'{right}.line')}))"
        return (
            f"{self.may_be_alike(*outlines)} AND {overlap} >= {self._needed(*outlines)}"
        )

    def _needed(self, left: str, right: str) -> str:
        """Build SQL for the minimum shingle overlap that two lines need, given their `outline` structs."""
        return f"({number(self.threshold / (1 + self.threshold))} * (double({left}.size) + {right}.size) - 1e-6D)"

    def _shingles(self, line: str) -> str:
        """Build SQL for the 64-bit hashes of a line's shingles."""
        hashes = f"transform({self._starts}, at -> {self._hash})"
        return f"transform(array(encode({line}, 'UTF-32')), chars -> {hashes})[0]"

    @property
    def _starts(self) -> str:
        """SQL for the starting byte position of each shingle in `chars`."""
        return f"sequence(1, greatest(length(chars) - {_CHAR_BYTES * self.shingle_chars - 1}, 1), {_CHAR_BYTES})"

    @property
    def _hash(self) -> str:
        """SQL for the hash of the shingle that starts at byte position `at` in `chars`."""
        return f"xxhash64(substring(chars, at, {_CHAR_BYTES * self.shingle_chars}))"


def _aggregate_hash_bins(
    hashes_df: DataFrame, agg_expr: str, num_bins: int
) -> DataFrame:
    """Group by the other columns, assign each `hash` to one of `bins` and aggregate per bin. Empty bins are null."""
    binned_df = hashes_df.selectExpr(
        "*", f"shiftright((hash & 65535) * {num_bins}, 16) AS bin"
    )
    bins_expr = array(
        f"{agg_expr} FILTER (WHERE bin = {bin_index})" for bin_index in range(num_bins)
    )
    return aggregate(binned_df, hashes_df.drop("hash").columns, {"bins": bins_expr})
