"""Deterministic samples, holdout splits and folds with exact sizes.

Rows are ranked by a hash of their unique key. Selecting the k lowest hashes in a stratum requires
only the k-th hash. That cutoff is found from hash prefix counts, after which assignment is a
per-row comparison: the data is never sorted or shuffled, however large a stratum is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.domain import SEED
from highwater.functions.draws import sampling_hash
from highwater.functions.sql import map_lookup, text, sum_exprs

HOLDOUT_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5

_HASH_DIGITS = 32
_DIGITS_PER_PASS = 2
_SMALL_SAMPLE_SIZE = 4096


class _RankSearch(NamedTuple):
    """Search state: the target hash has the 1-based `rank` among the `size` hashes that start with `prefix`."""

    prefix: str
    rank: int
    size: int


def simple_random_sample(
    df: DataFrame, key: str, size: int, seed: int | str = SEED
) -> DataFrame:
    """Sample without replacement by taking the `size` rows with the lowest hashes. Small samples need only one scan."""
    if size <= _SMALL_SAMPLE_SIZE:
        return df.orderBy(F.expr(sampling_hash(key, seed))).limit(size)
    split_df = _with_stratified_part(
        df, key, "'all'", seed, lambda num_rows: [min(size, num_rows)]
    )
    return split_df.filter("_part = 0").drop("_part")


def with_holdout(
    df: DataFrame,
    key: str,
    stratum_expr: str,
    fraction: Fraction | float = HOLDOUT_FRACTION,
    seed: int | str = f"holdout{SEED}",
) -> DataFrame:
    """Append `holdout`, true for `fraction` of each stratum's rows, rounded half up."""

    def get_cutoff_ranks(size: int) -> list[int]:
        return [math.floor(size * Fraction(str(fraction)) + Fraction(1, 2))]

    return _with_stratified_part(
        df, key, stratum_expr, seed, get_cutoff_ranks
    ).selectExpr("* EXCEPT (_part)", "_part = 0 AS holdout")


def with_folds(
    df: DataFrame,
    key: str,
    stratum_expr: str,
    num_folds: int = NUM_FOLDS,
    seed: int | str = f"fold{SEED}",
) -> DataFrame:
    """Append a 0-based `fold` index. Within each stratum, fold sizes differ by at most one."""

    def get_cutoff_ranks(size: int) -> list[int]:
        return [size * fold // num_folds for fold in range(1, num_folds)]

    return _with_stratified_part(
        df, key, stratum_expr, seed, get_cutoff_ranks
    ).withColumnRenamed("_part", "fold")


def _with_stratified_part(
    df: DataFrame,
    key: str,
    stratum_expr: str,
    seed: int | str,
    get_cutoff_ranks: Callable[[int], Sequence[int]],
) -> DataFrame:
    """Append `_part`, splitting each stratum in hash order after the ranks `get_cutoff_ranks(size)`.

    The number of strata must be small.
    """
    hashed_df = df.selectExpr(
        "*",
        f"string({stratum_expr}) AS _stratum",
        f"{sampling_hash(key, seed)} AS _ticket",
    )
    cutoffs = _find_hash_cutoffs(hashed_df, get_cutoff_ranks)
    above_cutoff_exprs = (
        f"int(_ticket > {map_lookup(dict(zip(cutoffs, map(text, cutoff_hashes))), '_stratum')})"
        for cutoff_hashes in zip(*cutoffs.values())
    )
    return hashed_df.selectExpr(
        "* EXCEPT (_stratum, _ticket)", f"{sum_exprs(above_cutoff_exprs)} AS _part"
    )


def _find_hash_cutoffs(
    hashed_df: DataFrame, get_cutoff_ranks: Callable[[int], Sequence[int]]
) -> dict[str, list[str]]:
    """Find the hashes at the cutoff ranks by radix selection. Each pass counts 256 prefixes per rank."""
    prefix_length = _DIGITS_PER_PASS
    counts = _count_hash_prefixes(
        hashed_df.filter("_stratum IS NOT NULL"), prefix_length
    )
    searches = {}
    for stratum, prefix_counts in counts.items():
        size = sum(prefix_counts.values())
        searches[stratum] = [
            _narrow_search(_RankSearch("", rank, size), prefix_counts)
            for rank in get_cutoff_ranks(size)
        ]
    while prefix_length < _HASH_DIGITS:
        pending = [
            (stratum, search)
            for stratum in searches
            for search in searches[stratum]
            if search.rank
        ]
        if not pending:
            break
        target_prefixes = ", ".join(
            text(search.prefix + stratum) for stratum, search in pending
        )
        candidates_df = hashed_df.filter(
            f"concat(left(_ticket, {prefix_length}), _stratum) IN ({target_prefixes})"
        )
        too_large_to_collect = any(
            search.size > _SMALL_SAMPLE_SIZE for _, search in pending
        )
        prefix_length = (
            prefix_length + _DIGITS_PER_PASS if too_large_to_collect else _HASH_DIGITS
        )
        counts = _count_hash_prefixes(candidates_df, prefix_length)
        searches = {
            stratum: [
                _narrow_search(search, counts[stratum]) for search in stratum_searches
            ]
            for stratum, stratum_searches in searches.items()
        }
    return {
        stratum: [search.prefix for search in stratum_searches]
        for stratum, stratum_searches in searches.items()
    }


def _count_hash_prefixes(
    hashed_df: DataFrame, prefix_length: int
) -> dict[str, dict[str, int]]:
    prefixes_df = hashed_df.selectExpr(
        "_stratum", f"left(_ticket, {prefix_length}) AS prefix"
    )
    counts = defaultdict(dict)
    for stratum, prefix, count in sorted(
        prefixes_df.groupBy("_stratum", "prefix").count().collect()
    ):
        counts[stratum][prefix] = count
    return counts


def _narrow_search(search: _RankSearch, prefix_counts: dict[str, int]) -> _RankSearch:
    """Narrow the search to the longer prefix that contains the target rank. Rank 0 keeps the empty cutoff."""
    rank = search.rank
    for prefix, count in prefix_counts.items():
        if rank and prefix.startswith(search.prefix):
            if rank <= count:
                return _RankSearch(prefix, rank, count)
            rank -= count
    return search
