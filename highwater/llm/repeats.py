"""Find duplicate windows across a corpus without shuffling each window individually.

A window's *anchor* is its minimizer: the minimum hash of its short substrings. Identical windows have the same anchor,
and adjacent windows usually do too. A run of windows with one anchor is therefore shuffled as a single *segment* of text
(the `piece` column), and all copies of a window land in the shard for its anchor, where they are compared exactly.

Duplicate segments are aggregated into one row with a count before the shuffle. Only a unique segment
can contain a unique window, so each shard emits just the unique windows, keyed by their source block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.llm.arrays import (
    TILE_SIZE,
    sizes_to_offsets,
    changes,
    span_mask,
    doubling_steps,
    rolling_hashes,
    find_runs,
)
from highwater.runtime import (
    ScratchStorage,
    clean_up_shuffle_files,
    durable,
    get_shuffle_partitions,
)

SHARD_BYTES = 4 << 20
SEGMENTS_SCHEMA = "anchor long, piece binary, start long, windows int"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_POSITION_MASK = np.uint64((1 << 24) - 1)
_SHARDS_PER_TASK = 4
# An anchor is split as a hot key if its distinct segments would exceed this fraction of a shard.
_HOT_KEY_FRACTION = 0.5


def find_anchor_runs(
    symbols: np.ndarray, window_mask: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor of each run of windows in `window_mask` that share an anchor position."""
    ngram_size = math.ceil(window / 5)
    boundaries = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for tile_start in range(0, len(symbols) - window + 1, TILE_SIZE):
        hashes = rolling_hashes(
            symbols[tile_start : tile_start + TILE_SIZE + window - 1], ngram_size
        )
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in doubling_steps(window - ngram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_indices = np.flatnonzero(changes(minimizers))
        positions = (minimizers[change_indices] & _POSITION_MASK).astype(np.int64)
        is_new = tile_start + positions != prev_position
        boundaries.append(tile_start + change_indices[is_new])
        anchors.append(hashes[positions[is_new]])
        prev_position = tile_start + positions[-1]
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors).view(np.int64)
    starts, ends = find_runs(window_mask, boundaries)
    return starts, ends, anchors[np.searchsorted(boundaries, starts, "right") - 1]


def merge_adjacent_runs(
    starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent runs with equal anchors, which occur in periodic text, into runs shorter than `2 * window`."""
    is_run_start = changes(anchors)
    is_run_start[1:] |= starts[1:] != ends[:-1]
    is_run_start |= changes(
        (starts - np.maximum.accumulate(starts * is_run_start)) // window
    )
    return starts[is_run_start], ends[np.roll(is_run_start, -1)], anchors[is_run_start]


def find_duplicate_windows(
    segments: DataFrame,
    flag_duplicates: Callable[[pa.Array], np.ndarray],
    window_expr: str,
    shard_bytes: int,
) -> DataFrame:
    """Return each block's candidate and unique window ranges, from which `build_removal_mask` derives the duplicates.

    `segments` has the `SEGMENTS_SCHEMA` columns plus `block`, and must cover every window that occurs more than once.
    `flag_duplicates` takes a shard's segments and returns, for each of their windows, whether it equals another.
    `window_expr` is a SQL expression that extracts the window at `offset` from `piece`.
    """
    spark = segments.sparkSession
    with ScratchStorage("zstd") as scratch:
        segments = scratch.keep(
            segments.selectExpr(
                "*", "xxhash64(piece) AS digest", "length(piece) AS size"
            )
        )
        clean_up_shuffle_files(spark)
        loads = (
            segments.select("anchor", "digest", "size")
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("load"))
        )
        hot_keys = scratch.keep(
            loads.filter(F.col("load") > _HOT_KEY_FRACTION * shard_bytes).selectExpr(
                "anchor", "true AS hot"
            )
        )
        deduped = _count_segment_copies(segments.selectExpr("*", "1L AS copies")).join(
            hot_keys, "anchor", "left"
        )
        deduped = scratch.keep(deduped)
        clean_up_shuffle_files(spark)
        routed = (
            deduped.filter("hot IS NULL")
            .drop("hot")
            .unionByName(_split_into_windows(deduped.filter("hot"), window_expr))
        )
        unique_windows = _group_by_shard(routed, deduped, shard_bytes).applyInArrow(
            lambda shard: _find_unique_windows(shard, flag_duplicates),
            "block long, start long, windows int",
        )
        candidates = segments.selectExpr("block", "start", "windows", "false AS lone")
        return durable(
            candidates.unionByName(unique_windows.selectExpr("*", "true AS lone"))
        )


def build_removal_mask(size: int, window_ranges: pa.Table, window: int) -> np.ndarray:
    """Return a mask over a block's `size` symbols that marks those covered by a duplicate window."""
    starts = window_ranges["start"].to_numpy()
    is_unique = window_ranges["lone"].to_numpy()
    ends = starts + window_ranges["windows"].to_numpy()
    is_duplicate = span_mask(size, starts[~is_unique], ends[~is_unique]) & ~span_mask(
        size, starts[is_unique], ends[is_unique]
    )
    starts, ends = find_runs(is_duplicate, starts[:0])
    return span_mask(size, starts, ends + window - 1)


def spans_by_text(removal_mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal spans of removed symbols in each text, relative to its start and end-exclusive."""
    starts, ends = find_runs(removal_mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)


def _count_segment_copies(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment with its count. `block` and `start` are only meaningful when `copies` is 1."""
    location_cols = [F.min(name).alias(name) for name in ("block", "start")]
    return segments.groupBy("anchor", "piece", "windows").agg(
        F.sum("copies").alias("copies"), *location_cols
    )


def _split_into_windows(segments: DataFrame, window_expr: str) -> DataFrame:
    """Explode segments into individual windows, each keyed by a hash of its full content.

    This avoids skew at the boundaries of a very common passage, where segments share an anchor but are all distinct.
    """
    exploded = segments.selectExpr("*", "explode(sequence(0, windows - 1)) AS offset")
    windows = exploded.selectExpr(
        f"{window_expr} AS piece",
        "1 AS windows",
        "copies",
        "block",
        "start + offset AS start",
    )
    return _count_segment_copies(windows.withColumn("anchor", F.xxhash64("piece")))


def _group_by_shard(routed: DataFrame, deduped: DataFrame, shard_bytes: int):
    total_bytes = (
        deduped.selectExpr("sum(bigint(length(piece)) * IF(hot, windows, 1))").first()[
            0
        ]
        or 0
    )
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        _SHARDS_PER_TASK * get_shuffle_partitions(routed.sparkSession),
    )
    sharded = routed.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
    )
    return sharded.repartition(num_shards // _SHARDS_PER_TASK, "shard").groupBy("shard")


def _find_unique_windows(
    shard: pa.Table, flag_duplicates: Callable[[pa.Array], np.ndarray]
) -> pa.Table:
    window_counts = shard["windows"].to_numpy()
    offsets = sizes_to_offsets(window_counts)
    is_unique = ~flag_duplicates(shard["piece"].combine_chunks()) & np.repeat(
        shard["copies"].to_numpy() == 1, window_counts
    )
    starts, ends = find_runs(is_unique, offsets)
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "block": shard["block"].take(segment_indices),
            "start": shard["start"].to_numpy()[segment_indices]
            + starts
            - offsets[segment_indices],
            "windows": (ends - starts).astype(np.int32),
        }
    )
