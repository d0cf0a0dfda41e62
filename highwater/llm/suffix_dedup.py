"""Byte-level exact substring deduplication using blockwise suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.llm import arrays, repeats
from highwater.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from highwater.llm.suffixes import BUCKET_SUFFIXES, BlockwiseSorter

MIN_REPEAT_BYTES = 200


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = repeats.SHARD_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once, within or across documents.

    Suffixes are partitioned by the anchor of their first `length` bytes, so those with the same
    prefix land in the same shard. A suffix whose anchor is unique in the corpus cannot match and is
    not shuffled. Each shard builds its suffix array with a difference cover, `bucket_suffixes` at a
    time, and adjacent entries with a common prefix of `length` bytes are duplicates. Matches never
    cross document boundaries.

    Adds `n_bytes`, `n_removed`, `removed` (maximal end-exclusive spans of removed bytes) and
    `kept_bytes`, which is binary because a span may split a multi-byte character. All occurrences are
    removed, including the first and overlapping ones. Duplicate rows count as repeats. Nothing is
    removed from null, empty or short texts. Other columns pass through unless their names collide
    with these four.
    """
    if length < 1:
        raise ValueError("A repeat needs at least one byte")
    blocks = DocumentBlocks(docs, block_bytes)
    block_counts_df = blocks.map(
        partial(_count_anchors, length), "anchor long, uses long"
    )
    total_counts_df = block_counts_df.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.min("block").alias("block")
    )
    unique_anchors_df = total_counts_df.filter("uses = 1").select("block", "anchor")
    segments_df = blocks.map_with(
        unique_anchors_df,
        partial(_extract_candidate_segments, length),
        repeats.SEGMENTS_SCHEMA,
    )
    find_repeats = partial(_find_repeated_suffixes, length, bucket_suffixes)
    duplicates_df = repeats.find_duplicate_windows(
        segments_df,
        find_repeats,
        f"substring(piece, offset + 1, {length})",
        shard_bytes,
    )
    result_schema = f"n_bytes long, n_removed long, removed {repeats.SPANS_SCHEMA}, kept_bytes binary"
    return blocks.annotate(
        duplicates_df, partial(_deduplicate_block, length), result_schema
    )


def _count_anchors(length: int, texts: pa.Array) -> Columns:
    data, offsets = arrays.flatten_bytes(texts)
    _, _, anchors = repeats.find_anchor_runs(
        data, arrays.window_start_mask(offsets, length), length
    )
    return dict(zip(("anchor", "uses"), np.unique(anchors, return_counts=True)))


def _extract_candidate_segments(
    length: int, texts: pa.Array, lone: pa.Table
) -> Columns:
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends, anchors = repeats.find_anchor_runs(
        data, arrays.window_start_mask(offsets, length), length
    )
    is_candidate = ~np.isin(anchors, lone["anchor"].to_numpy())
    starts, ends, anchors = repeats.merge_adjacent_runs(
        starts[is_candidate], ends[is_candidate], anchors[is_candidate], length
    )
    content = data.tobytes()
    segments = [
        content[start : end + length - 1]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "anchor": anchors,
        "piece": segments,
        "start": starts,
        "windows": ends - starts,
    }


def _find_repeated_suffixes(
    length: int, bucket_suffixes: int, pieces: pa.Array
) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(pieces)
    positions = np.flatnonzero(arrays.window_start_mask(offsets, length))
    sorter = BlockwiseSorter(data)
    is_repeated = np.zeros(len(data), bool)
    prev_suffix = positions[:0]
    for bucket in sorter.buckets(positions, bucket_suffixes):
        sorted_suffixes = np.concatenate([prev_suffix, bucket])
        matches = sorter.agree(sorted_suffixes[:-1], sorted_suffixes[1:], length)
        is_repeated[sorted_suffixes[matches]] = is_repeated[
            sorted_suffixes[matches + 1]
        ] = True
        prev_suffix = sorted_suffixes[-1:]
    return is_repeated[positions]


def _deduplicate_block(length: int, texts: pa.Array, notes: pa.Table) -> Columns:
    data, offsets = arrays.flatten_bytes(texts)
    removal_mask = repeats.build_removal_mask(len(data), notes, length)
    kept_bytes = [
        data[start:end][~removal_mask[start:end]].tobytes()
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(offsets) - [len(content) for content in kept_bytes],
        "removed": repeats.spans_by_text(removal_mask, offsets),
        "kept_bytes": kept_bytes,
    }
