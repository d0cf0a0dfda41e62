"""Word-level exact substring deduplication, with a count-min sketch as a prefilter."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from highwater.llm import arrays, repeats
from highwater.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from highwater.llm.count_min import SKETCH_PARTS_SCHEMA, CountMinSketch

WINDOW_WORDS = 35

# Only used to size the sketch, so it affects performance but never results.
_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    sketch_depth: int = 2,
    cells_per_window: float = 16,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = repeats.SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    The first pass counts all windows in a count-min sketch, which never underestimates. The second
    pass groups windows with an estimated count of at least two by their actual words, so hash
    collisions cannot affect the result. With the defaults, about 0.4% of unique windows reach it.

    Adds `n_words`, `n_removed`, `removed` (end-exclusive spans of word positions) and `kept_text`
    (the remaining words, joined by single spaces). All occurrences are removed, including the first.
    Duplicate rows count as repeats. Null, empty or short texts have no windows, so nothing is removed
    from them. Other columns pass through unless their names collide with these four.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    width = cells_per_window * blocks.total_bytes() / _TYPICAL_WORD_BYTES
    sketch = CountMinSketch.sized(
        width, sketch_depth, docs.sparkSession.sparkContext.defaultParallelism
    )
    estimates_df = sketch.merge(
        blocks.map(partial(_sketch_block, sketch, window), SKETCH_PARTS_SCHEMA)
    )
    segments_df = blocks.map_with(
        estimates_df,
        partial(_extract_candidate_segments, sketch, window),
        repeats.SEGMENTS_SCHEMA,
    )
    window_expr = f"binary(substring_index(substring_index(string(piece), ' ', offset + {window}), ' ', -{window}))"
    duplicates_df = repeats.find_duplicate_windows(
        segments_df, partial(_find_repeated_windows, window), window_expr, shard_bytes
    )
    result_schema = f"n_words long, n_removed long, removed {repeats.SPANS_SCHEMA}, kept_text string"
    return blocks.annotate(
        duplicates_df, partial(_deduplicate_block, window), result_schema
    )


def _sketch_block(sketch: CountMinSketch, window: int, texts: pa.Array) -> Columns:
    words, offsets = arrays.split_words(texts)
    starts = np.flatnonzero(arrays.window_start_mask(offsets, window))
    return sketch.parts(arrays.rolling_hashes(_hash_words(words), window)[starts])


def _extract_candidate_segments(
    sketch: CountMinSketch, window: int, texts: pa.Array, answers: pa.Table
) -> Columns:
    words, offsets = arrays.split_words(texts)
    word_hashes = _hash_words(words)
    is_candidate = arrays.window_start_mask(offsets, window)
    positions = np.flatnonzero(is_candidate)
    is_candidate[positions] = sketch.estimated_twice(
        arrays.rolling_hashes(word_hashes, window)[positions], answers
    )
    starts, ends, anchors = repeats.merge_adjacent_runs(
        *repeats.find_anchor_runs(word_hashes, is_candidate, window), window
    )
    lengths = ends - starts + window - 1
    segments = _join_words(
        words.take(arrays.expand_ranges(starts, lengths)),
        arrays.sizes_to_offsets(lengths),
    )
    return {
        "anchor": anchors,
        "piece": segments,
        "start": starts,
        "windows": ends - starts,
    }


def _find_repeated_windows(window: int, pieces: pa.Array) -> np.ndarray:
    """Return a mask of repeated windows, using prefix doubling to give each distinct window a unique ID."""
    words, offsets = arrays.split_words(pieces.view(pa.string()))
    ids = arrays.factorize(words)
    for step in arrays.doubling_steps(window):
        ids = arrays.factorize(ids[:-step] << 32 | ids[step:])
    ids = ids[np.flatnonzero(arrays.window_start_mask(offsets, window))]
    return np.bincount(ids)[ids] > 1


def _deduplicate_block(window: int, texts: pa.Array, notes: pa.Table) -> Columns:
    words, offsets = arrays.split_words(texts)
    removal_mask = repeats.build_removal_mask(len(words), notes, window)
    return {
        "n_words": np.diff(offsets),
        "n_removed": arrays.segment_sums(removal_mask, offsets),
        "removed": repeats.spans_by_text(removal_mask, offsets),
        "kept_text": _join_words(
            words.filter(~removal_mask), arrays.sizes_to_offsets(~removal_mask)[offsets]
        ),
    }


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word by mixing its 8-byte chunks and summing them, weighted by position."""
    data, offsets = arrays.flatten_bytes(words)
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_indices = arrays.expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * chunk_indices
    excess_bytes = np.maximum(starts + 8 - np.repeat(offsets[1:], chunk_counts), 0)
    chunks = arrays.uint64_windows(data, 0)[starts] >> (8 * excess_bytes).view(
        np.uint64
    )
    return np.add.reduceat(
        arrays.mix64(chunks) * (2 * chunk_indices + 1).view(np.uint64),
        arrays.sizes_to_offsets(chunk_counts)[:-1],
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )
