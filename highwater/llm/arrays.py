"""NumPy and Arrow helpers for vectorized text processing within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Symbols per tile, small enough for repeated passes to stay in the CPU cache.
TILE_SIZE = 1 << 15

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray, padding: int) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, plus `padding` zero windows at the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding `target_size` by at most its last item."""
    starts = np.flatnonzero(
        changes(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_batches(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, about `target_bytes` each. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[batch]
        for batch in batch_slices(pc.binary_length(texts).to_numpy() + 1, target_bytes)
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first is always True."""
    return np.concatenate([np.ones(len(values[:1]), bool), values[1:] != values[:-1]])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any span. Spans may overlap."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the positions where a window can start without crossing a text boundary."""
    return span_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1])
    )


def find_runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True in `mask`, split at `breaks`."""
    padded = np.concatenate([[False], mask, [False]])
    is_edge = padded[1:] != padded[:-1]
    is_edge[breaks] = True
    edges = np.flatnonzero(is_edge)
    return edges[padded[edges + 1]], edges[padded[edges]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one symbol to `width` symbols by prefix doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        yield step
        span += step


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every window of `width` symbols."""
    hashes = np.empty(max(len(symbols) - width + 1, 0), np.uint64)
    steps = [
        (step, np.uint64(pow(_GOLDEN, 1 << level, 1 << 64)))
        for level, step in enumerate(doubling_steps(width))
    ]
    for start in range(0, len(hashes), TILE_SIZE):
        tile = symbols[start : start + TILE_SIZE + width - 1].astype(np.uint64)
        for step, multiplier in steps:
            tile = tile[:-step] * multiplier + tile[step:]
        hashes[start : start + TILE_SIZE] = mix64(tile)
    return hashes


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes starting at 0, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
