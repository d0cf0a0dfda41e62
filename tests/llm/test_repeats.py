"""Tests for word- and byte-level substring deduplication against brute-force window counts."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from highwater.llm.count_min import SKETCH_PARTS_SCHEMA, CountMinSketch
from highwater.llm.substring_dedup import remove_repeated_passages
from highwater.llm.suffix_dedup import remove_repeated_bytes
from highwater.llm.suffixes import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSorter,
    lcp_array,
    suffix_array,
)
from highwater.runtime import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_sorted,
    generate_text,
    split_words,
)

# Small enough to produce many blocks and shards, and to make the common passage's anchors hot keys.
SMALL_SIZE_OPTIONS = {"block_bytes": 4_000, "shard_bytes": 6_000}

repetitive_bytes = st.lists(
    st.tuples(st.binary(max_size=3), st.integers(1, 60)), max_size=6
).map(lambda parts: b"".join(part * count for part, count in parts) * 2)


def find_repeats_brute_force(sequences, window):
    counts = Counter(
        items[i : i + window]
        for items in sequences
        for i in range(len(items) - window + 1)
    )
    for items in sequences:
        removed = np.zeros(len(items), bool)
        for i in range(len(items) - window + 1):
            if counts[items[i : i + window]] > 1:
                removed[i : i + window] = True
        yield removed


def spans(removed):
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
        if is_removed
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


@pytest.mark.parametrize(
    "options",
    [
        {"window": 35},
        {"window": 35, "cells_per_window": 0.01} | SMALL_SIZE_OPTIONS,
        {"window": 2} | SMALL_SIZE_OPTIONS,
        {"window": 1},
    ],
)
def test_word_dedup_matches_brute_force(spark, options):
    rows = make_edge_case_rows()
    texts = [tuple(split_words(text)) for _, text in rows]
    actual = collect_sorted(remove_repeated_passages(documents(spark, rows), **options))
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row, words, removed in zip(
        actual, texts, find_repeats_brute_force(texts, options["window"])
    ):
        assert (row["n_words"], row["n_removed"], row["removed"]) == (
            len(words),
            removed.sum(),
            spans(removed),
        )
        assert row["kept_text"] == " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )


@pytest.mark.parametrize(
    "options",
    [
        {"length": 200},
        {"length": 200, "bucket_suffixes": 50} | SMALL_SIZE_OPTIONS,
        {"length": 13},
    ],
)
def test_byte_dedup_matches_brute_force(spark, options):
    rows = make_edge_case_rows()
    texts = [(text or "").encode() for _, text in rows]
    actual = collect_sorted(remove_repeated_bytes(documents(spark, rows), **options))
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row, content, removed in zip(
        actual, texts, find_repeats_brute_force(texts, options["length"])
    ):
        assert (row["n_bytes"], row["n_removed"], row["removed"]) == (
            len(content),
            removed.sum(),
            spans(removed),
        )
        assert row["kept_bytes"] == np.frombuffer(content, np.uint8)[~removed].tobytes()


def test_keeps_repeats_shorter_than_window(spark):
    texts = [
        f"{delimiter} {generate_text(size, size)} {delimiter}"
        for size in (34, 35)
        for delimiter in "AB"
    ]
    actual = collect_sorted(
        remove_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert [row["n_removed"] for row in actual] == [0, 0, 35, 35]


def test_byte_matches_may_overlap_but_never_cross_documents(spark):
    full_text = "".join(f"{n:03}," for n in range(75))
    texts = [full_text[:150], full_text[150:], full_text, "z" * 200, "y" * 201]
    actual = collect_sorted(
        remove_repeated_bytes(documents(spark, enumerate(texts), partitions=1))
    )
    assert [row["n_removed"] for row in actual] == [0, 0, 0, 0, 201]


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark):
    items = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    blocks = [
        items[:10_500],
        items[10_000:20_000],
        np.concatenate([items[20_000:], items[-300:]]),
    ]
    sketch = CountMinSketch.sized(16 * len(items), depth=2, tasks=4)
    parts = [
        (*part, n)
        for n, block in enumerate(blocks)
        for part in zip(*sketch.parts(block).values())
    ]
    merged = sketch.merge(
        create_small_df(spark, parts, f"{SKETCH_PARTS_SCHEMA}, block long")
    ).toArrow()
    merged_by_block = [
        merged.filter(merged["block"].to_numpy() == n) for n in range(len(blocks))
    ]
    estimated = np.concatenate(
        [sketch.estimated_twice(*pair) for pair in zip(blocks, merged_by_block)]
    )
    repeated = np.isin(
        np.concatenate(blocks), np.concatenate([items[10_000:10_500], items[-300:]])
    )
    assert estimated[repeated].all()
    assert estimated[~repeated].mean() < 0.006


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(1, 300))
def test_concatenated_buckets_equal_suffix_array(content, bucket_size):
    sorter = BlockwiseSorter(np.frombuffer(content, np.uint8))
    actual = np.concatenate([*sorter.buckets(np.arange(len(content)), bucket_size)])
    assert actual.tolist() == sorted(range(len(content)), key=lambda i: content[i:])


@settings(deadline=None, database=None)
@given(repetitive_bytes)
def test_prefix_doubling_builds_suffix_and_lcp_arrays(content):
    symbols = np.frombuffer(content, np.uint8).astype(np.int64)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == sorted(range(len(content)), key=lambda i: content[i:])
    for previous, current, lcp in zip(
        suffixes, suffixes[1:], lcp_array(symbols, suffixes)[1:]
    ):
        assert content[previous:][:lcp] == content[current:][:lcp]
        assert content[previous:][: lcp + 1] != content[current:][: lcp + 1]
