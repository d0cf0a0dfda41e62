"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from highwater.llm.components import connected_components
from highwater.llm.simhash import (
    drop_near_duplicates,
    group_near_copies,
    link_fingerprints,
)
from highwater.llm.vantage import VantagePointTree, find_pairs_within_distance
from highwater.runtime import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    find_connected_components,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count):
    rng, values = random.Random(1), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.6
            else rng.getrandbits(64)
        )
    return np.unique(np.array(values, np.uint64))


def find_close_pairs_brute_force(points, max_distance):
    return set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(points[:, None] ^ points) <= max_distance
            ).tolist(),
        )
    )


@pytest.fixture(scope="module")
def rows():
    return make_edge_case_rows() + [
        (1000 + n, replace_random_words(generate_text(50, 1500), n, 1 + n))
        for n in range(20)
    ]


@pytest.fixture(scope="module")
def groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return fingerprints, find_connected_components(range(len(rows)), edges)


def test_groups_documents_by_fingerprint(spark, rows, groups):
    fingerprints, roots = groups
    actual = collect_sorted(group_near_copies(documents(spark, rows), shard_size=10))
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints
    assert [row["component_id"] for row in actual] == [
        rows[roots[n]][0] for n in range(len(rows))
    ]


def test_keeps_exactly_one_row_per_group(spark, rows, groups):
    deduplicated = collect_sorted(drop_near_duplicates(documents(spark, rows)))
    assert [(row["doc_id"], row["text"]) for row in deduplicated] == [
        rows[n] for n in sorted(set(groups[1].values()))
    ]


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vp_tree_search_matches_brute_force(reach):
    points = make_clustered_fingerprints(2_000)
    actual = [
        pair
        for batch in find_pairs_within_distance(points, points, reach)
        for pair in zip(*(indices.tolist() for indices in batch))
    ]
    assert sorted(actual) == sorted(find_close_pairs_brute_force(points, reach))


def test_vp_tree_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    visits = sum(
        len(leaves)
        for _, leaves in VantagePointTree(points, 11).visits(points[:1_000], 2)
    )
    assert visits / 1_000 < 2**11 / 40


def test_links_fingerprints_across_shard_boundaries(spark):
    points = make_clustered_fingerprints(1_500)
    signed = points.view(np.int64).tolist()
    edges = link_fingerprints(
        create_small_df(spark, zip(signed), "fingerprint long"), 2, shard_size=10
    ).collect()
    all_edges = [
        (signed[a], signed[b]) for a, b in find_close_pairs_brute_force(points, 2)
    ]
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, all_edges
    )


def test_union_find_handles_chains_stars_and_cycles(spark):
    shuffled = random.Random(0).sample(range(100), 100)
    star = [(n, 250) for n in range(200, 240)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (500, 500)]
    edges = [*zip(shuffled, shuffled[1:]), *star, *cycles]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
