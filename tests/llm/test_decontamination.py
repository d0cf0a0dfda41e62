"""Test that the q-gram filter has no false negatives compared with full alignment."""

import random

import numpy as np
import pytest

from highwater.llm.alignment import PassageIndex, max_allowed_edits, qgram_length
from highwater.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    normalise_text,
)
from highwater.runtime import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_sorted,
    generate_text,
)

# Synthetic benchmark for these tests.
BENCHMARK_ITEMS = [
    (1, generate_text(71, 12)),
    (2, generate_text(72, 60)),
    (3, generate_text(73, 4)),
    (4, "ka"),
    (5, None),
    (None, generate_text(74, 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id long, text string")


def min_edit_distance(passage, text):
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(char))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def corrupt_text(text, rng, n_edits):
    """Apply `n_edits` random character insertions, deletions or substitutions to the text."""
    chars = list(text)
    edit_types = rng.choice(["i", "d", "r", "idr"])
    for _ in range(n_edits):
        position = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[position : position + (edit_type != "i")] = (
            "" if edit_type == "d" else "#"
        )
    return "".join(chars)


@pytest.mark.parametrize("rate", [0, 0.1, 0.3])
def test_search_matches_full_alignment(rate):
    rng = random.Random(3)
    passages = [
        generate_text(n, 40)[:length]
        for n, length in enumerate([9, 20, 31, 80, 119, 159])
    ] + ["ab" * 30]
    texts = ["", "ab" * 200]
    for passage in passages * 15:
        n_edits = max(max_allowed_edits(len(passage), rate) + rng.randint(-1, 2), 0)
        prefix = generate_text(rng.random(), rng.randrange(3))
        texts.append(
            prefix
            + corrupt_text(passage, rng, n_edits)
            + generate_text(0, rng.randrange(2))
        )
    distances = [
        (n, passage, min_edit_distance(passage, text))
        for n, text in enumerate(texts)
        for passage in passages
    ]
    index = PassageIndex(
        passages, min(qgram_length(len(passage), rate) for passage in passages), rate
    )
    assert set(index.search(texts)) == {
        match
        for match in distances
        if match[2] <= max_allowed_edits(len(match[1]), rate)
    }


def test_finds_matches_at_every_offset_in_large_batch():
    passage = generate_text(1, 30)[:100]
    texts = [corrupt_text(passage, random.Random(n), 10) for n in range(2_000)]
    assert sorted(
        n for n, _, _ in PassageIndex([passage], 8, 0.1).search(texts)
    ) == list(range(2_000))


def test_flags_and_drops_contaminated_documents(spark):
    long_item = BENCHMARK_ITEMS[1][1]
    contaminated_rows = [
        (
            2000,
            f"{generate_text(80, 50)} {BENCHMARK_ITEMS[0][1].upper()} {generate_text(81, 50)}",
        ),
        (
            2001,
            corrupt_text(long_item, random.Random(1), len(long_item) // 12).replace(
                " ", " \n "
            ),
        ),
        (2002, f"{generate_text(82, 30_000)} {long_item[100:290]}"),
        (2003, f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[0][1]}"),
        (None, BENCHMARK_ITEMS[5][1]),
    ]
    clean_rows = make_edge_case_rows() + [(2004, long_item[:40])]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS * 2)
    actual = [
        (row["contaminated"], row["n_items"], row["item_id"])
        for row in collect_sorted(flag_contaminated(docs_df, benchmark_df))
    ]
    assert actual[:5] == [
        (True, 1, 1),
        (True, 1, 2),
        (True, 1, 2),
        (True, 2, 1),
        (True, 1, None),
    ]
    assert actual[5:] == [(False, 0, None)] * len(clean_rows)
    assert [
        (row["doc_id"], row["text"])
        for row in collect_sorted(drop_contaminated(docs_df, benchmark_df))
    ] == clean_rows


def test_searches_large_benchmark_in_multiple_scans(spark):
    matches_df = find_benchmark_matches(
        documents(spark, [(1, BENCHMARK_ITEMS[1][1])]),
        benchmark(spark),
        passages_per_scan=4,
    )
    assert sorted(row.passage for row in matches_df.collect()) == sorted(
        MatchConfig().passages(BENCHMARK_ITEMS[1][1])
    )


def test_alternate_parts_reconstruct_item():
    parts = MatchConfig().parts(normalise_text(BENCHMARK_ITEMS[1][1]))
    assert "".join(parts[::2]) == normalise_text(BENCHMARK_ITEMS[1][1])
    assert set(parts) <= set(MatchConfig().passages(BENCHMARK_ITEMS[1][1]))


def test_detects_excerpts_at_any_offset(spark):
    # Synthetic data: items of random letters and deliberately corrupted excerpts of them.
    rng = random.Random(5)
    items = [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in (100, 159, 160, 239, 401)
    ]
    excerpts = [
        corrupt_text(item[start : start + length], rng, n_edits)
        for item in items
        for length, n_edits in [(76, 0), (87, 8), (130, 0), (140, 0)]
        for start in range(len(item) - length + 1)
    ]
    # The full item is within the allowed edit rate, although none of its windows is.
    excerpts.append(items[0][:45] + "#" * 10 + items[0][55:])
    too_short = [item[:71] for item in items]
    clean_df = drop_contaminated(
        documents(spark, enumerate(excerpts + too_short)),
        benchmark(spark, enumerate(items)),
    )
    assert [row["text"] for row in collect_sorted(clean_df)] == too_short


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    ).count() == len(make_edge_case_rows())
