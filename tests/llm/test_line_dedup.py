"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from highwater.llm.line_dedup import remove_repeated_lines
from highwater.llm.line_similarity import LineSimilarity
from highwater.llm.line_similarity_arrow import ArrowLineSimilarity
from highwater.llm.minhash import find_candidate_buckets
from highwater.llm.queries import line_dedup
from highwater.llm.row_ids import filter_by_ids, with_row_ids
from highwater.runtime import ScratchStorage
from tests.llm.corpora import (
    make_edge_case_rows,
    find_connected_components,
    documents,
    replace_random_words,
    collect_sorted,
    generate_text,
)

WHITESPACE_CHARS = " \t\r\x0b\x0c"


@pytest.fixture(params=[LineSimilarity(), ArrowLineSimilarity()], ids=["sql", "arrow"])
def similarity(request):
    return request.param


@pytest.fixture
def deduplicated(spark, similarity):
    return lambda rows: collect_sorted(
        remove_repeated_lines(documents(spark, rows), similarity)
    )


def shingles(line):
    width = LineSimilarity.shingle_chars
    return {
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    }


def deduplicate_lines_brute_force(rows):
    """Yield each row's text with near-duplicate lines removed. Rows that share lines must be ordered by ID."""
    first_occurrences = {}
    for row in rows:
        for position, line in enumerate((row[1] or "").split("\n")):
            if line.strip(WHITESPACE_CHARS):
                first_occurrences.setdefault(
                    line.strip(WHITESPACE_CHARS), (row, position)
                )
    shingle_sets = [shingles(line) for line in first_occurrences]
    locations = list(first_occurrences.values())
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    retained_locations = {
        locations[root]
        for root in find_connected_components(range(len(shingle_sets)), edges).values()
    }
    for row in rows:
        lines = enumerate((row[1] or "").split("\n"))
        yield row[1] and "\n".join(
            line
            for index, line in lines
            if (row, index) in retained_locations or not line.strip(WHITESPACE_CHARS)
        )


def make_distinct_chars(start, count):
    return "".join(map(chr, range(0x20000 + start, 0x20000 + start + count)))


def test_keeps_one_line_per_connected_component(deduplicated):
    rows = make_edge_case_rows() + [
        (1000, "Menu\n\n  Menu\r\n \nmenu\n"),
        (1001, "Menu"),
    ]
    actual = deduplicated(rows)
    assert [row["kept_text"] for row in actual] == list(
        deduplicate_lines_brute_force(rows)
    )
    assert [
        (row["n_lines"], row["n_removed"], row["kept_text"]) for row in actual[-3:]
    ] == [
        (0, 0, None),
        (3, 1, "Menu\n\n \nmenu\n"),
        (1, 1, ""),
    ]


def test_finds_similar_pairs_not_involving_bucket_leader(deduplicated):
    original = generate_text(1, 60)
    variants = [replace_random_words(original, n, 5) for n in range(200)]
    rows = list(enumerate(variants + [variant + "!" for variant in variants]))
    expected = list(deduplicate_lines_brute_force(rows))
    assert 50 < sum(map(bool, expected)) <= 200
    assert [row["kept_text"] for row in deduplicated(rows)] == expected


def test_deduplicates_pairs_at_threshold_but_not_below(deduplicated):
    overlap = LineSimilarity.shingle_chars - 1
    texts = [
        f"{make_distinct_chars(100 * n, 50 + overlap)}\n{make_distinct_chars(100 * n, n_shared + overlap)}"
        for n, n_shared in enumerate([40] * 500 + [39] * 100)
    ]
    removed_counts = [row["n_removed"] for row in deduplicated(enumerate(texts))]
    assert sum(removed_counts[:500]) >= 490
    assert sum(removed_counts[500:]) == 0


def test_lsh_band_recall_at_threshold_with_empty_or_full_bins(spark, similarity):
    sizes = [5, 15, 50, 500]
    pairs_per_size = 1000
    overlap = LineSimilarity.shingle_chars - 1
    rows = [
        (size, 2 * n + side, make_distinct_chars(530 * n, length + overlap))
        for size in sizes
        for n in range(pairs_per_size)
        for side, length in enumerate([size, size * 4 // 5])
    ]
    lines_df = spark.createDataFrame(rows, "part int, id long, line string")
    band_keys = dict(
        similarity.band_keys(
            lines_df.selectExpr("part", "part * 10000 + id AS id", "line")
        ).collect()
    )
    for size in sizes:
        left_ids = range(size * 10000, size * 10000 + 2 * pairs_per_size, 2)
        assert (
            sum(
                not set(band_keys[left_id]).isdisjoint(band_keys[left_id + 1])
                for left_id in left_ids
            )
            >= 0.985 * pairs_per_size
        )


def test_prefilter_passes_all_similar_pairs_with_few_false_positives(spark, similarity):
    texts = [
        replace_random_words(generate_text(n_words, n_words), n, 1 + n % 6)
        for n_words in (20, 80, 900)
        for n in range(12)
    ]
    texts += ["abcdefghij" * 5, "abcdefghij" * 40, "a" * 500, "a" * 9, "short"]
    shingle_sets = list(map(shingles, texts))
    sketches_df = similarity.with_outlines(
        spark.createDataFrame(enumerate(texts), "id long, line string")
    )
    pairs_df = spark.createDataFrame(
        combinations(range(len(texts)), 2), "a long, b long"
    )
    joined_df = pairs_df.join(sketches_df.toDF("a", "line", "own"), "a").join(
        sketches_df.toDF("b", "other_line", "other"), "b"
    )
    for a, b, passed in joined_df.selectExpr(
        "a", "b", similarity.may_be_alike("own", "other")
    ).collect():
        jaccard = len(shingle_sets[a] & shingle_sets[b]) / len(
            shingle_sets[a] | shingle_sets[b]
        )
        assert passed == (jaccard >= 0.8) or 0.7 < jaccard < 0.8


def test_leaders_and_sizes_are_correct_for_skewed_buckets(spark):
    buckets_df = spark.range(120_000).selectExpr(
        "id", "array(IF(id % 2 = 1, -1, id), 1000000 + id div 3) AS buckets"
    )
    is_correct = "IF(bucket = -1, leader = 1 AND size = 60000, leader = id - id % 3 AND size = 3)"
    assert find_candidate_buckets(buckets_df).selectExpr(
        "count(*)", f"count_if({is_correct})"
    ).first() == (180_000, 180_000)


def test_bitmap_filter_matches_semi_and_anti_joins(spark):
    with ScratchStorage() as scratch:
        stored_df = scratch.keep(
            with_row_ids(spark.range(0, 5000, 1, 5).toDF("n"), "n % 128"),
            bucket_by="part",
        )
        selected_values = {0, 63, 64, 700, 999, 3130, 3131}
        ids_df = stored_df.filter(stored_df["n"].isin(selected_values)).select("id")
        for how, expected in [
            ("semi", selected_values),
            ("anti", set(range(5000)) - selected_values),
        ]:
            assert sorted(
                row["n"]
                for row in filter_by_ids(stored_df, ids_df.union(ids_df), how).collect()
            ) == sorted(expected)


def test_report_runs_no_python_on_executors(spark, tmp_path, monkeypatch, capsys):
    original_keep = ScratchStorage.keep

    def explain_and_keep(scratch, table, bucket_by=None):
        table.explain()
        return original_keep(scratch, table, bucket_by)

    documents(spark, [(1, "one\ntwo"), (2, "two\nthree")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(ScratchStorage, "keep", explain_and_keep)
    report_df = line_dedup(spark, str(tmp_path))
    report_df.explain()
    plans = capsys.readouterr().out
    assert "buckets" in plans and "Python" not in plans and "Arrow" not in plans
    assert dict(report_df.select("doc_id", "kept_text").collect()) == {
        1: "one\ntwo",
        2: "three",
    }


def test_single_substitution_is_near_duplicate_at_79_chars_but_not_78(deduplicated):
    # Synthetic lines with no repeated characters, each followed by a deliberately corrupted copy.
    short_line, long_line = (
        "".join(map(chr, range(start, start + length)))
        for start, length in [(0x4E00, 78), (0x5E00, 79)]
    )
    lines = [
        short_line,
        short_line[:40] + "#" + short_line[41:],
        long_line,
        long_line[:40] + "#" + long_line[41:],
    ]
    (row,) = deduplicated([(1, "\n".join(lines))])
    assert row["kept_text"] == "\n".join(lines[:3])
