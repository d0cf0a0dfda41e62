"""Test text quality metrics against brute-force n-gram counts."""

from collections import Counter

import numpy as np

from highwater.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    maximal_repeats,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_sorted,
    split_words,
)


def find_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        position
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for position in range(start, start + ngram_size)
    }


def make_numbered_words(start, count):
    return " ".join(f"w{n:04}" for n in range(start, start + count))


def test_metrics_match_brute_force_counts(spark):
    rows = make_edge_case_rows() + [
        (950, "a #1 | b\n\n \na #1 | b\nc <&>\na #1 | b\r\n \na #1 | b")
    ]
    for row in collect_sorted(assess_quality(documents(spark, rows))):
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(char in "#*$%&|<>" for char in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(find_repeated_positions(words, 3))
        assert row["repeat_chars"] == sum(
            len(words[position])
            for position in find_repeated_positions(
                words, QualityRules.min_repeat_words
            )
        )
        assert not row["longest_repeat"] or find_repeated_positions(
            words, row["longest_repeat"]
        )
        assert not find_repeated_positions(words, row["longest_repeat"] + 1)


def test_rules_reject_documents_just_past_thresholds(spark):
    def make_text_with_repeat(repeat_length, n_filler_words):
        return f"{make_numbered_words(0, repeat_length)} {make_numbered_words(5_000, n_filler_words)} {make_numbered_words(0, repeat_length)}"

    rules = QualityRules(max_covered_fraction=0.4, max_repeat_words=100)
    cases = {
        None: (True, False),
        make_numbered_words(0, 49): (True, False),
        make_numbered_words(0, 50): (False, True),
        make_text_with_repeat(20, 60): (False, True),
        make_text_with_repeat(20, 59): (False, False),
        make_text_with_repeat(20, 40): (False, False),
        make_text_with_repeat(20, 39): (True, False),
        make_text_with_repeat(100, 900): (False, True),
        make_text_with_repeat(101, 900): (False, False),
    }
    docs_df = documents(spark, enumerate(cases))
    assert {
        row["text"]: (row["base_failed"], row["kept"])
        for row in collect_sorted(assess_quality(docs_df, rules))
    } == cases
    assert [row["n"] for row in collect_sorted(drop_low_quality(docs_df, rules))] == [
        2,
        3,
        7,
    ]


def test_maximal_repeats_excludes_nested_repeats():
    starts, lengths = maximal_repeats(np.array([*b"xabcyabczbc"]))
    assert list(zip(starts.tolist(), lengths.tolist())) == [(1, 3), (5, 3), (9, 2)]
