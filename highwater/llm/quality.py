"""Quality filters that reject short and repetitive documents, using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highwater.llm import arrays
from highwater.llm.suffixes import lcp_array, suffix_array

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)

_BASE_WINDOW = 3
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. A value exactly at a threshold passes.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in a repeated
    trigram. In addition, repeats of at least `min_repeat_words` words may cover at most `max_covered_fraction`
    of the characters in words, and no repeat may be longer than `max_repeat_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 500


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and the result of applying `rules` to each document, without a shuffle.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs more than once, including its first occurrence.
    - `repeat_chars`, `covered_fraction`: code points of the words covered by any maximal repeat
      of at least `rules.min_repeat_words` words, and their fraction of `word_chars`.
    - `longest_repeat`: length in words of the longest repeated sequence. Occurrences may overlap.
    - `base_failed`, `kept`: whether any base rule fails, and whether all rules pass.

    Null or blank text scores 0 on every metric and fails as too short. Rows are evaluated independently, so ids
    and duplicate rows have no effect. Other columns pass through unless their names collide with the output columns.
    """
    metrics = _quality_metrics_column("text", rules.min_repeat_words)
    n_words = metrics["n_words"]
    covered_fraction = metrics["repeat_chars"] / F.greatest(
        metrics["word_chars"], F.lit(1)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    is_repetitive = (covered_fraction > rules.max_covered_fraction) | (
        metrics["longest_repeat"] > rules.max_repeat_words
    )
    result_cols = {
        "covered_fraction": covered_fraction,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_repetitive),
    }
    return docs.withColumns(
        {name: metrics[name] for name in METRIC_COLUMNS} | result_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    return (
        assess_quality(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every maximal repeat occurrence that is not contained in another.

    Suffixes with a common prefix form an LCP interval of the suffix array. The depth of the innermost interval
    around a suffix is the larger of its two adjacent LCP values, which is the length of the longest repeat
    starting there. That repeat is maximal unless the one starting a symbol earlier ends at the same position.
    """
    suffixes = suffix_array(symbols)
    lcp = np.append(lcp_array(symbols, suffixes), 0)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (lengths > 0) & arrays.changes(np.arange(len(symbols)) + lengths)
    )
    return starts, lengths[starts]


def _quality_metrics_column(text_col: str, min_repeat_words: int) -> Column:
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = arrays.iter_text_batches(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [_compute_quality_metrics(batch, min_repeat_words) for batch in batches]
        )

    return F.arrow_udf(
        compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )(text_col)


def _compute_quality_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words, offsets = arrays.split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    word_lengths = pc.utf8_length(words).to_numpy()
    # Give each text a disjoint alphabet, so one suffix array covers the batch and no repeat spans two texts.
    starts, lengths = maximal_repeats(text_indices << 32 | arrays.factorize(words))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    def repeat_mask(min_length: int) -> np.ndarray:
        return arrays.span_mask(
            len(words),
            starts[lengths >= min_length],
            (starts + lengths)[lengths >= min_length],
        )

    contents = texts.cast(pa.large_binary()).to_pylist()
    metrics = {
        "n_words": np.diff(offsets),
        "word_chars": arrays.segment_sums(word_lengths, offsets),
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "n_repeat_words": arrays.segment_sums(repeat_mask(_BASE_WINDOW), offsets),
        "repeat_chars": arrays.segment_sums(
            word_lengths * repeat_mask(min_repeat_words), offsets
        ),
        "longest_repeat": longest_repeat,
    }
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name], pa.int64()) for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
