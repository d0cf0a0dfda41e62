"""Detect and drop documents that contain exact or approximate matches of benchmark text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.llm.alignment import PassageIndex, max_allowed_edits, qgram_length
from highwater.llm.arrays import iter_text_batches
from highwater.llm.tables import document_key, pack_rows, unpack_rows
from highwater.operators.joins import salted_join
from highwater.runtime import ScratchStorage, broadcast_by_value, durable

# Passages indexed and broadcast per scan. At the default passage length, the index takes up to about 60 MB.
PASSAGES_PER_SCAN = 4_000

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item. Texts are compared after case folding and collapsing whitespace.

    A document matches an item if it contains one of the item's passages with at most `max_edit_rate` edits
    per character. The passages are the item's `parts` and `windows`. This always detects a copy of the whole
    item within the edit rate, and a verbatim excerpt of `passage_chars` at any offset. With the defaults,
    76 verbatim characters are enough, as are 87 with up to 8 edits. Items shorter than `min_item_chars`
    are too generic to indicate contamination and never match.
    """

    max_edit_rate: float = 0.1
    passage_chars: int = 80
    min_item_chars: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate < 0.5
            and self.passage_chars >= 2
            and self.min_item_chars >= 1
        ):
            raise ValueError(
                "The edit rate must lie in [0, 0.5), and passages and items cannot be empty"
            )

    def passages(self, item: str | None) -> list[str]:
        item = normalise_text(item)
        if len(item) < self.min_item_chars:
            return []
        return list(dict.fromkeys(self.parts(item) + self.windows(item)))

    def parts(self, item: str) -> list[str]:
        """Split an item into equal, half-overlapping parts of one to two times `passage_chars` characters.

        A shorter item is a single part. Alternating parts cover the item exactly, so any copy within
        the edit rate contains at least one part within the edit rate.
        """
        num_halves = 2 * max(len(item) // self.passage_chars, 1)
        return [
            item[i * len(item) // num_halves : (i + 2) * len(item) // num_halves]
            for i in range(num_halves - 1)
        ]

    def windows(self, item: str) -> list[str]:
        """Return sliding windows of exactly `passage_chars` over the whole item, using the edit budget as stride."""
        last_start = len(item) - self.passage_chars
        stride = max(max_allowed_edits(self.passage_chars, self.max_edit_rate), 1)
        starts = [*range(0, last_start, stride), last_start] if last_start >= 0 else []
        return [item[start : start + self.passage_chars] for start in starts]


def normalise_text(text: str | None) -> str:
    return " ".join((text or "").casefold().split())


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    passages_per_scan: int = PASSAGES_PER_SCAN,
) -> DataFrame:
    """Return one row per matching (`document`, `item_id`, `passage`), with the minimum number of `edits`.

    `benchmark` has `item_id` and `text` columns. Null texts never match, and duplicate items count once.
    Its distinct passages are counted, then broadcast in groups of about `passages_per_scan`, with one
    scan of the documents per group. Document text is never shuffled, and no match within the edit budget is missed.
    """
    spark = docs.sparkSession
    texts_df = docs.select(document_key(), F.col("text").alias("text"))
    match_schema = texts_df.selectExpr(
        "document", "string(NULL) AS passage", "int(NULL) AS edits"
    ).schema
    with ScratchStorage() as scratch:
        item_passages_df = scratch.keep(_extract_passages(benchmark, config))
        passages_df = item_passages_df.select("passage").distinct()
        num_scans = max(math.ceil(passages_df.count() / passages_per_scan), 1)
        match_dfs = []
        for scan in range(num_scans):
            passage_rows = passages_df.filter(
                F.pmod(F.xxhash64("passage"), F.lit(num_scans)) == scan
            ).collect()
            indexes = broadcast_by_value(
                spark,
                _build_indexes(
                    [row.passage for row in passage_rows], config.max_edit_rate
                ),
            )
            match_dfs.append(
                scratch.keep(
                    texts_df.mapInArrow(partial(_search_batches, indexes), match_schema)
                )
            )
            indexes.destroy()
        item_matches_df = salted_join(
            reduce(DataFrame.union, match_dfs), item_passages_df, "passage", "document"
        )
        return durable(
            item_matches_df.select("document", "item_id", "passage", "edits").distinct()
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, the matched item count `n_items`, and the `item_id` and `edits` of the closest match.

    The last two are null for clean documents, and ties are broken by the smallest item id. Null and empty
    texts are clean, as are all documents if the benchmark is empty. Duplicate rows get identical results.
    Other columns pass through unless they share an output column's name.
    """
    agg_exprs = [
        F.expr("count(DISTINCT struct(item_id)) AS n_items"),
        F.expr("min(struct(edits, item_id)) AS closest"),
    ]
    contaminated_df = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("document")
        .agg(*agg_exprs)
    )
    output_columns = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("closest.item_id"),
        "edits": F.col("closest.edits"),
    }
    return unpack_rows(
        pack_rows(docs, document_key()).join(contaminated_df, "document", "left"),
        output_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    contaminated_df = find_benchmark_matches(docs, benchmark, config).select("document")
    return unpack_rows(
        pack_rows(docs, document_key()).join(contaminated_df, "document", "anti")
    )


def _extract_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def split_items(items: pa.Array) -> pa.Array:
        return pa.array(
            [config.passages(item) for item in items.to_pylist()], pa.list_(pa.string())
        )

    return benchmark.select(
        "item_id",
        F.explode(F.arrow_udf(split_items, "array<string>")("text")).alias("passage"),
    )


def _build_indexes(passages: list[str], max_edit_rate: float) -> list[PassageIndex]:
    """Build one index per q-gram length, so that short passages do not weaken the filter for longer ones."""

    def get_qgram_length(passage: str) -> int:
        return qgram_length(len(passage), max_edit_rate)

    return [
        PassageIndex(list(group), length, max_edit_rate)
        for length, group in groupby(
            sorted(passages, key=get_qgram_length), get_qgram_length
        )
    ]


def _search_batches(
    indexes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for text_batch in iter_text_batches(batch["text"], _BATCH_BYTES):
            texts = [normalise_text(text) for text in text_batch.to_pylist()]
            if matches := [
                match for index in indexes.value for match in index.search(texts)
            ]:
                text_indices, passages, edits = zip(*matches)
                documents = batch["document"].take(
                    [row_offset + i for i in text_indices]
                )
                columns = {
                    "document": documents,
                    "passage": passages,
                    "edits": pa.array(edits, pa.int32()),
                }
                yield pa.record_batch(columns)
            row_offset += len(text_batch)
