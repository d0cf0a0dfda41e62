"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.functions.sql import (
    aggregate,
    text,
    with_column_no_inline,
    with_columns_no_inline,
)
from highwater.llm.line_similarity import LineSimilarity
from highwater.llm.minhash import cluster_similar_lines
from highwater.llm.row_ids import filter_by_ids, with_row_ids
from highwater.llm.tables import document_key, pack_rows, unpack_rows
from highwater.runtime import ScratchStorage, clean_up_shuffle_files, durable

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first of each cluster by `doc_id` and then position.

    Texts are split on line feeds, and lines are compared with surrounding whitespace trimmed. A cluster is
    a connected component of similar lines, within or across documents. Blank lines are always kept.
    Only DataFrame operations are used, unless `similarity` is an `ArrowLineSimilarity`.

    Adds `n_lines` (the non-blank line count), `n_removed` and `kept_text`. A null text stays null
    and has no lines; a text with every line removed becomes empty. Null ids sort last, and ties on
    id are broken by a hash of the text. Rows with the same id and text count as one document and get
    identical results. Other columns pass through unless they share an output column's name.
    """
    with ScratchStorage() as scratch:
        lines_df = scratch.keep(_distinct_lines(docs), bucket_by="part")
        clean_up_shuffle_files(docs.sparkSession)
        first_occurrences_df = lines_df.drop("line")
        duplicate_ids_df = _duplicate_line_ids(
            first_occurrences_df, cluster_similar_lines(lines_df, similarity), scratch
        )
        positions_df = (
            filter_by_ids(first_occurrences_df, duplicate_ids_df, "anti")
            .select("first.*")
            .repartition("document")
        )
        # As in `_distinct_lines`, a hash as the first grouping key speeds up the sort-based aggregation.
        grouped_df = positions_df.groupBy("document.content", "document").agg(
            F.collect_list("position").alias("kept")
        )
        kept_positions_df = durable(grouped_df.select("document", "kept"))
    clean_up_shuffle_files(docs.sparkSession)
    df = pack_rows(docs, document_key()).join(
        kept_positions_df.hint("shuffle_hash"), "document", "left"
    )
    df = with_columns_no_inline(
        df, {"lines": r"split(row.text, '\n')", "positions": "coalesce(kept, array())"}
    )
    blank_positions = f"array_compact(transform(lines, (line, position) -> IF({_ltrim('line')} = '', position, NULL)))"
    df = df.withColumn("blanks", F.expr(blank_positions))
    n_lines = F.coalesce(F.size("lines") - F.size("blanks"), F.lit(0)).cast("long")
    kept_text = F.expr(
        r"array_join(transform(sort_array(positions || blanks), position -> lines[position]), '\n')"
    )
    return unpack_rows(
        df,
        {
            "n_lines": n_lines,
            "n_removed": n_lines - F.size("positions"),
            "kept_text": kept_text,
        },
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct `line` with its `first` occurrence, a unique `id` and its partition, `part`.

    The most frequent lines get the smallest ids. They tend to be the originals of their near-duplicates,
    so they make the best cluster leaders.
    """
    keyed_df = with_column_no_inline(
        docs.select("doc_id", "text"), "document", document_key()
    )
    exploded_df = keyed_df.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "piece")
    )
    non_blank_df = exploded_df.filter(f"{_ltrim('piece')} != ''")
    lines_df = non_blank_df.selectExpr(
        "struct(document, position) AS place", f"{_trim('piece')} AS line"
    )
    # The aggregation sorts by its keys, so putting a hash first avoids most string comparisons.
    hashed_df = lines_df.withColumn("hash", F.xxhash64("line"))
    counts_df = aggregate(
        hashed_df, ["hash", "line"], {"first": "min(place)", "copies": "count(*)"}
    )
    return with_row_ids(counts_df, rank="63 - floor(log2(copies))").select(
        "part", "id", "line", "first"
    )


def _ltrim(expr: str) -> str:
    return f"trim(LEADING {text(_WHITESPACE_CHARS)} FROM {expr})"


def _trim(expr: str) -> str:
    """Build SQL that trims both ends. Spark scans the whole string to right-trim, so skip that unless needed."""
    has_trailing_whitespace = " OR ".join(
        f"endswith({expr}, {text(char)})" for char in _WHITESPACE_CHARS
    )
    return f"IF({has_trailing_whitespace}, btrim({expr}, {text(_WHITESPACE_CHARS)}), {_ltrim(expr)})"


def _duplicate_line_ids(
    first_occurrences_df: DataFrame, components_df: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Return the ids of all lines except the earliest in each connected component."""
    members_df = components_df.toDF("id", "root").union(
        components_df.selectExpr("root AS id", "root").distinct()
    )
    members_df = scratch.keep(
        filter_by_ids(first_occurrences_df, members_df).join(members_df, "id")
    )
    earliest_df = members_df.groupBy("root").agg(F.min_by("id", "first").alias("id"))
    return members_df.select("id").join(earliest_df, "id", "anti")
