"""Row ids that encode a row's storage location, so a table can be filtered by id without shuffling it.

An id has a rank in its high bits, followed by Spark's `monotonically_increasing_id` (partition id, then row number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highwater.functions.sql import aggregate

_ROW_BITS = 33
_PARTITION_BITS = 23

_PARTITION_EXPR = f"int(shiftright(id, {_ROW_BITS}) & {2**_PARTITION_BITS - 1})"
_WORD_INDEX_EXPR = f"int((id & {2**_ROW_BITS - 1}) div 64)"
_BIT_INDEX_EXPR = "int(id & 63)"


def with_row_ids(df: DataFrame, rank: str) -> DataFrame:
    """Add a unique `id` that sorts by `rank` (0 to 127) and a `part` column to bucket by. Materialize the result before use."""
    id_expr = f"shiftleft(bigint({rank}), {_ROW_BITS + _PARTITION_BITS}) + monotonically_increasing_id()"
    return df.selectExpr("*", "spark_partition_id() AS part", f"{id_expr} AS id")


def filter_by_ids(
    bucketed_df: DataFrame, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi or anti join a table bucketed by `part` on `id`. Only the ids are shuffled, as one bitmap per partition."""
    id_bits = ids.selectExpr(
        f"{_PARTITION_EXPR} AS owner",
        f"{_WORD_INDEX_EXPR} AS word",
        f"shiftleft(1L, {_BIT_INDEX_EXPR}) AS bit",
    )
    bitmap_words = aggregate(id_bits, ["owner", "word"], {"bits": "bit_or(bit)"})
    sparse_bitmaps = aggregate(
        bitmap_words,
        ["owner"],
        {"words": "sort_array(collect_list(struct(word, bits)))"},
    )
    gap_expr = "own.word - coalesce(get(words, at - 1).word, -1) - 1"
    dense_bitmap_expr = f"flatten(transform(words, (own, at) -> array_repeat(0L, {gap_expr}) || array(own.bits))) AS bitmap"
    join_condition = F.expr(
        f"part = owner AND getbit(get(bitmap, {_WORD_INDEX_EXPR}), {_BIT_INDEX_EXPR}) = 1"
    )
    return bucketed_df.join(
        sparse_bitmaps.selectExpr("owner", dense_bitmap_expr).hint("shuffle_hash"),
        join_condition,
        how,
    )
