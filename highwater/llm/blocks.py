"""Split a corpus into size-bounded blocks for operators that make several passes over the same texts.

Documents are written once, bucketed by block. Corpus-wide results from a pass are then shuffled
to the blocks as small side inputs, so the texts themselves are never shuffled. Blocks follow the
input order rather than a key, so hot keys and duplicates cannot skew their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highwater.llm.tables import merge_columns
from highwater.runtime import ScratchStorage

BLOCK_BYTES = 4 << 20

# Added to each row's text size, so that blocks of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64

Columns = Mapping[str, object]


class DocumentBlocks:
    """Documents grouped into numbered blocks of about `block_bytes`. Order within a block is stable across passes."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + _ROW_OVERHEAD_BYTES
        )
        blocks_df = docs.select(
            _make_block_id_udf(block_bytes)(row_bytes).alias("block"),
            F.monotonically_increasing_id().alias("place"),
            row_bytes.alias("size"),
            F.col("text").alias("text"),
            F.struct("*").dropFields("text").alias("rest"),
        )
        self._names = docs.columns
        self._table = ScratchStorage("zstd").keep(blocks_df, bucket_by="block")

    def total_bytes(self) -> int:
        return self._table.agg(F.sum("size")).first()[0] or 0

    def map(self, func: Callable[[pa.Array], Columns], schema: str) -> DataFrame:
        """Apply `func` to each block's texts and return the resulting rows with their source `block`."""
        output_schema = StructType.fromDDL(schema)

        def process_block(block: pa.Table) -> pa.Table:
            return _to_block_table(func(_get_block_texts(block)), output_schema, block)

        return (
            self._table.select("block", "place", "text")
            .groupBy("block")
            .applyInArrow(process_block, f"{schema}, block long")
        )

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Array, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but also pass `func` the rows of `side_df`, cogrouped by `block`."""
        output_schema = StructType.fromDDL(schema)

        def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return _to_block_table(
                func(_get_block_texts(block), side_rows), output_schema, block
            )

        texts_df = self._table.select("block", "place", "text")
        return (
            texts_df.groupBy("block")
            .cogroup(side_df.groupBy("block"))
            .applyInArrow(process_block, f"{schema}, block long")
        )

    def annotate(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Array, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Return the documents with the columns computed by `func`, which must produce one value per text."""
        added_schema = StructType.fromDDL(schema)
        output_schema = StructType(
            [*self._table.select("text", "rest").schema, *added_schema]
        )

        def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            columns = {
                "text": block["text"],
                "rest": block["rest"],
                **func(_get_block_texts(block), side_rows),
            }
            return pa.table(columns, to_arrow_schema(output_schema))

        annotated_df = (
            self._table.groupBy("block")
            .cogroup(side_df.groupBy("block"))
            .applyInArrow(process_block, output_schema)
        )
        input_columns = {
            name: F.col("text") if name.lower() == "text" else F.col("rest")[name]
            for name in self._names
        }
        return annotated_df.select(
            *merge_columns(
                input_columns, {name: F.col(name) for name in added_schema.names}
            )
        )


def _make_block_id_udf(block_bytes: int) -> Callable:
    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array(
                base_id + (bytes_seen + np.cumsum(sizes) - sizes) // block_bytes
            )
            bytes_seen += int(sizes.sum())

    return F.arrow_udf(assign_block_ids, "long").asNondeterministic()


def _get_block_texts(block: pa.Table) -> pa.Array:
    return (
        block["text"]
        .take(np.argsort(block["place"].to_numpy()))
        .combine_chunks()
        .fill_null("")
    )


def _to_block_table(columns: Columns, schema: StructType, block: pa.Table) -> pa.Table:
    table = pa.table(dict(columns), to_arrow_schema(schema))
    return table.append_column("block", pa.repeat(block["block"][0], len(table)))
