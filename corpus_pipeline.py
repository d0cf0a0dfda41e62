"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. Null ids, duplicate rows, extra columns and empty
tables are handled as documented by the operators in `highwater.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm import bpe
from highwater.llm.decontamination import drop_contaminated
from highwater.llm.line_dedup import remove_repeated_lines
from highwater.llm.quality import drop_low_quality
from highwater.llm.queries import load_vocabulary
from highwater.llm.simhash import drop_near_duplicates
from highwater.llm.tables import pack_rows, read_corpus, unpack_rows
from highwater.runtime import ScratchStorage, clean_up_shuffle_files, spread


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, including null and empty ones."""
    return drop_low_quality(spread(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update `n_chars`. Rows are kept even if their text becomes empty."""
    deduplicated_df = remove_repeated_lines(
        pack_rows(docs, F.col("doc_id"), F.col("text"))
    )
    length_update = (
        {"n_chars": F.length("kept_text").cast("long")}
        if "n_chars" in docs.columns
        else {}
    )
    return unpack_rows(deduplicated_df, {"text": F.col("kept_text")} | length_update)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates. Null texts and texts without words form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids` and flag whether they round-trip. A null text has no tokens."""
    vocabulary = load_vocabulary()
    round_trip_ok = bpe.decode_tokens(spark, "ids", vocabulary) == F.coalesce(
        "text", F.lit("")
    )
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": round_trip_ok,
    }
    return (
        bpe.encode_documents(docs, vocabulary).withColumns(summary_columns).drop("text")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    scratch = ScratchStorage("zstd")
    materialized_dfs = []
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(*materialized_dfs)
        materialized_dfs = [docs]
        clean_up_shuffle_files(spark)
    return docs
