"""Report queries that run each operator over a full table with its default settings.

Long outputs are reported as SHA-256 digests, so runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.errors import HighwaterError
from highwater.llm import bpe
from highwater.llm.decontamination import flag_contaminated
from highwater.llm.line_dedup import remove_repeated_lines
from highwater.llm.quality import assess_quality
from highwater.llm.secret_rules import BASE_RULES
from highwater.llm.secret_scan import ScanLedger, scan_history
from highwater.llm.sharding import assign_shards, rendezvous_shard
from highwater.llm.simhash import group_near_copies
from highwater.llm.substring_dedup import remove_repeated_passages
from highwater.llm.suffix_dedup import remove_repeated_bytes
from highwater.llm.tables import read_corpus, read_documents
from highwater.llm.url_filter import UrlRule, classify_urls, url_path
from highwater.llm.vocabulary import Vocabulary
from highwater.operators.joins import salted_join

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
VOCABULARY_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# DuckDB SQL equivalent of `substring_dedup`.
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, word, place, place + 34 <= n_words AS whole,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words
), counted AS (
    SELECT doc_id, word, place, whole AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows
), judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences, then report each document's removed word count and a digest of the rest."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, then report each document's removed byte count and a digest of the rest."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir))
    summary_exprs = [
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    ]
    return deduped.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def rendezvous_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document by id to one of 40 equally weighted shards, and report its shard if one more were added."""
    content_expr = "binary(coalesce(text, ''))"
    manifest = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(length({content_expr})) + {RECORD_OVERHEAD_BYTES} AS size",
        f"crc32({content_expr}) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(manifest, NUM_SHARDS).withColumn(
        "grown_shard", rendezvous_shard("doc_id", NUM_SHARDS + 1)
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clustered = group_near_copies(read_documents(spark, data_dir))
    return clustered.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and the decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    return bpe.encode_documents(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode_tokens(spark, "ids", vocabulary), 256).alias(
            "decoded_sha256"
        ),
        "reused_bytes",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, and report the closest matching item."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assessed = assess_quality(read_documents(spark, data_dir))
    return assessed.select(
        "doc_id", *base_cols, "kept", "covered_fraction", "longest_repeat"
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets found in each document. If `ledger_dir` is set, texts scanned by earlier runs are not rescanned."""
    scanned = scan_history(
        read_documents(spark, data_dir), ScanLedger(spark, ledger_dir)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    count_cols = [
        F.size(_filter_findings(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    base_digest = F.sha2(_format_findings(_filter_findings(*kinds)), 256).alias(
        "base_sha256"
    )
    return scanned.select(
        "doc_id",
        *count_cols,
        base_digest,
        _format_findings(F.col("findings")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier corpus lines removed."""
    return remove_repeated_lines(read_documents(spark, data_dir)).drop("text")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its host's history of bad pages."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages,
        label_page_outcomes(pages, read_corpus(spark, data_dir, "labels")),
        URL_RULES,
    ).drop("url")


def label_page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `url` of each labelled page and whether it is `bad` (toxic or low quality).

    Pages are joined to labels on the document id at the end of the URL path.
    """
    doc_id = F.regexp_extract(
        url_path("url"), r"/(\d{1,18})(?:/|\.html?)?$", 1
    ).try_cast("long")
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad")
    )
    pages_with_doc_id = pages.select("page_id", "url", doc_id.alias("doc_id")).filter(
        "doc_id IS NOT NULL"
    )
    return salted_join(pages_with_doc_id, doc_labels, "doc_id", "page_id").select(
        "url", "bad"
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise HighwaterError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary(Path(directory, VOCABULARY_FILE).read_text(encoding="utf-8"))


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        ),
        ",",
    )
