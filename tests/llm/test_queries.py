"""Tests for the LLM queries and corpus pipeline on supplied, edge-case and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from highwater.llm import bpe, queries
from highwater.llm.decontamination import flag_contaminated
from highwater.llm.line_dedup import remove_repeated_lines
from highwater.llm.quality import assess_quality
from highwater.llm.secret_scan import ScanLedger, scan_history
from highwater.llm.sharding import assign_shards
from highwater.llm.simhash import group_near_copies
from highwater.llm.substring_dedup import remove_repeated_passages
from highwater.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, collect_by_key

BENCHMARK_TEXT = generate_text(70, 25)

# Operators, keyed by one of the columns they add.
OPERATORS = {
    "n_words": remove_repeated_passages,
    "n_bytes": remove_repeated_bytes,
    "slot": lambda docs: assign_shards(docs, 3),
    "fingerprint": group_near_copies,
    "ids": lambda docs: bpe.encode_documents(docs, queries.load_vocabulary()),
    "contaminated": lambda docs: flag_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "base_failed": assess_quality,
    "findings": lambda docs: scan_history(docs, ScanLedger(docs.sparkSession)),
    "n_lines": remove_repeated_lines,
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "rest",
    "block",
    "place",
    "size",
    "document",
    "first",
    "key",
    "line",
    "lines",
    "id",
    "odd.name",
]


def write_corpus(directory, rows):
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64())
    }
    columns |= {
        name: pa.array(["own"] * len(rows), pa.string())
        for name in ("kept", "kept_text", "row", "document")
    }
    pq.write_table(pa.table(columns), directory / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


@pytest.fixture(scope="module")
def edge_results(spark):
    """Run the operators concurrently, each on a table with conflicting column names and on an empty table."""
    docs = documents(spark, [(1, generate_text(1, 60)), (None, None)], partitions=1)

    def run_operator(added):
        conflicting_df = docs.select(
            "*",
            *(
                F.lit("own").alias(name)
                for name in [*INTERNAL_COLUMN_NAMES, added.upper()]
            ),
        )
        return [
            OPERATORS[added](df).toArrow()
            for df in (conflicting_df, conflicting_df.filter("n < 0"))
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {added: pool.submit(run_operator, added) for added in OPERATORS}


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_handle_column_name_conflicts_and_empty_input(edge_results, added):
    populated, empty = edge_results[added].result()
    assert (
        populated.select(INTERNAL_COLUMN_NAMES).to_pylist()
        == [dict.fromkeys(INTERNAL_COLUMN_NAMES, "own")] * 2
    )
    assert (
        added.upper() not in populated.column_names
        and "own" not in populated[added].to_pylist()
    )
    assert (empty.num_rows, empty.column_names) == (0, populated.column_names)


def test_substring_dedup_matches_reference_sql(spark, supplied):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{supplied}/documents.parquet'")
        expected = pa.table(conn.sql(queries.SUBSTRING_DEDUP_SQL))
    assert_same_rows(queries.substring_dedup(spark, supplied).toArrow(), expected)


def test_queries_report_hashes_of_operator_outputs(spark, tmp_path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    # Fake credential.
    text = f"é token = {'a' * 32}"
    data_dir = write_corpus(tmp_path, [(1, text), (2, None)])
    token_ids = queries.load_vocabulary().encode(text)

    def run_query(query):
        return [tuple(row)[1:] for row in sorted(query(spark, data_dir).collect())]

    spans = "assign:2:42,hex:10:42"
    assert run_query(queries.secret_scan) == [
        (1, 0, 1, sha256_hex(spans), spans),
        (0, 0, 0, sha256_hex(""), ""),
    ]
    assert run_query(queries.suffix_array_dedup) == [
        (43, 0, 0, sha256_hex(text)),
        (0, 0, 0, sha256_hex("")),
    ]
    assert run_query(queries.bpe_round_trip) == [
        (
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
            0,
        ),
        (0, sha256_hex(""), sha256_hex(""), 0),
    ]
    assignments = [row[:3] for row in run_query(queries.rendezvous_sharding)]
    assert assignments == [(59, zlib.crc32(text.encode()), "key"), (16, 0, "key")]
    assert run_query(queries.simhash_near_dedup)[1] == ("0" * 16, 2)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_text(10, 12)
    long_doc_words = generate_text(13, 400).split(" ")
    rewrapped = "\n".join(
        " ".join(long_doc_words[i : i + 20]) for i in range(0, 400, 20)
    )
    duplicate_row = (8, generate_text(15, 80))
    rows = [
        (1, f"{generate_text(11, 80)}\n{footer}"),
        (2, f"{generate_text(12, 80)}\n{footer}!"),
        (3, "too short"),
        (4, "spam " * 100),
        (5, " ".join(long_doc_words)),
        (6, rewrapped),
        (7, f"{generate_text(14, 80)} {BENCHMARK_TEXT}"),
        *[duplicate_row, duplicate_row, (9, None), (None, generate_text(16, 80))],
    ]
    expected = {
        1: rows[0][1],
        2: generate_text(12, 80),
        5: rows[4][1],
        8: duplicate_row[1],
        None: generate_text(16, 80),
    }
    actual = collect_by_key(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows)), "doc_id"
    )
    vocabulary = queries.load_vocabulary()
    assert {key: (row.ids, row.n_chars) for key, row in actual.items()} == {
        key: (vocabulary.encode(text), len(text)) for key, text in expected.items()
    }
    assert all(row.round_trip for row in actual.values())
    assert {
        (row.kept, row.kept_text, row.row, row.document) for row in actual.values()
    } == {("own",) * 4}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
