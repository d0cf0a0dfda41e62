"""Test that chunked BPE encoding produces the same tokens as encoding the full text."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from highwater.llm import bpe
from highwater.llm.queries import VOCABULARY_FILE
from highwater.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_sorted,
    generate_text,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "'",
    "s",
    "ll",
    "the",
    "12",
    ".",
    "é",
    "😀",
    "<|",
    "endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 8, "block_bytes": 5_000}])
def test_encoding_matches_tokenizer_and_round_trips(
    spark, vocabulary, tokenizer, options
):
    rows = make_edge_case_rows() + list(
        enumerate(
            ["a<|endoftext|> b <|endoftext|>" * 40, " " * 200_000 + "x", "語" * 30_000]
        )
    )
    encoded_df = bpe.encode_documents(documents(spark, rows), vocabulary, **options)
    actual = collect_sorted(
        encoded_df.withColumn("back", bpe.decode_tokens(spark, "ids", vocabulary))
    )
    assert [row["ids"] for row in actual] == [
        tokenizer.encode(text or "").ids for _, text in rows
    ]
    assert [row["back"] for row in actual] == [text or "" for _, text in rows]


def test_reuses_shared_passage_at_any_offset(spark, vocabulary):
    passage = generate_text(1, 4_000)
    texts = [
        f"{generate_text(2, 7)} {passage}",
        f"{generate_text(3, 300)}{passage} end",
        generate_text(4, 2_000),
    ]
    actual = collect_sorted(
        bpe.encode_documents(
            documents(spark, enumerate(texts)), vocabulary, block_bytes=1
        )
    )
    assert (
        actual[0]["reused_bytes"]
        == actual[1]["reused_bytes"]
        > 0.9 * len(passage.encode())
    )
    assert actual[2]["reused_bytes"] == 0


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=6).map("".join),
        max_size=8,
    )
)
def test_repairs_arbitrary_chunk_boundaries(vocabulary, tokenizer, chunks):
    repaired = bpe.repair_chunk_boundaries(
        [chunk.encode() for chunk in chunks],
        list(map(vocabulary.encode, chunks)),
        vocabulary,
    )
    assert repaired == tokenizer.encode("".join(chunks)).ids


def test_pretokenization_matches_tokenizer_across_code_points(vocabulary, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    contexts = [
        f"{chr(code_point)}'s {chr(code_point)}1\n\n{chr(code_point)}"
        for code_point in code_points
    ]
    texts = [
        "".join(contexts[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    expected = [encoding.ids for encoding in tokenizer.encode_batch_fast(texts)]
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, expected)
        if vocabulary.encode(text) != ids
    ] == []


def test_decoding_malformed_id_lists_matches_tokenizer(vocabulary, tokenizer):
    id_lists = [[], tokenizer.encode("😀").ids[:1], [50256, 64], [64, 99_999, 65]]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert vocabulary.decode(pa.array([*id_lists, None], pa.list_(pa.int32()))) == [
        *expected,
        "",
    ]


def test_rejects_tokenizer_with_normaliser(definition):
    with pytest.raises(ValueError):
        Vocabulary(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
        )
