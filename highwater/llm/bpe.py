"""BPE encoding and decoding. Encoding reuses the tokens of content-defined chunks across documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm import arrays
from highwater.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from highwater.llm.vocabulary import Vocabulary
from highwater.operators.joins import salted_join
from highwater.runtime import (
    ScratchStorage,
    broadcast_by_value,
    clean_up_shuffle_files,
    durable,
)

CHUNK_BYTES = 512

_HASH_WINDOW = 16
_DECODE_BATCH_SIZE = 1 << 19


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add token `ids` and `reused_bytes` columns. The ids are identical to encoding each text as a whole.

    A rolling hash splits texts into chunks of about `chunk_bytes`, so a passage is split the same way
    wherever it appears. A chunk that occurs more than once in the corpus, identified by a 128-bit
    digest, is encoded once and its tokens are sent to every block that contains it. The text around
    each chunk boundary is then re-encoded until the result matches the existing tokens.

    `reused_bytes` counts the bytes in these repeated chunks. Null and empty texts have no tokens.
    Duplicate rows get identical results. Other columns pass through unless they share an output column's name.
    """
    spark = docs.sparkSession
    shared = broadcast_by_value(spark, vocabulary)
    blocks = DocumentBlocks(docs, block_bytes)
    with ScratchStorage("zstd") as scratch:
        counts_df = scratch.keep(
            blocks.map(partial(_count_chunks, chunk_bytes), "digest binary, uses long")
        )
        # Pick the owning block by hash, so that no single block has to encode all the common chunks.
        owner_block = F.min_by("block", F.xxhash64("digest", "block")).alias("block")
        assignments_df = (
            counts_df.groupBy("digest")
            .agg(F.sum("uses").alias("uses"), owner_block)
            .filter("uses > 1")
            .drop("uses")
        )
        encoded_df = blocks.map_with(
            assignments_df,
            partial(_encode_assigned_chunks, shared, chunk_bytes),
            "digest binary, tokens binary",
        )
        encoded_df = scratch.keep(encoded_df.drop("block"))
        clean_up_shuffle_files(spark)
        cached_tokens_df = durable(
            salted_join(counts_df.drop("uses"), encoded_df, "digest", "block")
        )
    clean_up_shuffle_files(spark)
    return blocks.annotate(
        cached_tokens_df,
        partial(_encode_block, shared, chunk_bytes),
        "ids array<int>, reused_bytes long",
    )


def decode_tokens(
    spark: SparkSession, ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode a column of token ids to text, including special tokens. Null decodes to an empty string."""
    shared = broadcast_by_value(spark, vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = arrays.batch_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
        )
        return pa.concat_arrays(
            [
                pa.array(shared.value.decode(id_lists[batch]), pa.string())
                for batch in slices
            ]
        )

    return F.arrow_udf(decode_batch, "string")(ids)


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield each text's chunks, splitting at character boundaries where the rolling hash is below a threshold."""
    data, offsets = arrays.flatten_bytes(texts)
    cuts = (
        np.flatnonzero(
            arrays.rolling_hashes(data[:-1], _HASH_WINDOW) < (2**64 - 1) // chunk_bytes
        )
        + _HASH_WINDOW
    )
    cuts = cuts[data[cuts] >> 6 != 0b10]
    content = data.tobytes()
    min_chunk_bytes = max(chunk_bytes // 8, _HASH_WINDOW)
    for (start, end), text_cuts in zip(
        pairwise(offsets.tolist()), np.split(cuts, np.searchsorted(cuts, offsets[1:]))
    ):
        chunks = []
        for cut in text_cuts.tolist():
            if cut - start >= min_chunk_bytes:
                chunks.append(content[start:cut])
                start = cut
        yield [*chunks, content[start:end]] if end > start else chunks


def repair_chunk_boundaries(
    chunks: Sequence[bytes], encodings: Sequence[list[int]], vocabulary: Vocabulary
) -> list[int]:
    """Merge per-chunk encodings into the encoding of the whole text.

    A window around each chunk boundary is repeatedly widened by one word on each side and
    re-encoded, until re-encoding no longer changes its tokens.
    """
    content = b"".join(chunks)
    tokens = list(chain.from_iterable(encodings))
    token_sizes = vocabulary.sizes
    output, consumed = [], 0
    for boundary, offset in zip(
        accumulate(map(len, encodings[:-1])), accumulate(map(len, chunks))
    ):
        if boundary <= consumed:
            continue
        output += tokens[consumed:boundary]
        consumed = boundary
        start = offset
        end = offset
        window = []
        converged = False
        while not converged:
            prefix_len, prev_consumed = len(output), consumed
            while prefix_len and (
                prefix_len == len(output) or not _is_word_boundary(content, start)
            ):
                prefix_len -= 1
                start -= token_sizes[output[prefix_len]]
            while consumed < len(tokens) and (
                consumed == prev_consumed or not _is_word_boundary(content, end)
            ):
                end += token_sizes[tokens[consumed]]
                consumed += 1
            existing_tokens = (
                output[prefix_len:] + window + tokens[prev_consumed:consumed]
            )
            del output[prefix_len:]
            window = vocabulary.encode(content[start:end].decode())
            converged = window == existing_tokens
        output += window
    return output + tokens[consumed:]


def _is_word_boundary(content: bytes, offset: int) -> bool:
    """Return whether whitespace starts at `offset`. No token spans it, and the two sides encode independently."""
    if content[offset] not in b" \n":
        return False
    return (
        not content[max(offset - 3, 0) : offset].decode(errors="replace")[-1:].isspace()
    )


def _count_chunks(chunk_bytes: int, texts: pa.Array) -> Columns:
    counts = Counter(
        map(
            xxhash.xxh3_128_digest,
            chain.from_iterable(split_into_chunks(texts, chunk_bytes)),
        )
    )
    return {"digest": list(counts), "uses": list(counts.values())}


def _encode_assigned_chunks(
    shared: Broadcast, chunk_bytes: int, texts: pa.Array, owned: pa.Table
) -> Columns:
    vocabulary = shared.value
    digests = owned["digest"].to_pylist()
    chunks_by_digest = {
        xxhash.xxh3_128_digest(chunk): chunk
        for chunk in chain.from_iterable(split_into_chunks(texts, chunk_bytes))
    }
    encodings = (
        vocabulary.encode(chunks_by_digest[digest].decode()) for digest in digests
    )
    return {
        "digest": digests,
        "tokens": [np.array(ids, vocabulary.id_type).tobytes() for ids in encodings],
    }


def _encode_block(
    shared: Broadcast, chunk_bytes: int, texts: pa.Array, deliveries: pa.Table
) -> Columns:
    vocabulary = shared.value
    token_cache = dict(
        zip(deliveries["digest"].to_pylist(), deliveries["tokens"].to_pylist())
    )
    ids, reused_bytes = [], []
    for chunks in split_into_chunks(texts, chunk_bytes):
        cached_tokens = [
            token_cache.get(xxhash.xxh3_128_digest(chunk)) for chunk in chunks
        ]
        encodings = [
            (
                np.frombuffer(tokens, vocabulary.id_type).tolist()
                if tokens
                else vocabulary.encode(chunk.decode())
            )
            for chunk, tokens in zip(chunks, cached_tokens)
        ]
        ids.append(
            np.array(repair_chunk_boundaries(chunks, encodings, vocabulary), np.int32)
        )
        reused_bytes.append(
            sum(len(chunk) for chunk, tokens in zip(chunks, cached_tokens) if tokens)
        )
    offsets = arrays.sizes_to_offsets(np.array([len(tokens) for tokens in ids]))
    return {
        "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
        "reused_bytes": reused_bytes,
    }
