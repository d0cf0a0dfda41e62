"""A byte-level BPE vocabulary loaded from a `tokenizers` JSON definition."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from highwater.llm.arrays import flatten_bytes

# The byte-level pre-tokenizer's split regex. BPE merges never cross the resulting boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to the same code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_FAST_CHARS = 1 << 16


class Vocabulary:
    """Encodes and decodes exactly as `tokenizers` does without added special tokens, truncation or padding.

    Only plain byte-level BPE is supported. When the merge order matches the token ID order, tiktoken
    produces the same tokens four times as fast, so it is used unless a text is very long or contains
    an added token.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        self._definition = tokenizer_json
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        token_to_id = config["model"]["vocab"] | self._added
        if not char_to_byte.keys() <= token_to_id.keys():
            raise ValueError("The vocabulary must have a token for every byte")
        self._pieces = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            self._pieces[token_id] = bytes(char_to_byte[char] for char in token)
        self.sizes = [len(piece) for piece in self._pieces]
        self.id_type = np.dtype("<u2" if len(self._pieces) <= 1 << 16 else "<u4")
        self._ranked = _ids_are_merge_ranks(config, Tokenizer.from_str(tokenizer_json))

    def encode(self, text: str) -> list[int]:
        if (
            self._ranked
            and len(text) <= _MAX_FAST_CHARS
            and not any(token in text for token in self._added)
        ):
            return self._fast.encode_ordinary(text)
        return self._general.encode(text, add_special_tokens=False).ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of IDs. Null lists become "", unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._pieces)),
            flat_ids,
            len(self._pieces),
        )
        data, offsets = flatten_bytes(self._piece_array.take(flat_ids))
        offsets = offsets[np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(offsets[:-1], offsets[1:])
        ]

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_fast", "_general", "_piece_array")
        }

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        added_ids = set(self._added.values())
        ranks = {
            piece: token_id
            for token_id, piece in enumerate(self._pieces)
            if piece and token_id not in added_ids
        }
        return tiktoken.Encoding(
            "highwater", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _piece_array(self) -> pa.Array:
        return pa.array([*self._pieces, b""], pa.large_binary())


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch("[!-~]+", token["content"]) for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without normalisation, prefix space or dropout can be encoded in chunks"
        )


def _ids_are_merge_ranks(config: dict, tokenizer: Tokenizer) -> bool:
    """Check whether merging by lowest resulting token ID is equivalent to following the merge list."""
    token_to_id = config["model"]["vocab"]
    merges: Sequence = config["model"]["merges"]
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in merges
    ]
    ids = [token_to_id[token] for token in merged_tokens]
    added_tokens = {token["content"] for token in config["added_tokens"]}
    merges_cover_vocab = {
        token for token in token_to_id if len(token) > 1
    } - added_tokens == set(merged_tokens)
    return (
        merges_cover_vocab
        and ids == sorted(set(ids))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )
