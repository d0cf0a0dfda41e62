"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike `rand()`, they do not depend on row order or partitioning, so task retries and
reruns on a different data layout produce the same values.
"""

from __future__ import annotations

from highwater.functions.sql import array, text


def sampling_hash(key: str, seed: int | str) -> str:
    """Return a sort key for reproducible sampling: the MD5 hex of `key|seed`. Lower hashes are sampled first."""
    return f"md5(concat(string({key}), {text(f'|{seed}')}))"


def uniform(*hash_inputs: object) -> str:
    """Draw a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned({_hash(*hash_inputs)}, 12) + 0.5D) / {2**52}D)"


def normal(index: int, *hash_inputs: object) -> str:
    """Draw a row's independent standard normal value at `index`. The Box-Muller transform yields them in pairs."""
    pair_index, is_second = divmod(index, 2)
    u1, u2 = (
        uniform(_hash(*hash_inputs), 2 * pair_index + offset) for offset in (0, 1)
    )
    return f"(sqrt(-2 * ln({u1})) * {'sin' if is_second else 'cos'}(2 * pi() * {u2}))"


def distinct_random_ints(count: int, *hash_inputs: object) -> str:
    """Draw an array of `count` random integers. The low bits hold the array index, which guarantees uniqueness."""
    index_bits = count.bit_length()
    return array(
        f"(shiftleft({_hash(*hash_inputs, index)}, {index_bits}) | {index})"
        for index in range(count)
    )


def _hash(*hash_inputs: object) -> str:
    return f"xxhash64({', '.join(map(str, hash_inputs))})"
