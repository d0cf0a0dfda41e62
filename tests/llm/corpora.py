"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from highwater.runtime import create_small_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "Bé",
    "or",
    "ñu",
    "sha",
    "Vi",
    "zel",
    "qua",
    "ix",
    "dro",
    "ße",
    "pen",
    "語",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a\x1cb\x85c d e \x00",
    "😀 " * 90,
    "x" * 700,
    "ab " * 300,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with clean, unusual and long texts, exact and near duplicates, a shared passage, and null or duplicate IDs."""
    passage = generate_text(1, 60)
    original = generate_text(2, 200)
    texts = [generate_text(100 + n, 5 + 9 * n) for n in range(20)]
    texts += [
        f"{generate_text(200 + n, n)}\n{passage}\t{generate_text(300 + n, 40 - n)}"
        for n in range(40)
    ]
    texts += [original] * 5 + [
        replace_random_words(original, n, 1 + n % 3) for n in range(15)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50)} {generate_text(4, 30)} {generate_text(3, 50)}",
        f"{generate_text(5, 30_000)} {passage}",
    ]
    duplicate_row = (900, generate_text(6, 70))
    invalid_id_rows = [
        (901, generate_text(7, 70)),
        (901, generate_text(8, 70)),
        (None, generate_text(9, 70)),
        (None, None),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *invalid_id_rows]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with the row index in column `n`."""
    indexed_rows = [(*row, n) for n, row in enumerate(rows)]
    return create_small_df(
        spark, indexed_rows, "doc_id long, text string, n int"
    ).repartition(partitions)


def collect_sorted(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["n"])


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
