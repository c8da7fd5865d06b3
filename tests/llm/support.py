"""Synthetic text generators and brute-force reference helpers for the corpus tests."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wä".split()
VOCABULARY = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]
COMMON_WORDS = "the of and to in is".split()
DOCS_DDL = "doc_id long, text string"


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        rng.choice(COMMON_WORDS if rng.random() < 0.3 else VOCABULARY)
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    sentences = (words(rng, min(9, n_words - start)) for start in range(0, n_words, 9))
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def make_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, DOCS_DDL, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(col_names, lit("junk")))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
