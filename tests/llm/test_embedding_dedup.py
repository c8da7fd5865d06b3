"""Tests for embedding deduplication against an all-pairs comparison, and for the underlying similarity estimates."""

import math

import numpy as np
import pytest
from pytest import approx

from cropstar.llm import queries
from cropstar.llm.binary_codes import Bands, Quantizer
from cropstar.llm.embedding_dedup import group_similar_vectors
from cropstar.llm.tables import read_table
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

DDL = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: np.ndarray | float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("dimensions, cosine", [(64, 0.9), (64, 0.0), (8, 0.9)])
def test_estimates_are_unbiased_with_expected_standard_deviation(dimensions, cosine):
    basis_vector = np.eye(dimensions)[0]
    pair = np.array(
        [
            basis_vector,
            make_vectors_at_cosine(np.random.default_rng(1), basis_vector, cosine),
        ]
    )
    errors = []
    for quantizer in (Quantizer(dimensions, seed) for seed in range(300)):
        bits, factors = quantizer.encode(pair)
        errors.append(
            (quantizer.estimates(bits, factors)[0, 1] - cosine)
            / quantizer.deviations(factors, cosine)[0, 1]
        )
    assert (np.mean(errors), np.std(errors)) == approx((0, 1), abs=0.17)


def test_lsh_bands_meet_target_recall_at_threshold():
    rng = np.random.default_rng(2)
    quantizer = Quantizer(64, 0)
    bands = Bands(12, 0.9, 0.02, 0)
    vectors = unit(rng.standard_normal((4000, 64)))
    keys, neighbour_keys = (
        bands.keys(quantizer.encode(batch)[0])
        for batch in (vectors, make_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert (keys == neighbour_keys).any(axis=1).mean() >= 0.97
    assert (keys[1:] == keys[:-1]).any(axis=1).mean() < 0.03


@pytest.mark.parametrize("block_size", [768, 60, 25])
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, block_size
):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.standard_normal((200, 48)))
    borderline = make_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.88, 0.92, (200, 1))
    )
    cluster = make_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (250, 1)), 1 - rng.exponential(0.01, (250, 1))
    )
    chain = [
        math.cos(angle) * base_vectors[1] + math.sin(angle) * base_vectors[2]
        for angle in np.arange(0.3, 3, 0.3)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                borderline * 7,
                cluster,
                chain,
                np.tile(base_vectors[3], (40, 1)),
            ]
        )
    )
    actual = group_similar_vectors(
        make_df(spark, DDL, enumerate(vectors.tolist())), block_size=block_size
    )
    assert collect_sorted_rows(actual) == brute_force_dedup(vectors)


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [1, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1, 0, 0, 0]),
        (11, [9, 3, 3, 1]),
        (12, [1, 0]),
        (13, [1e300, 1]),
        (None, [1, 0]),
    ]
    rows += [
        (14, [1e-300, 0]),
        (15, [-1, 0]),
        (15, [-1, 0]),
        (16, [1] * 700),
        (17, [2] * 700),
        (18, [3]),
        (19, [4]),
    ]
    actual = group_similar_vectors(
        with_conflicting_columns(
            make_df(spark, DDL, rows), "key", "digest", "kept", "code"
        )
    )
    assert collect_sorted_rows(actual) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[
            (10, 1, 10, True),
            (11, 1, 10, False),
            (12, 2, 12, True),
            (13, 2, 12, False),
            (14, 2, 12, False),
        ],
        *[(15, 1, 15, True)] * 2,
        *[(16, 1, 16, True), (17, 1, 16, False), (18, 1, 18, True), (19, 1, 18, False)],
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(group_similar_vectors(make_df(spark, DDL, []))) == []


def test_query_matches_brute_force_on_full_table(spark, tables):
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                read_table(spark, tables, "embeddings")
            )
        ]
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, tables)
    ) == brute_force_dedup(vectors)
