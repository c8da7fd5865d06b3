"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cropstar.llm import minhash_dedup, queries
from cropstar.llm.bottom_k import SketchFilter, pairwise_intersection_sizes
from cropstar.llm.minhash_dedup import group_near_duplicates
from cropstar.llm.tables import read_table
from cropstar.llm.tiles import deal_to_tiles
from cropstar.operators import skew
from tests.llm.support import (
    DOCS_DDL,
    make_docs,
    reference_connected_components,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_dedup(
    docs: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(shingles, edges).items()
    )


def replace_random_words(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(tokens)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word
        for i, word in enumerate(tokens)
    ]


def test_intersection_sizes_with_short_and_long_posting_lists():
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(10), 6) + rng.sample(range(10, 300), rng.randrange(30)))
        for _ in range(40)
    ]
    expected = [[len(a & b) * (a is not b) for b in sets] for a in sets]
    assert (
        pairwise_intersection_sizes(
            [np.array(sorted(values)) for values in sets]
        ).tolist()
        == expected
    )


def test_sketch_filter_accepts_similar_sets_and_rejects_dissimilar_sets():
    sketch_filter = SketchFilter.for_similarity(0.8, 64, 1e-6)
    hashes = np.random.default_rng(1).integers(2**62, size=(300, 1600))
    passed = [
        sketch_filter.passes(
            [np.sort(row[start : start + 900])[:64] for start in (0, 100, 600)]
        )[0, 1:]
        for row in hashes
    ]
    assert np.sum(passed, axis=0).tolist() == [300, 0]


@pytest.mark.parametrize(
    "block_size, max_broadcast", [(768, skew.MAX_BROADCAST_KEYS), (16, 0)]
)
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, block_size, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast)
    rng = random.Random(2)
    base_words = words(rng, 200)
    shared_passage = words(rng, 90)
    chain_words = words(rng, 900)
    texts = [
        replace_random_words(rng, base_words, rng.randrange(1, 8)) for _ in range(150)
    ] + [words(rng, 30)] * 100
    texts += [shared_passage + words(rng, rng.randrange(5, 60)) for _ in range(60)]
    texts += [chain_words[start : start + 300] for start in range(0, 600, 30)] + [
        words(rng, 80) for _ in range(50)
    ]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    groups_df = group_near_duplicates(
        make_docs(spark, texts).repartition(5), block_size=block_size
    )
    assert collect_sorted_rows(groups_df) == brute_force_dedup(
        list(enumerate(texts)), 5
    )


@pytest.mark.parametrize(
    "own_words, bare_template", [(2, False), (18, False), (18, True), (60, True)]
)
def test_work_scales_linearly_for_pages_sharing_a_template(
    spark, monkeypatch, own_words, bare_template
):
    rng, tiled_dfs = random.Random(4), []
    template = " ".join(words(rng, 100))
    texts = [
        f"{template} {' '.join(f'{n}-{i}' for i in range(own_words))}"
        for n in range(2000)
    ]

    def tiling_spy(*args):
        tiled_dfs.append(deal_to_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(minhash_dedup, "deal_to_tiles", tiling_spy)
    groups_df = group_near_duplicates(
        make_docs(spark, texts + [template] * bare_template), block_size=20
    )
    all_connected = own_words == 2 or own_words == 18 and bare_template
    assert groups_df.filter("kept").count() == (
        1 if all_connected else groups_df.count()
    )
    assert (
        tiled_dfs[0]
        .filter("doc_id < 2000")
        .groupBy("doc_id", "bucket")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = generate_prose(random.Random(3), 150_000)
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A  b\tc d e f g\nh"),
        (3, "a b c d e f g"),
        (4, "É x"),
        (5, "é x"),
        (6, "É X"),
    ]
    rows += [
        (7, None),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, " \n"),
        (None, "É x"),
        (6, "É X"),
        (12, "É\xa0x"),
    ]
    rows += [
        (13, long_text),
        (14, f"{long_text} more"),
        (15, long_text[: len(long_text) // 2]),
        (16, "é x"),
        (16, "z"),
        (17, "z"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_DDL, rows), "digest", "variant", "kept", "sketch", "_salt"
    )
    actual = collect_sorted_rows(group_near_duplicates(docs_df))
    assert [row[:3] for row in actual[:14]] == [
        *[
            (None, 1, None),
            (1, 5, 1),
            (2, 4, 1),
            (3, 3, 3),
            (4, 1, 4),
            (5, 1, 5),
            (6, 1, 4),
            (6, 1, 4),
        ],
        *[(n, 0, n) for n in range(7, 12)],
        (12, 1, 12),
    ]
    assert [row[2] for row in actual[14:]] == [13, 13, 15, 5, 5, 5]
    assert all(
        is_kept == (doc_id == component) for doc_id, _, component, is_kept in actual
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(group_near_duplicates(make_docs(spark, []))) == []


def test_query_matches_brute_force_on_full_table(spark, tables):
    expected = brute_force_dedup(
        collect_sorted_rows(read_table(spark, tables, "documents"), "doc_id", "text"), 4
    )
    assert collect_sorted_rows(
        queries.text_duplicates(spark, tables)
    ) == expected and not all(row[3] for row in expected)
