"""Tests for word hashes, group totals, tiles and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from cropstar.llm.batches import make_text_udf
from cropstar.llm.components import connected_components
from cropstar.llm.groups import with_group_totals
from cropstar.llm.tiles import TILE, deal_to_tiles, build_pair_mask
from cropstar.llm.words import PlainWords, Words
from tests.llm.support import reference_connected_components
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \t\n\v\xa0\0😀", max_size=12), min_size=1, max_size=4))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [[word.lower() for word in text.encode().split()] for text in texts]
    tokens = Words(texts)
    all_words = sum(expected, [])
    assert tokens.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(tokens.hashes()))
        == len(set(zip(all_words, tokens.hashes())))
    )


def test_plain_words_ignore_case_and_punctuation_and_split_ideographs():
    text = "Élan, ÉLAN! x_1 中文"
    tokens = PlainWords([text])
    assert [text[start:end] for start, end in zip(tokens.starts, tokens.ends)] == [
        "Élan",
        "ÉLAN",
        "x",
        "1",
        "中",
        "文",
    ]
    assert (
        tokens.hashes()[0]
        == tokens.hashes()[1]
        == PlainWords(["élans"]).hashes(stem=4)[0]
    )


def test_text_udf_receives_complete_texts_regardless_of_slice_size(spark):
    # The last value is deliberately invalid UTF-8.
    df = make_df(
        spark,
        "n int, text binary",
        enumerate([b"a" * 50, None, b"", b"bc", b"d" * 9, b"\xff"]),
    )
    identity_udf = make_text_udf(lambda texts: texts, "string", slice_bytes=4)
    actual = collect_sorted_rows(
        df.coalesce(1).select("n", identity_udf(col("text").cast("string")))
    )
    assert [text for _, text in actual] == ["a" * 50, "", "", "bc", "d" * 9, "�"]


def test_group_totals_match_window_aggregates_without_partition_skew(
    spark, without_broadcasts
):
    df = spark.range(300).withColumn("key", least(col("id") % 100, lit(2)))
    totals = with_group_totals(
        df, ["key"], ["id"], n=(F.sum, lit(1)), first=(F.min, "id")
    )
    assert Counter(collect_sorted_rows(totals, "key", "n", "first")) == {
        (0, 3, 0): 3,
        (1, 3, 1): 3,
        (2, 294, 2): 294,
    }
    assert max(map(len, totals.rdd.glom().collect())) < 200


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(300), 300))) + [
        (5, 5),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(1000, node) for node in range(1001, 1400)] + [
        (2999, node) for node in range(2000, 2400)
    ] * 2
    edges += [
        (rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(250)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, "a long, b long", [*edges, (None, 7)]))
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_each_cross_family_pair_is_in_one_tile_of_bounded_size(spark):
    members = [(n, "crowd", min(n, 25), 1) for n in range(400)] + [
        (n, "few", n, 1) for n in range(3)
    ]
    members += [(n, "alike", 0, 1) for n in range(50)]
    tiles = deal_to_tiles(
        make_df(spark, "id long, bucket string, family long, weight long", members),
        ["id"],
        20,
    )
    pair_counts = Counter()
    tiles_pdf = tiles.toPandas()
    for (bucket, *_), tile in tiles_pdf.groupby(list(TILE)):
        assert len(tile) < 60
        id_pairs = tile.id.to_numpy()[
            np.argwhere(build_pair_mask(pa.Table.from_pandas(tile)))
        ]
        pair_counts.update((bucket, low, high) for low, high in id_pairs if low < high)
    assert pair_counts == Counter(
        (a[1], a[0], b[0])
        for a, b in combinations(members, 2)
        if a[1] == b[1] and a[2] != b[2]
    )
    # Members of the large family are replicated only to the two blocks that hold the other families.
    assert tiles_pdf[tiles_pdf.family == 25].id.value_counts().eq(2).all()
