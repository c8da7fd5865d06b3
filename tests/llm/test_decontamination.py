"""Tests for benchmark contamination detection against exact edit distance. The benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropstar.crosscheck import load_sql
from cropstar.llm import queries
from cropstar.llm.cgk import WindowHasher
from cropstar.llm.decontamination import find_passages, flag_contaminated
from cropstar.llm.edit_distance import find_closest_substring
from tests.llm.support import (
    DOCS_DDL,
    make_docs,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_DDL = "item_id long, text string"
QUESTION = "Which river runs through the old town of Vodemi and floods it?"


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_symbol != pattern_symbol),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    tokens = tokens.copy()
    for i in sorted(rng.sample(range(len(tokens)), n_edits), reverse=True):
        tokens[i : i + 1] = rng.choice([[], ["other"], ["extra", tokens[i]]])
    return tokens


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=20))
def test_closest_substring_matches_dynamic_programming(pattern, text):
    edits, start, end = find_closest_substring(pattern, text, len(pattern))
    assert (
        edits
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[start:end])
    )
    assert find_closest_substring(pattern, text, edits - 1) is None


def test_embedding_maps_shifted_window_to_small_hamming_distance():
    symbols = np.random.default_rng(1).integers(1, 2**63, 200, dtype=np.uint64)
    windows = np.concatenate(
        [symbols[:60], np.delete(symbols[:61], 5), symbols[100:160]]
    )
    original, shifted, unrelated = (
        WindowHasher.draw(60, range(100), 0).embed(windows, np.array([0, 60, 120])).T
    )
    assert (
        np.median((original != shifted).mean(axis=0))
        < 0.25
        < 0.9
        < (original != unrelated).mean()
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 3000])
def test_recall_and_precision_against_brute_force(spark, index_bytes):
    rng = random.Random(2)
    items = [
        words(rng, length)
        for length in (5, 7, 9, 12, 16, 19, 24, 33, 44, 54, 64, 100, 140, 400)
    ]
    injected = [
        (item_id, edits)
        for item_id, item in enumerate(items)
        for edits in [0, *[len(item) // 5] * 12, len(item) // 2]
    ]
    texts = [
        words(rng, rng.choice([0, 30]))
        + apply_random_edits(rng, items[item_id], edits)
        + words(rng, rng.choice([0, 9]))
        for item_id, edits in injected
    ]
    distances = [
        (doc_id, item_id, edit_distance(items[item_id], texts[doc_id], anywhere=True))
        for doc_id, (item_id, _) in enumerate(injected)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if edits <= len(items[item_id]) // 5
    }

    docs = make_docs(
        spark, [*map(" ".join, texts), *(generate_prose(rng, 200) for _ in range(100))]
    )
    benchmark = make_df(spark, ITEMS_DDL, enumerate(map(" ".join, items)))
    actual = set(
        collect_sorted_rows(
            find_passages(docs, benchmark, index_bytes=index_bytes),
            "doc_id",
            "item_id",
            "edits",
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected)
    assert all(edits > 0 for *_, edits in expected - actual)


def test_handles_edge_case_rows_ties_and_spans(spark):
    filler = generate_prose(random.Random(3), 300_000)
    uppercased = QUESTION.upper().replace(" ", ",\n")
    rows = [
        (1, None),
        (2, ""),
        (3, f"😀 {QUESTION} {QUESTION}"),
        (4, f"{filler} {uppercased}"),
        (None, QUESTION),
    ]
    rows += [
        (5, QUESTION[:29]),
        (6, QUESTION[29:]),
        (7, "Yes, sir."),
        (8, "问：天空为什么是蓝色的？"),
    ] * 2
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "yes sir"),
        (None, "天空为什么是蓝色的"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_DDL, rows), "item_id", "edits", "passages", "found_id"
    ).coalesce(1)
    passages = find_passages(
        docs, with_conflicting_columns(make_df(spark, ITEMS_DDL, items), "doc_id")
    )
    assert collect_sorted_rows(passages) == [
        (None, 1, 0, 0, len(QUESTION) - 1),
        (3, 1, 0, 2, len(QUESTION) + 1),
        (4, 1, 0, len(filler) + 1, len(filler) + len(uppercased)),
        (8, None, 0, 2, 11),
    ]
    flags = collect_sorted_rows(
        flag_contaminated(docs, passages), "doc_id", "contaminated"
    )
    assert len(flags) == len(rows) and [doc_id for doc_id, flag in flags if flag] == [
        None,
        3,
        4,
        8,
        8,
    ]


@pytest.mark.parametrize("texts, items", [([], [(1, QUESTION)]), ([QUESTION], [])])
def test_returns_no_passages_when_either_input_is_empty(spark, texts, items):
    assert (
        collect_sorted_rows(
            find_passages(make_docs(spark, texts), make_df(spark, ITEMS_DDL, items))
        )
        == []
    )


def test_query_flags_all_verbatim_passages_with_few_extra_matches(spark, tables, duck):
    verbatim = set(duck.sql(load_sql("llm/verbatim_passages")).fetchall())
    flagged = queries.benchmark_contamination(spark, tables).collect()
    actual = {
        (row.doc_id, passage.item_id) for row in flagged for passage in row.passages
    }
    assert verbatim and verbatim <= actual and len(actual) <= 1.1 * len(verbatim)
