"""Tests for tokenization against the reference tokenizer and for sequence packing against the optimum."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cropstar.llm import queries
from cropstar.llm.bins import best_fit_decreasing, lower_bound
from cropstar.llm.packing import assemble_sequences, pack
from cropstar.llm.settings import tokenizer_file
from cropstar.llm.tables import read_table
from cropstar.llm.tokens import TextEncoder, tokenize_to_pieces
from tests.llm.support import DOCS_DDL, generate_prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PIECES_DDL = "doc_id long, piece int, length long"
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "\xa0",
    " ",
    "中",
    "<|endoftext|>",
    "1",
    ".",
    "\0",
]


@cache
def loaded(
    filename: str = os.path.basename(tokenizer_file()),
) -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = (
        Path(tokenizer_file()).with_name(filename).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


def encode_token_ids(text: str | None) -> list[int]:
    return [*loaded()[0].encode(text or "", add_special_tokens=False).ids, 0]


def min_bin_count(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate([*bin_loads, 0])
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def assert_contiguous(packed_pdf: pd.DataFrame, capacity: int) -> None:
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (end_offsets == packed_pdf.offset + packed_pdf.length).all() and (
        end_offsets <= capacity
    ).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoder_ids_match_reference_tokenizer(name, texts):
    tokenizer, encoder = loaded(name)
    ids, offsets = encoder.encode(texts)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=8)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], int)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    assert_contiguous(
        pd.DataFrame({"sequence_id": bins, "offset": offsets, "length": lengths}),
        capacity,
    )
    assert (
        lower_bound(*np.unique(lengths, return_counts=True), capacity)
        <= min_bin_count(*case[::-1])
        <= len(set(bins))
    )


def test_best_fit_picks_fullest_bin_and_lower_bound_is_tighter_than_volume_bound():
    assert best_fit_decreasing(np.array([1, 4, 5, 7]), 10)[0].tolist() == [1, 1, 1, 0]
    assert lower_bound(np.array([35]), np.array([100]), 100) == 50
    assert lower_bound(np.array([30, 75]), np.array([30, 10]), 100) == 20


def test_exchange_rounds_reduce_padding_from_small_partitions(spark):
    rng = random.Random(1)
    pieces_df = make_df(
        spark,
        PIECES_DDL,
        [(n, 0, min(100, 1 + int(rng.expovariate(1 / 30)))) for n in range(3000)],
    )
    baseline, repacked = (
        pack(pieces_df, 100, partition_sequences=20, max_exchanges=rounds)
        for rounds in (0, 6)
    )
    assert (
        repacked.sequences - repacked.lower_bound
        < (baseline.sequences - baseline.lower_bound) / 4
    )
    packed_pdf = repacked.pieces.toPandas()
    assert_contiguous(packed_pdf, 100)
    assert (
        sorted(packed_pdf.doc_id) == list(range(3000))
        and packed_pdf.sequence_id.nunique() == repacked.sequences
    )
    assert collect_sorted_rows(
        pack(pieces_df.repartition(7), 100, 20, 0).pieces
    ) == collect_sorted_rows(baseline.pieces)


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    packing = pack(
        make_df(spark, PIECES_DDL, [(None, None, 30)] * 3000),
        100,
        partition_sequences=50,
    )
    packed_pdf = packing.pieces.toPandas()
    assert len(packed_pdf) == 3000 and packing.sequences == packing.lower_bound == 1000
    assert (packed_pdf.sequence_id // 2**24).value_counts().max() < 300


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 62),
        (4, "a" + " a" * 63),
        (5, generate_prose(random.Random(2), 20_000)),
    ]
    rows += [(6, "twice"), (6, "twice"), (None, "no id")]
    pieces_df = tokenize_to_pieces(
        with_conflicting_columns(make_df(spark, DOCS_DDL, rows), "piece", "ids"),
        tokenizer_file(),
        64,
    )
    packed_df = pack(
        with_conflicting_columns(pieces_df, "key", "row", "offset", "lot"), 64
    ).pieces
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    assert [row[:4] for row in packed_rows[1:6]] == [
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 64),
        (4, 0, 0, 1),
        (4, 1, 1, 64),
    ]
    for doc_id in {doc_id for doc_id, _ in rows}:
        parts = [
            sequences[sequence_id][offset : offset + length]
            for row_doc_id, *_, length, sequence_id, offset in packed_rows
            if row_doc_id == doc_id
        ]
        assert np.concatenate(parts).tolist() == [
            token_id
            for row_doc_id, text in rows
            if row_doc_id == doc_id
            for token_id in encode_token_ids(text)
        ]


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    packing = pack(tokenize_to_pieces(make_df(spark, DOCS_DDL, []), tokenizer_file()))
    assert (packing.pieces.count(), packing.sequences, packing.lower_bound) == (0, 0, 0)
    for length in (None, 0, 2049):
        with pytest.raises(ValueError, match="from 1 to 2048"):
            pack(make_df(spark, PIECES_DDL, [(1, 0, length)]))


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, tables):
    packed_pdf = queries.packed_pieces(spark, tables).toPandas()
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, tables, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode_token_ids(text), "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        parts = zip(starts, np.split(ids, starts[1:]))
        expected += [
            (doc_id, n, start, len(part), zlib.crc32(part))
            for n, (start, part) in enumerate(parts)
        ]
    assert list(packed_pdf.columns) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(packed_pdf.iloc[:, :5].itertuples(index=False, name=None)) == expected
    assert_contiguous(packed_pdf, 2048)
    assert (
        packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 2048 + 1
    )
