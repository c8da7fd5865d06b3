"""Tests for each stage of the corpus pipeline. The card number in the test data is a published example."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from cropstar.llm.settings import tokenizer_file
from cropstar.llm.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.llm.test_minhash_dedup import brute_force_dedup
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
UNLABELLED = 10**9
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tables, monkeypatch):
    input_dfs = []

    def capture_input(stage):
        return lambda session, docs_df, tables_dir: input_dfs.append(docs_df) or stage(
            session, docs_df, tables_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in STAGES.items()],
    )
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, tables), "doc_id", "piece", "ids"
    )
    source_df, *output_dfs = input_dfs
    assert all(df.dtypes == source_df.dtypes for df in output_dfs)
    raw, high_quality, deduplicated, decontaminated, pseudonymized = (
        dict(collect_sorted_rows(df, "doc_id", "text"))
        for df in (source_df, *output_dfs)
    )

    labels = collect_sorted_rows(
        read_table(spark, tables, "labels"), "doc_id", "quality"
    )
    assert (
        high_quality.items() < raw.items()
        and np.mean([(doc_id in high_quality) == quality for doc_id, quality in labels])
        >= 0.98
    )
    assert (
        list(deduplicated)
        == [
            doc_id
            for doc_id, *_, is_kept in brute_force_dedup(list(high_quality.items()), 5)
            if is_kept
        ]
        != list(high_quality)
    )
    benchmark_items = [
        text for _, text in collect_sorted_rows(read_table(spark, tables, "benchmark"))
    ]
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in deduplicated.items()
            if not any(item in text for item in benchmark_items)
        }
        != deduplicated
    )
    assert pseudonymized.keys() == decontaminated.keys() and all(
        pseudonymized[doc_id] != text
        for doc_id, text in decontaminated.items()
        if "@" in text
    )

    token_ids = np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert tokenizer.decode(token_ids) == "".join(
        text + tokenizer.decode([0]) for text in pseudonymized.values()
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [3, 3, 4, 5]),
        ("near_duplicates", [1, 2, 3, 5]),
        ("decontamination", [1, 2, 3, 3, 4, 5]),
        ("personal_data", [None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_tables, name, kept):
    labelled_df = read_table(spark, small_tables, "documents").join(
        read_table(spark, small_tables, "labels"), "doc_id"
    )
    prose = (
        labelled_df.filter("quality = 1 AND n_chars > 1500")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, prose),
        (3, prose),
        (4, f"{prose} 4111111111111111"),
        (5, "buy " * 200_000),
    ]
    docs_df = make_df(spark, DOCUMENTS_DDL, [(*row, None, None, None) for row in rows])
    docs_df = docs_df.withColumn("doc_id", col("doc_id") + UNLABELLED)
    result_df = STAGES[name](
        spark,
        with_conflicting_columns(
            docs_df, "kept", "rows", "row", "pseudonyms", "ids", "score"
        ),
        small_tables,
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    per_doc_df = result_df.filter("piece = 0") if name == "packing" else result_df
    assert [
        row[0]
        for row in collect_sorted_rows(per_doc_df.select(col("doc_id") - UNLABELLED))
    ] == kept
    assert STAGES[name](
        spark, make_df(spark, DOCUMENTS_DDL, []), small_tables
    ).isEmpty()
