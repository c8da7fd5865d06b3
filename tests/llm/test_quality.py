"""Tests for the quality classifier on held-out labels and for site prior shrinkage. All sites are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from cropstar.llm import queries
from cropstar.llm.quality import combine_with_sites, score_quality, train_classifier
from cropstar.llm.tables import read_table
from cropstar.llm.text_statistics import STATISTICS, text_statistics
from cropstar.llm.training import fit_logistic, sigmoid, build_training_sample
from tests.llm.support import make_docs, generate_prose, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

EVIDENCE_DDL = "doc_id long, host string, path string, evidence double"
LABELS_DDL = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    actual = dict(zip(STATISTICS, text_statistics(["", "Go go go go!\n42 units."])[1]))
    assert actual == approx(
        {
            "log_words": math.log(7),
            "log_word_length": math.log1p(17 / 6),
            "short_words": 4 / 6,
            "wordless_words": 1 / 6,
        }
        | {
            "upper_case": 1 / 22,
            "digits": 2 / 22,
            "sentence_marks": 1 / 22,
            "symbols": 1 / 22,
            "line_breaks": 1 / 22,
        }
        | {"repeated_words": 2 / 6, "stutter": 2 / 6, "repeated_trigrams": 0}
    )


def test_fit_logistic_recovers_coefficients_from_soft_targets():
    features = np.random.default_rng(1).standard_normal((200, 3))
    true_coefs = np.array([2.0, -1.0, 0.0])
    assert fit_logistic(
        features, sigmoid(features @ true_coefs), np.ones(200), 1e-9
    ) == approx(true_coefs, abs=1e-2)


def test_training_sample_caps_size_keeps_minority_class_and_deduplicates(spark):
    rng = random.Random(1)
    docs_df = make_docs(
        spark, [generate_prose(rng, 20) for _ in range(600)] + ["the same text"] * 300
    )
    targets_df = docs_df.select(
        "doc_id", (col("doc_id") < 20).cast("double").alias("target")
    )
    sample_pdf = build_training_sample(docs_df, targets_df, max_rows=200).toPandas()
    assert (
        len(sample_pdf) <= 200
        and sample_pdf.target.sum() == 20
        and sample_pdf.text.is_unique
    )
    assert dict(zip(sample_pdf.target, sample_pdf.weight)) == approx({1: 1, 0: 8.8})


def test_site_priors_resolve_ambiguous_documents_and_shrink_for_sparse_sites(spark):
    sites = {
        ("good", "a"): [9] * 40,
        ("good", "b"): [9] * 40,
        ("good", "spam"): [-9] * 40,
        ("good", "new"): [],
    }
    sites |= {("bad", path): [-9] * 40 for path in "abc"} | {
        ("bad", "new"): [],
        ("fine", "a"): [9] * 40,
    }
    sites |= {
        ("fine", "b"): [9] * 40,
        ("mixed", "a"): [9, -9] * 150,
        ("sparse", "a"): [9],
        ("unknown", "a"): [],
    }
    rows = [
        (*site, evidence)
        for site, strong_evidence in sites.items()
        for evidence in [*strong_evidence, 0]
    ]
    scored_pdf = combine_with_sites(
        make_df(spark, EVIDENCE_DDL, [(n, *row) for n, row in enumerate(rows)]), 0.5
    ).toPandas()
    ambiguous_scores = (
        scored_pdf[scored_pdf.evidence == 0].set_index(["host", "path"]).score
    )
    expected_order = [
        ("good", "spam"),
        ("bad", "new"),
        ("unknown", "a"),
        ("good", "new"),
        ("sparse", "a"),
        ("good", "a"),
    ]
    assert ambiguous_scores[expected_order].diff().dropna().gt(0.01).all()
    assert ambiguous_scores[expected_order].iloc[[0, 2, -1]].tolist() == approx(
        [0, 0.5, 1], abs=0.03
    )
    assert ((scored_pdf.score > 0.5) == (scored_pdf.evidence > 0))[
        scored_pdf.evidence != 0
    ].all()


def test_identical_sites_get_corpus_prior(spark):
    rows = [
        (n, f"host{n // 40}", f"path{n // 20}", 30 if n % 4 else -30)
        for n in range(400)
    ]
    assert combine_with_sites(
        make_df(spark, EVIDENCE_DDL, rows), 0.5
    ).toPandas().path_quality.tolist() == approx([0.75] * 400)


def test_classifier_predicts_held_out_labels_and_handles_edge_case_rows(spark, tables):
    docs_df = read_table(spark, tables, "documents")
    labels_df = read_table(spark, tables, "labels")
    classifier = train_classifier(docs_df, labels_df.where("doc_id % 2 = 0"))
    site_cols = (col("source"), col("lang"))
    held_out_pdf = (
        score_quality(docs_df, classifier, *site_cols)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.kept == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.95

    good_text = (
        docs_df.join(labels_df.where("quality = 1"), "doc_id")
        .where("n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    texts = [None, "", " \n", good_text, good_text, good_text + " buy" * 300_000]
    edge_case_df = make_df(
        spark,
        "doc_id long, text string, source string, lang string",
        [(None, text, None, None) for text in texts],
    )
    scored_df = score_quality(
        with_conflicting_columns(
            edge_case_df, "host", "evidence", "score", "n", "total"
        ),
        classifier,
        *site_cols,
    )
    assert (
        collect_sorted_rows(scored_df, "host", "path", "kept")
        == [("", "", False)] * 4 + [("", "", True)] * 2
    )
    assert (
        collect_sorted_rows(scored_df.where("evidence IS NULL"), "score") == [(0,)] * 3
    )
    assert score_quality(docs_df.limit(0), classifier, *site_cols).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0), (9, 0)]])
def test_texts_are_kept_with_zero_evidence_when_a_class_is_missing(spark, labels):
    docs_df = make_docs(spark, ["one text", "$$$ $$$", None])
    scored_df = score_quality(
        docs_df,
        train_classifier(docs_df, make_df(spark, LABELS_DDL, labels)),
        lit("h"),
        lit("p"),
    )
    assert collect_sorted_rows(scored_df, "doc_id", "evidence", "kept") == [
        (0, 0, True),
        (1, 0, True),
        (2, None, False),
    ]


def test_query_scores_every_document(spark, small_tables):
    scored_pdf = queries.document_quality(spark, small_tables).toPandas()
    assert sorted(scored_pdf.doc_id) == [
        row[0]
        for row in collect_sorted_rows(read_table(spark, small_tables, "documents"))
    ]
    assert scored_pdf.score.between(0, 1).all() and 0.7 < scored_pdf.kept.mean() < 0.95
