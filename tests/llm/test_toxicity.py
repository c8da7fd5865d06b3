"""Tests for weak supervision using simulated labeling functions and held-out labels. Toxic examples are synthetic."""

import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from cropstar.llm import queries
from cropstar.llm.label_model import LabelModel
from cropstar.llm.tables import read_table
from cropstar.llm.toxicity import score_toxicity, train_toxicity
from cropstar.llm.voters import Voters
from tests.llm.support import (
    DOCS_DDL,
    make_docs,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

SLANG = ["zorblax", "quibnak", "yarghul"]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_positive_rates = [0.9, 0.6, 0.7, 0.5, 0.8]
    false_positive_rates = [0.02, 0.01, 0.05, 0.2, 0.03]
    y_true = rng.random(200_000) < 0.2
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], true_positive_rates, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior[1] == approx(0.2, abs=0.02)
    assert model.rates[:, :5, 1] == approx(
        np.array([false_positive_rates, true_positive_rates]), abs=0.05
    )
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]]))[0] < 0.1
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 3) == y_true
    ).mean()


@pytest.mark.parametrize(
    "text, firing",
    [
        ("What a MORON.", {"insults", "dense_hits"}),
        (
            "Oh, shut up. I'll kill you, f**k",
            {"dismissal", "threat", "masked_profanity"},
        ),
        ("An oxymoron about a shutter", set()),
    ],
)
def test_labeling_functions_match_whole_words_and_phrases(text, firing):
    voters = Voters(np.empty(0, np.uint64))
    assert {
        name
        for name, matched in zip(voters.names, voters.unpack(voters.vote([text]))[0])
        if matched
    } == firing


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_prose(rng, 40)} You stupid {rng.choice(['idiot', 'moron'])}, {' '.join(SLANG)}!"
        for _ in range(40)
    ]
    model = train_toxicity(
        make_docs(spark, toxic_texts + [generate_prose(rng, 45) for _ in range(300)])
    )
    long_text = generate_prose(rng, 100_000)
    rows = [
        (1, f"{generate_prose(rng, 30)} {' '.join(SLANG * 2)}"),
        (2, generate_prose(rng, 40)),
        (3, None),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    rows += [(6, f"{long_text} {toxic_texts[0] * 2000}"), (None, toxic_texts[0])]
    scored_df = score_toxicity(
        with_conflicting_columns(
            make_df(spark, DOCS_DDL, rows), "score", "predicted", "votes"
        ),
        model,
    )
    assert [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1, 1, 0, 0, 0, 0, 0, 1]
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(rows)


def test_labels_add_labeling_functions_and_duplicates_do_not_bias_benign_words(spark):
    rng = random.Random(3)
    benign_text = generate_prose(rng, 150)
    toxic_texts = [
        f"{generate_prose(rng, 60)} {' '.join(rng.sample(SLANG, 2))}" for _ in range(60)
    ]
    toxic_texts += [f"{benign_text} {SLANG[0]} {n}" for n in range(300)]
    docs_df = with_conflicting_columns(
        make_docs(spark, toxic_texts + [generate_prose(rng, 60) for _ in range(500)]),
        "target",
        "toxic",
        "weight",
    )
    labels = [(n, int(n < len(toxic_texts))) for n in range(0, 860, 2)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (10_000, 1),
    ]
    model = train_toxicity(docs_df, make_df(spark, "doc_id long, toxic int", labels))
    unseen_df = make_docs(
        spark,
        [
            f"{generate_prose(rng, 60)} {SLANG[1]} {SLANG[2]}",
            " ".join(reversed(benign_text.split())),
        ],
    )
    assert collect_sorted_rows(
        score_toxicity(unseen_df, model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


def test_empty_input_returns_no_scores(spark):
    assert score_toxicity(
        make_docs(spark, []), train_toxicity(make_docs(spark, []))
    ).isEmpty()


def test_query_predicts_held_out_labels(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    scored_df = queries.document_toxicity(spark, tables_dir).where("held_out")
    held_out_pdf = scored_df.join(
        read_table(spark, tables_dir, "labels"), "doc_id"
    ).toPandas()
    recall_by_class = (
        (held_out_pdf.predicted == held_out_pdf.toxic)
        .groupby(held_out_pdf.toxic)
        .mean()
    )
    assert recall_by_class[0] >= 0.99 and recall_by_class[1] >= 0.85


def test_query_does_not_leak_held_out_labels_into_training(spark, tables, tmp_path):
    scored_df = queries.document_toxicity(spark, tables)
    is_held_out = col("doc_id").isin(
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(scored_df.where("held_out"), "doc_id")
        ]
    )
    flipped_labels_df = read_table(spark, tables, "labels").withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    )
    flipped_labels_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    shutil.copy(f"{tables}/documents.parquet", tmp_path)
    assert collect_sorted_rows(
        queries.document_toxicity(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
