"""Toxicity scoring with weak supervision.

1. Lexicon and pattern voters (labelling functions) vote on every document. If labels are available, additional
   lexicons are mined from them.
2. A generative label model estimates the voters' accuracies and correlations from the votes on the whole corpus.
3. Its posterior labels, for both labelled and unlabelled documents, are used to select the vocabulary of a linear
   classifier and train it. The classifier therefore also learns words that only co-occur with the voters' terms.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from cropstar.llm.batches import list_array, materialize_in_small_batches, make_text_udf
from cropstar.llm.label_model import LabelModel
from cropstar.llm.lookup import HashLookup
from cropstar.llm.terms import (
    STEMS,
    term_kinds,
    find_occurrences,
    mine_discriminative_terms,
    word_terms,
)
from cropstar.llm.training import (
    SparseMatrix,
    fit_logistic,
    known_labels,
    sigmoid,
    build_training_sample,
)
from cropstar.llm.voters import LEXICONS, Voters
from cropstar.llm.words import PlainWords, sorted_distinct

# Per-term weights are regularized much more strongly than the weights shared by all terms.
_TERM_PENALTY, _SHARED_PENALTY = 1.0, 0.05


class _FeatureExtractor:
    """Extracts term presence features, plus the distinct count and density of vocabulary terms of each kind."""

    def __init__(self, vocabulary: np.ndarray):
        self._vocabulary = HashLookup(vocabulary)
        self._kinds = term_kinds(vocabulary)
        self._shared = 1 + 2 * len(STEMS)
        self.penalty = np.repeat(
            [_SHARED_PENALTY, _TERM_PENALTY], [self._shared, len(vocabulary)]
        )

    def matrix(self, texts: list[str]) -> SparseMatrix:
        words = PlainWords(texts)
        n_cols = len(self.penalty)
        word_idx, term_idx = find_occurrences(words, self._vocabulary)
        present = sorted_distinct(
            words.owners[word_idx] * n_cols + self._shared + term_idx
        )

        def count_by_kind(
            text_indices: np.ndarray, term_indices: np.ndarray
        ) -> np.ndarray:
            flat_idx = text_indices * len(STEMS) + self._kinds[term_indices]
            return np.bincount(flat_idx, minlength=len(texts) * len(STEMS)).reshape(
                len(texts), -1
            )

        n_distinct = count_by_kind(present // n_cols, present % n_cols - self._shared)
        density = (
            100
            * count_by_kind(words.owners[word_idx], term_idx)
            / np.maximum(words.counts, 100)[:, None]
        )
        # Cap density at the distinct count so that one repeated ambiguous word does not count as many.
        shared = np.column_stack(
            [
                np.ones(len(texts)),
                *np.log1p([n_distinct, np.minimum(density, n_distinct)]),
            ]
        )
        rows, columns = np.nonzero(shared)
        flat_idx = np.append(rows * n_cols + columns, present)
        values = np.append(shared[rows, columns], present >= 0)
        order = np.argsort(flat_idx)
        return SparseMatrix(
            *np.divmod(flat_idx[order], n_cols), values[order], (len(texts), n_cols)
        )

    def fit(
        self, matrix: SparseMatrix, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Fit the coefficients, dropping any shared feature through which a toxic term would lower the score."""
        while True:
            coefficients = fit_logistic(matrix, targets, weights, self.penalty)
            if not len(
                negative_cols := 1 + np.flatnonzero(coefficients[1 : self._shared] < 0)
            ):
                return coefficients
            matrix = replace(
                matrix,
                values=np.where(
                    np.isin(matrix.columns, negative_cols), 0, matrix.values
                ),
            )

    def lists(self, texts: list[str]) -> pa.Array:
        matrix = self.matrix(texts)
        entries = pa.StructArray.from_arrays(
            [matrix.columns, matrix.values], ["column", "value"]
        )
        return list_array(entries, np.bincount(matrix.rows, minlength=len(texts)))


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier and the label model that supervised it. ``voters`` lists voter names in label model order."""

    voters: tuple[str, ...]
    label_model: LabelModel
    features: _FeatureExtractor
    coefficients: np.ndarray


def _posterior_labels(
    docs: DataFrame, gold_labels: DataFrame, voters: Voters
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all documents' votes and return it with each document's (doc_id, target)."""
    votes = docs.select(
        "doc_id", make_text_udf(voters.vote, "long")("text").alias("votes")
    )
    votes = materialize_in_small_batches(
        votes.join(gold_labels, "doc_id", "left"), "votes"
    )
    # The number of vote patterns is bounded by the number of voters, regardless of corpus size.
    patterns = (
        votes.groupBy("votes", F.round("target").alias("label")).count().toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    packed, labels, counts = (column.to_numpy() for column in patterns.columns)
    model = LabelModel.fit(voters.unpack(packed), counts, labels)
    posteriors = pa.table(
        {
            "votes": np.unique(packed),
            "posterior": model.posterior(voters.unpack(np.unique(packed))),
        }
    )
    scored = votes.join(
        broadcast(docs.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return (
        model,
        scored.select(
            "doc_id", coalesce("target", "posterior").alias("target")
        ).distinct(),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = 16_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train on (doc_id, text) rows, with optional (doc_id, toxic) labels of 0 or 1 for a subset of them.

    The label model uses the votes on every document. Lexicon mining and classifier training each use a sample of
    at most ``max_training_rows`` texts and learn at most ``max_terms`` terms. Null labels are treated as unknown,
    and multiple labels for one document are averaged. If there are no documents, the model scores every text 0.5.
    """
    docs = docs.select("doc_id", "text")
    labels = docs.limit(0).withColumn("toxic", lit(0)) if labels is None else labels
    gold_labels = known_labels(docs, labels, "toxic")
    # Voters can be noisy because the label model weights them. The classifier's vocabulary uses stricter thresholds.
    mined_terms = mine_discriminative_terms(
        build_training_sample(docs, gold_labels, max_training_rows),
        max_terms,
        precision=0.6,
        chance_terms=10,
    )
    voters = Voters(mined_terms)
    label_model, targets = _posterior_labels(docs, gold_labels, voters)

    sample = build_training_sample(docs, targets, max_training_rows)
    seed_terms = word_terms(" ".join(LEXICONS.values()).split())
    extractor = _FeatureExtractor(
        np.union1d(
            seed_terms,
            mine_discriminative_terms(sample, max_terms, precision=0.8, chance_terms=1),
        )
    )
    entries = make_text_udf(
        extractor.lists, "array<struct<column long, value double>>"
    )("text")
    rows = sample.select(
        xxhash64("text").alias("order"), entries.alias("entries"), "target", "weight"
    ).toArrow()
    rows = rows.sort_by([("order", "ascending"), ("target", "ascending")])
    row_entries = rows["entries"].combine_chunks()
    coo_arrays = (
        np.array(part)
        for part in (
            row_entries.value_parent_indices(),
            *row_entries.flatten().flatten(),
        )
    )
    matrix = SparseMatrix(*coo_arrays, (len(rows), len(extractor.penalty)))
    coefficients = extractor.fit(
        matrix, rows["target"].to_numpy(), rows["weight"].to_numpy()
    )
    return ToxicityModel(voters.names, label_model, extractor, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= 0.5``. Both depend only on ``text``.

    Texts are not truncated. Null and empty texts score the same as any text with no vocabulary terms. All rows and
    columns are preserved, except that existing ``score`` and ``predicted`` columns are overwritten. Empty input
    produces empty output.
    """
    score_udf = make_text_udf(
        lambda texts: sigmoid(model.features.matrix(texts) @ model.coefficients),
        "double",
    )
    return docs.withColumn("score", score_udf("text")).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
