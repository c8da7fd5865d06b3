"""Bounded sampling of training texts and logistic regression fitting."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, struct, when, xxhash64

from cropstar.llm.batches import make_text_udf
from cropstar.llm.words import Words
from cropstar.storage import materialize

_MAX_NEAR_DUPLICATES = 2
_FINGERPRINT_WORDS = 5
_TOLERANCE = 1e-7


def known_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, target) for documents labelled 0 or 1, averaging multiple labels for the same document."""
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("target")
    )
    return targets.join(docs.select("doc_id"), "doc_id", "semi")


def build_training_sample(
    docs: DataFrame, targets: DataFrame, max_rows: int
) -> DataFrame:
    """Return a materialized, stratified sample of at most ``max_rows`` (text, target, weight) rows.

    Only documents in ``targets``, which holds (doc_id, target) with targets in [0, 1], are sampled. Each class may
    fill half the sample, and ``weight`` restores the class proportions. Exact duplicates are removed and near
    duplicates are capped, so that the model does not overfit to one heavily duplicated text.
    """
    targets = materialize(
        targets.select("doc_id", "target", (col("target") >= 0.5).alias("positive")),
        "targets",
    )
    class_counts = {False: 1, True: 1} | dict(
        targets.groupBy("positive").count().collect()
    )
    rates = {
        is_positive: min(1.0, max_rows / 2 / count)
        for is_positive, count in class_counts.items()
    }
    sampling_rate = when(col("positive"), rates[True]).otherwise(rates[False])
    sample_key = (xxhash64("doc_id") / 2.0**64 + 0.5) / sampling_rate
    sampled_targets = (
        targets.filter(sample_key <= 1).orderBy(sample_key, "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_targets), "doc_id")

    def compute_minhash(batch: list[str]) -> list[int]:
        return [
            shingles[0] if len(shingles) else 0
            for shingles in Words(batch).shingle_sets(_FINGERPRINT_WORDS)
        ]

    bucket = pmod(xxhash64("text"), lit(_MAX_NEAR_DUPLICATES))
    fingerprinted = texts.withColumn(
        "fingerprint", make_text_udf(compute_minhash, "long")("text")
    )
    texts = fingerprinted.groupBy("fingerprint", "positive", bucket).agg(
        F.min(struct("text", "target")).alias("one")
    )
    return materialize(
        texts.select("one.*", (max(rates.values()) / sampling_rate).alias("weight")),
        "sample",
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: np.ndarray | float,
) -> np.ndarray:
    """Return the coefficients that minimise L2-regularized weighted cross-entropy for targets in [0, 1].

    Uses Newton's method with conjugate gradient steps and a backtracking line search.
    """
    transposed = features.transpose()

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + (penalty * candidate**2).sum() / 2
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ coefficients)
        curvature = weights * predicted * (1 - predicted)
        neg_gradient = (
            transposed @ (weights * (targets - predicted)) - penalty * coefficients
        )
        step = np.zeros_like(neg_gradient)
        residual = neg_gradient
        direction = neg_gradient
        while (residual_norm_sq := residual @ residual) > 1e-3 * (
            neg_gradient @ neg_gradient
        ):
            hessian_product = (
                transposed @ (curvature * (features @ direction)) + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        current_loss = loss(coefficients)
        if not step @ neg_gradient > _TOLERANCE * (1 + current_loss):
            return coefficients
        while loss(coefficients + step) > current_loss:
            step /= 2
        coefficients = coefficients + step
