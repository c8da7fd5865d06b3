"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with site-level priors.

A classifier computes the evidence (log-likelihood ratio) for each text. The mean quality of a path is shrunk towards
the host mean, and the host mean towards the corpus mean; sites with fewer documents are shrunk more. Shrinkage
strength is estimated from the corpus's between-site variance. Each document's prior is the leave-one-out posterior
of its path.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from cropstar.llm.batches import materialize_in_small_batches, make_text_udf
from cropstar.llm.groups import with_group_totals
from cropstar.llm.text_statistics import STATISTICS, text_statistics
from cropstar.llm.training import fit_logistic, known_labels, build_training_sample
from cropstar.operators.skew import salted_join
from cropstar.storage import materialize

# Knots of each statistic's piecewise linear response, in standard deviations from its mean.
_KNOTS = (-1.0, 0.0, 1.0, 2.0)
_MIN_SPREAD = 0.02
# Clip the site prior so that a text's own evidence can always override it.
_PRIOR_LIMITS = (0.001, 0.999)


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on piecewise linear features of ``text_statistics``, clipped to the training range."""

    means: np.ndarray
    spreads: np.ndarray
    limits: np.ndarray
    base_rate: float
    coefficients: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics.clip(*self.limits) - self.means) / self.spreads
        return np.column_stack(
            [
                np.ones(len(z_scores)),
                z_scores,
                *(np.maximum(z_scores - knot, 0) for knot in _KNOTS),
            ]
        )

    def evidence(self, text: Column | str) -> Column:
        """Return the text's log-likelihood ratio of high to low quality, or null if it has no words."""

        def compute_evidence(texts: list[str]) -> list[float | None]:
            statistics = text_statistics(texts)
            has_words = statistics[:, STATISTICS.index("log_words")] > 0
            return np.where(
                has_words,
                (self.features(statistics) * self.coefficients).sum(axis=1),
                None,
            ).tolist()

        return make_text_udf(compute_evidence, "double")(text)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000
) -> QualityClassifier:
    """Train on a sample of at most ``max_training_rows`` (doc_id, text) rows with (doc_id, quality) labels of 0 or 1.

    Null labels and texts without words are excluded. Unless both classes remain, every text gets zero evidence.
    """
    sample = build_training_sample(
        docs, known_labels(docs, labels, "quality"), max_training_rows
    )
    stats_udf = make_text_udf(
        lambda texts: list(text_statistics(texts)), "array<double>"
    )
    rows = sample.select(
        xxhash64("text").alias("order"),
        stats_udf("text").alias("statistics"),
        "target",
        "weight",
    )
    rows = rows.toArrow().sort_by([("order", "ascending"), ("target", "ascending")])
    statistics = np.array(rows["statistics"].to_pylist()).reshape(-1, len(STATISTICS))
    mask = statistics[:, STATISTICS.index("log_words")] > 0
    statistics = statistics[mask]
    targets = rows["target"].to_numpy()[mask]
    weights = rows["weight"].to_numpy()[mask]
    if len(np.unique(targets)) < 2:
        return QualityClassifier(
            np.zeros(1),
            np.ones(1),
            np.zeros(2),
            base_rate=0.5,
            coefficients=np.zeros(1),
        )

    std_devs = np.maximum(statistics.std(axis=0), _MIN_SPREAD)
    scaling = statistics.mean(axis=0), std_devs, np.quantile(statistics, [0, 1], axis=0)
    base_rate = float(np.average(targets, weights=weights))
    coefficients = fit_logistic(
        QualityClassifier(*scaling, base_rate).features(statistics),
        targets,
        weights,
        0.3,
    )
    coefficients[0] -= math.log(base_rate / (1 - base_rate))
    return QualityClassifier(*scaling, base_rate, coefficients)


@dataclass(frozen=True)
class _Hierarchy:
    """Corpus mean quality, and the between-host and between-path variances relative to the within-path variance."""

    mean: float = 0.5
    host_spread: float = 0.0
    path_spread: float = 0.0

    @classmethod
    def estimate(cls, path_stats: DataFrame) -> "_Hierarchy":
        """Fit a nested ANOVA by the method of moments. Each prior has a pseudo-count of at least one document."""
        host_stats = path_stats.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
            count("*").alias("paths"),
            expr("sum(total * total / n)").alias("by_path"),
            expr("sum(n * n)").alias("path_sizes"),
        )
        sums = host_stats.agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "total", "squares", "paths", "by_path", "path_sizes")
            ),
            count("*").alias("hosts"),
            expr("sum(total * total / n)").alias("by_host"),
            expr("sum(n * n)").alias("host_sizes"),
            expr("sum(path_sizes / n)").alias("nested_sizes"),
        ).first()
        if not sums.hosts:
            return cls()

        def variance(sum_squares: float, dof: float) -> float:
            return max(sum_squares, 0.0) / dof if dof > 1e-6 else 0.0

        ss_paths = sums.by_path - sums.by_host
        ss_hosts = sums.by_host - sums.total**2 / sums.n
        if sums.n > sums.paths:
            within_var = variance(sums.squares - sums.by_path, sums.n - sums.paths)
        else:
            within_var = variance(ss_paths, sums.paths - sums.hosts)
        path_var = variance(
            ss_paths - (sums.paths - sums.hosts) * within_var,
            sums.n - sums.nested_sizes,
        )
        ss_explained = (sums.hosts - 1) * within_var + (
            sums.nested_sizes - sums.path_sizes / sums.n
        ) * path_var
        host_var = variance(ss_hosts - ss_explained, sums.n - sums.host_sizes / sums.n)
        return cls(
            sums.total / sums.n,
            *(min(1.0, var / max(within_var, 1e-9)) for var in (host_var, path_var)),
        )

    def trust(self, n: Column) -> Column:
        """Return the host-level weight of each of a path's ``n`` documents. It decreases with between-path variance."""
        return 1 / (1 + self.path_spread * n)


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def combine_with_sites(evidence: DataFrame, base_rate: float) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and the posterior ``score`` to (doc_id, host, path, evidence) rows.

    ``evidence`` must be materialized and have no null hosts or paths. ``base_rate`` is the fraction of high-quality
    documents in the classifier's training data.
    """
    doc_count = F.col("evidence").isNotNull().cast("double")
    doc_score = coalesce(_sigmoid(F.col("evidence") + _logit(lit(base_rate))), lit(0.0))
    path_stats = evidence.groupBy("host", "path").agg(
        F.sum(doc_count).alias("n"),
        F.sum(doc_score).alias("total"),
        F.sum(doc_score * doc_score).alias("squares"),
    )
    path_stats = materialize(path_stats, "paths")
    model = _Hierarchy.estimate(path_stats.filter("n > 0"))

    n, total = F.col("n"), F.col("total")
    weighted_sums = {
        "host_n": (F.sum, model.trust(n) * n),
        "host_total": (F.sum, model.trust(n) * total),
    }
    site_stats = with_group_totals(path_stats, ["host"], ["path"], **weighted_sums)
    other_n = n - doc_count
    other_total = total - doc_score
    host_n = F.col("host_n") - model.trust(n) * n + model.trust(other_n) * other_n
    host_total = (
        F.col("host_total")
        - model.trust(n) * total
        + model.trust(other_n) * other_total
    )
    host_quality = (model.mean + model.host_spread * host_total) / (
        1 + model.host_spread * host_n
    )
    path_quality = (host_quality + model.path_spread * other_total) / (
        1 + model.path_spread * other_n
    )
    prior = least(greatest(path_quality, lit(_PRIOR_LIMITS[0])), lit(_PRIOR_LIMITS[1]))
    return salted_join(evidence, site_stats, ["host", "path"], ["doc_id"]).select(
        *evidence.columns,
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
        coalesce(_sigmoid(F.col("evidence") + _logit(prior)), lit(0.0)).alias("score"),
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return (doc_id, host, path, evidence, host_quality, path_quality, score, kept) for each (doc_id, text) row.

    ``host`` and ``path`` identify a document's site and site section; ``url_filter.site_of`` extracts them from a URL.
    ``score`` is the probability that the document is high quality, and ``kept`` is ``score >= threshold``.
    Site statistics are computed over all documents.

    Texts are not truncated. Null, empty and blank texts have null evidence, score 0 and do not affect site statistics.
    A null host or path is treated as an empty string. Every row is scored, including duplicates and rows with a null
    id. Empty input produces empty output, and other columns are ignored.
    """
    site = (
        coalesce(col.cast("string"), lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    )
    evidence = docs.select(
        "doc_id", *site, classifier.evidence("text").alias("evidence")
    )
    evidence = materialize_in_small_batches(evidence, "evidence")
    return combine_with_sites(evidence, classifier.base_rate).withColumn(
        "kept", F.col("score") >= threshold
    )
