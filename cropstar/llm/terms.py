"""Term extraction (words and their stems) and discriminative term mining for text classification."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    size,
    try_divide,
)

from cropstar.llm.batches import list_array, make_text_udf
from cropstar.llm.lookup import HashLookup
from cropstar.llm.words import PlainWords, sorted_distinct
from cropstar.storage import materialize

# A term is the hash of a whole word (None) or of a fixed-length prefix. Its low bits encode which kind it is.
STEMS = (None, 4, 6)
_KIND_BITS = 2
_MIN_CREDIT = 0.2


def extract_terms(words: PlainWords) -> np.ndarray:
    """Return a matrix of terms with one row per word and one column per kind in ``STEMS``."""
    return np.column_stack(
        [words.hashes(stem) << _KIND_BITS | kind for kind, stem in enumerate(STEMS)]
    )


def word_terms(words: Sequence[str]) -> np.ndarray:
    """Return the whole-word terms for ``words``."""
    return extract_terms(PlainWords(list(words)))[:, 0]


def term_kinds(terms: np.ndarray) -> np.ndarray:
    """Return each term's index in ``STEMS``."""
    return (terms & (1 << _KIND_BITS) - 1).astype(int)


def find_occurrences(
    words: PlainWords, lexicon: HashLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices (ascending) and lexicon term indices of all matches."""
    positions, term_indices = lexicon.matches(extract_terms(words).ravel())
    return positions // len(STEMS), term_indices


def _compute_term_credits(sample: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Split each text's target evenly among the ``terms`` it contains and return the total credit per term."""
    lexicon = HashLookup(terms)

    def match_terms(texts: list[str]) -> pa.Array:
        words = PlainWords(texts)
        word_idx, term_idx = find_occurrences(words, lexicon)
        text_idx, term_idx = np.divmod(
            sorted_distinct(words.owners[word_idx] * len(terms) + term_idx), len(terms)
        )
        return list_array(term_idx, np.bincount(text_idx, minlength=len(texts)))

    matches = sample.select(
        make_text_udf(match_terms, "array<long>")("text").alias("held"), "target"
    )
    shares = matches.select(
        explode("held").alias("entry"),
        try_divide("target", size("held")).alias("share"),
    )
    credits = dict(shares.groupBy("entry").agg(F.round(F.sum("share"), 9)).collect())
    return np.array([credits.get(index, 0) for index in range(len(terms))])


def mine_discriminative_terms(
    sample: DataFrame, max_terms: int, precision: float, chance_terms: float
) -> np.ndarray:
    """Return up to ``max_terms`` terms that predict the positive class in a (text, target, weight) sample, best first.

    The positive rate among texts containing a term must be at least ``precision``. The term must also have enough
    support that, by the Chernoff bound, at most ``chance_terms`` terms are expected to qualify by chance. Terms that
    only co-occur with many other selected terms are dropped: these are ordinary rare words from near duplicates of
    a single text.
    """

    def extract_distinct_terms(texts: list[str]) -> list[np.ndarray]:
        words = PlainWords(texts)
        terms_by_text = np.split(
            extract_terms(words).view(np.int64), np.cumsum(words.counts)[:-1]
        )
        return [sorted_distinct(text_terms.ravel()) for text_terms in terms_by_text]

    exploded = sample.select(
        explode(make_text_udf(extract_distinct_terms, "array<long>")("text")).alias(
            "term"
        ),
        "*",
    )
    counts = exploded.groupBy("term").agg(
        count("*").alias("texts"),
        F.sum("weight").alias("weight"),
        expr("sum(weight * target)").alias("positive"),
    )
    counts = materialize(counts, "terms")
    prior, n_tests = counts.selectExpr(
        "ifnull((sum(positive) + 1) / (sum(weight) + 2), 0.5)", "count(*) + 1"
    ).first()
    rate = least(col("positive") / col("weight"), lit(1 - 1e-9))
    kl_divergence = rate * log(rate / prior) + (1 - rate) * log(
        (1 - rate) / (1 - prior)
    )
    scored = counts.filter((rate >= precision) & (rate > prior)).withColumn(
        "surprise", col("texts") * kl_divergence
    )
    scored = scored.filter(col("surprise") >= math.log(n_tests / chance_terms))
    top_terms = scored.orderBy(F.round("surprise", 6).desc(), "term").limit(max_terms)
    terms = np.array(
        [row.term for row in top_terms.select("term").collect()], np.int64
    ).view(np.uint64)
    return terms[_compute_term_credits(sample, terms) >= _MIN_CREDIT]
