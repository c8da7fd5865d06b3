"""Near-duplicate detection using bottom-k MinHash sketches of word shingles.

1. Sketch each text as its smallest shingle hashes under a single hash function, and collapse exact duplicates.
2. Build an inverted index of sketch values, with one bucket (posting list) per value. Two sketches that pass the
   filter must share one of their rarest values, so only those are indexed (prefix filtering). This keeps passages
   common to many texts from generating candidate pairs.
3. Group texts by the minimum doc_id in their buckets (the primary bucket) and compare them in blocks. This connects
   most components, of any size, in linear time.
4. Compare buckets that still span several components in tiles to find all remaining edges. Large buckets are first
   pruned with an exact bound, which avoids pairwise comparison of pages that only share a template.

Both comparison stages filter pairs by the sketch of their union, then verify them against the full shingle sets.
Each task emits one edge per text rather than all pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from cropstar.llm.batches import materialize_in_small_batches, make_text_udf
from cropstar.llm.bottom_k import SketchFilter, pairwise_intersection_sizes
from cropstar.llm.components import connected_components, label_components
from cropstar.llm.groups import with_group_totals
from cropstar.llm.tiles import TILE, deal_to_tiles, build_pair_mask
from cropstar.llm.words import Words
from cropstar.operators.skew import join_keys, salted_join
from cropstar.storage import materialize

# ``variant`` is a hash of the text that distinguishes different texts with the same doc_id.
_TEXT_KEY = ["doc_id", "variant"]
_EDGE_SCHEMA = "doc_id long, other long"
_SHINGLES_PER_WEIGHT = 512


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    lists = column.combine_chunks()
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]
    )


@dataclass(frozen=True)
class _TextComparator:
    """Filters and verifies candidate pairs within a single block or tile."""

    threshold: Fraction
    sketches: SketchFilter

    def link_block(self, block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        return self._verify(
            block, self.sketches.passes(_to_numpy_arrays(block["sketch"]))
        )

    def filter_tile(self, tile: pa.Table) -> pa.Table:
        return tile.filter(self._candidates(tile).any(axis=1))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        return self._verify(tile, self._candidates(tile))

    def _candidates(self, tile: pa.Table) -> np.ndarray:
        """Return a mask of pairs that pass the sketch filter. A pair counts only in its lowest-valued shared bucket."""
        bucket = tile["bucket"][0].as_py()
        in_earlier_bucket = (
            pairwise_intersection_sizes(
                [
                    buckets[buckets < bucket]
                    for buckets in _to_numpy_arrays(tile["listed"])
                ]
            )
            > 0
        )
        pair_mask = build_pair_mask(tile) & ~in_earlier_bucket
        if len(indices := np.flatnonzero(pair_mask.any(axis=1))):
            pair_mask[np.ix_(indices, indices)] &= self.sketches.passes(
                _to_numpy_arrays(tile["sketch"].take(indices))
            )
        return pair_mask

    def _verify(self, texts: pa.Table, candidate_mask: np.ndarray) -> pa.Table:
        """Verify candidates by exact Jaccard similarity and link each text to the first text in its component."""
        indices = np.flatnonzero(candidate_mask.any(axis=1))
        doc_ids = root_ids = texts["doc_id"].to_numpy()[indices]
        if len(indices):
            shingle_sets = _to_numpy_arrays(texts["shingles"].take(indices))
            sizes, (numer, denom) = (
                np.array([len(shingles) for shingles in shingle_sets]),
                self.threshold.as_integer_ratio(),
            )
            is_similar = (
                pairwise_intersection_sizes(shingle_sets) * np.int64(denom + numer)
                >= numer * sizes[:, None] + numer * sizes
            )
            root_ids = doc_ids[
                label_components(is_similar & candidate_mask[np.ix_(indices, indices)])
            ]
        return pa.table({"doc_id": doc_ids, "other": root_ids})


def _compute_sketches(docs: DataFrame, shingle_words: int, size: int) -> DataFrame:
    """Compute the digest, shingle count and sketch for each row."""

    def sketch_batch(texts: list[str]) -> list[tuple]:
        return [
            (len(shingles), shingles[:size])
            for shingles in Words(texts).shingle_sets(shingle_words)
        ]

    sketches = docs.select(
        *_TEXT_KEY,
        unhex(sha2(coalesce("text", lit("")), 256)).alias("digest"),
        make_text_udf(sketch_batch, "n_shingles long, sketch array<long>")(
            "text"
        ).alias("set"),
    )
    return sketches.select(*_TEXT_KEY, "digest", "set.*")


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Deduplicate texts by digest, keeping the minimum doc_id."""
    first_values = (
        first(name).alias(name) for name in ("variant", "n_shingles", "sketch")
    )
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )


def _find_candidate_postings(
    texts: DataFrame, comparator: _TextComparator
) -> DataFrame:
    """Return the buckets, and the minimum doc_id in them, for each text that shares enough sketch values to match.

    Uses prefix filtering: a text that needs an overlap of n values can omit its n - 1 most frequent ones.
    """
    (numer, denom), sketch_filter = (
        comparator.threshold.as_integer_ratio(),
        comparator.sketches,
    )
    matches_fit_in_sketch = col("n_shingles") * denom < sketch_filter.size * numer
    min_overlap = when(matches_fit_in_sketch, ceil(F.size("sketch") * numer / denom))
    min_overlap = min_overlap.otherwise(
        ceil(F.size("sketch") * sketch_filter.least_shared / sketch_filter.size)
    ).cast("int")
    postings = texts.filter("doc_id IS NOT NULL").select(
        *_TEXT_KEY, min_overlap.alias("needed"), "sketch"
    )
    postings = postings.select(*_TEXT_KEY, "needed", explode("sketch").alias("value"))
    postings = with_group_totals(
        postings, ["value"], _TEXT_KEY, members=(F.sum, lit(1)), first=(F.min, "doc_id")
    )
    return (
        postings.filter("members > 1")
        .groupBy(*_TEXT_KEY, "needed")
        .agg(
            sort_array(collect_list(struct("members", "value", "first"))).alias("lists")
        )
        .filter(F.size("lists") >= col("needed"))
        .withColumn("lists", F.slice("lists", 1, F.size("lists") - col("needed") + 1))
        .select(
            *_TEXT_KEY,
            col("lists.value").alias("listed"),
            array_min("lists.first").alias("home"),
        )
    )


def _with_shingle_sets(
    postings: DataFrame, docs: DataFrame, shingle_words: int, size: int
) -> DataFrame:
    """Add full shingle sets, computing them only for the candidate texts in ``postings``."""

    def shingle_batch(texts: list[str]) -> list[tuple]:
        shingle_sets = Words(texts).shingle_sets(shingle_words)
        return [
            (1 + len(shingles) // _SHINGLES_PER_WEIGHT, shingles[:size], shingles)
            for shingles in shingle_sets
        ]

    shingle_sets = make_text_udf(
        shingle_batch, "weight long, sketch array<long>, shingles array<long>"
    )("text")
    texts = (
        join_keys(docs, postings.select(*_TEXT_KEY), _TEXT_KEY, "semi")
        .dropDuplicates(_TEXT_KEY)
        .join(postings, _TEXT_KEY)
    )
    return texts.select(*postings.columns, shingle_sets.alias("set")).select(
        *postings.columns, "set.*"
    )


def _find_primary_bucket_edges(
    candidates: DataFrame, comparator: _TextComparator, block_size: int
) -> DataFrame:
    """Find edges within each primary bucket.

    In large buckets, each text is assigned to two blocks so that dense components stay connected across blocks.
    """
    with_totals = with_group_totals(
        candidates.drop("listed"), ["home"], _TEXT_KEY, total=(F.sum, "weight")
    )
    num_blocks = 2 * ceil(col("total") / block_size) - 1
    block_ids = array_distinct(
        array(*(pmod(xxhash64(lit(seed), *_TEXT_KEY), num_blocks) for seed in range(2)))
    )
    assignments = with_totals.filter("total > weight").withColumn(
        "block", explode(block_ids)
    )
    return assignments.groupBy("home", "block").applyInArrow(
        lambda block: comparator.link_block(block), _EDGE_SCHEMA
    )


def _prune_large_buckets(
    large_buckets: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop postings that cannot match within their bucket, using an upper bound on full shingle set overlap.

    A pair's overlap is at most the number of shingles that either text shares with any other text. Many texts share
    too few to be the smaller side of a match; they are assigned to one ``family`` to skip comparisons between them.
    """
    numer, denom = threshold.as_integer_ratio()
    texts = join_keys(
        candidates, large_buckets.select(*_TEXT_KEY).distinct(), _TEXT_KEY, "semi"
    )
    shingles = texts.select(*_TEXT_KEY, explode("shingles").alias("shingle"))
    counts = with_group_totals(
        shingles, ["shingle"], _TEXT_KEY, holders=(F.sum, lit(1))
    ).groupBy(*_TEXT_KEY)
    counts = counts.agg(
        count("*").alias("size"), count_if(col("holders") > 1).alias("shared")
    )

    def can_meet_threshold(size: str) -> Column:
        return col("shared") * (denom + numer) >= (col("size") + col(size)) * numer

    can_be_smaller = can_meet_threshold("size")
    postings = materialize(large_buckets.join(counts, _TEXT_KEY), "crowded")
    postings = with_group_totals(
        postings,
        ["bucket"],
        _TEXT_KEY,
        smallest=(F.min, when(can_be_smaller, col("size"))),
    )
    group_key = xxhash64(when(can_be_smaller, col("family")))
    return (
        postings.filter(can_meet_threshold("smallest"))
        .withColumn("family", group_key)
        .select(*large_buckets.columns)
    )


def _find_unresolved_buckets(
    components: DataFrame, candidates: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the postings (bucket, family, weight) of buckets that still span multiple components.

    Buckets containing identical sets of texts are deduplicated, keeping the lowest bucket value.
    """
    postings = candidates.join(
        components.toDF("doc_id", "group"), "doc_id", "left"
    ).select(
        *_TEXT_KEY,
        "weight",
        coalesce("group", "doc_id").alias("family"),
        explode("listed").alias("bucket"),
    )
    aggregations = {
        "total": (F.sum, "weight"),
        "least": (F.min, "family"),
        "greatest": (F.max, "family"),
    }
    postings = with_group_totals(
        postings,
        ["bucket"],
        _TEXT_KEY,
        texts=(bit_xor, xxhash64(*_TEXT_KEY)),
        **aggregations,
    )
    postings = postings.filter("least < greatest").groupBy(
        *_TEXT_KEY, "weight", "family", "total", "texts"
    )
    postings = materialize(
        postings.agg(F.min("bucket").alias("bucket")).drop("texts"), "lists"
    )
    is_large = col("total") > block_size
    postings = postings.filter(~is_large).union(
        _prune_large_buckets(postings.filter(is_large), candidates, threshold)
    )
    return materialize(postings.drop("total"), "open-lists")


def _find_cross_group_edges(
    components: DataFrame,
    candidates: DataFrame,
    comparator: _TextComparator,
    block_size: int,
) -> DataFrame:
    """Find edges between components, filtering each tile by sketch before joining the full shingle sets."""
    postings = _find_unresolved_buckets(
        components, candidates, comparator.threshold, block_size
    )
    tiles = deal_to_tiles(postings, _TEXT_KEY, block_size).join(
        candidates.select(*_TEXT_KEY, "sketch", "listed"), _TEXT_KEY
    )
    filtered_tiles = tiles.groupBy(*TILE).applyInArrow(
        lambda tile: comparator.filter_tile(tile), tiles.schema
    )
    with_shingles = filtered_tiles.join(
        candidates.select(*_TEXT_KEY, "shingles"), _TEXT_KEY
    )
    return with_shingles.groupBy(*TILE).applyInArrow(
        lambda tile: comparator.link_tile(tile), _EDGE_SCHEMA
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
    block_size: int = 768,
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words (see ``Words``);
    a shorter text has one shingle. Two texts share an edge if their Jaccard similarity is at least ``similarity``.
    ``component_id`` is the minimum id in the connected component, and ``kept`` marks that document. The sketch
    filter's false negative rate is about ``miss_rate`` at the threshold, and far lower for more similar pairs.
    Each task compares about twice ``block_size`` texts at once, or fewer if they are long.

    Texts are not truncated. Null, empty and blank texts have no shingles or edges. Rows with a null id have no
    edges or component and are kept. Duplicate rows produce duplicate results, and texts with the same id share
    their edges. Empty input returns an empty result, and other columns are ignored.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    comparator = _TextComparator(
        threshold, SketchFilter.for_similarity(similarity, sketch_size, miss_rate)
    )
    docs = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    )

    sketches = materialize_in_small_batches(
        _compute_sketches(docs, shingle_words, sketch_size), "sketches"
    )
    texts = materialize(_deduplicate_texts(sketches), "texts")
    postings = materialize(_find_candidate_postings(texts, comparator), "listings")
    candidates = materialize_in_small_batches(
        _with_shingle_sets(postings, docs, shingle_words, sketch_size), "shingle-sets"
    )
    components = connected_components(
        _find_primary_bucket_edges(candidates, comparator, block_size)
    )
    non_empty_docs = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    exact_matches = salted_join(
        non_empty_docs,
        texts.select("digest", col("doc_id").alias("other")),
        ["digest"],
        ["doc_id"],
    )
    edges = components.union(
        _find_cross_group_edges(components, candidates, comparator, block_size)
    ).union(exact_matches.drop("digest"))

    component_id = coalesce("group", "doc_id")
    return sketches.join(
        connected_components(edges).toDF("doc_id", "group"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
