"""Near-duplicate detection for embeddings, using binary quantization with confidence bounds.

1. Encode each distinct vector as binary codes and correction factors, and bucket it by LSH bands of the code bits.
2. In oversized buckets, group the vectors within half the threshold angle of a pivot. By the triangle inequality,
   all pairs in such a pivot group (the ``family`` column) match, so their edges are counted without comparison.
3. Compare the remaining pairs of each bucket in tiles, using only their codes. Prune a pair if the upper confidence
   bound of its estimated cosine similarity is below the threshold.
4. Fetch only the vectors that still have a candidate pair, and recompute their similarities in double precision.
   Each task returns a match count and one edge per vector, never all pairs.
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cropstar.llm.binary_codes import Bands, Quantizer
from cropstar.llm.components import connected_components, label_components
from cropstar.llm.groups import with_group_totals
from cropstar.llm.tiles import TILE, deal_to_tiles, build_pair_mask
from cropstar.operators.skew import salted_join
from cropstar.storage import materialize

_MIN_BAND_BITS = 4
_ROUNDING_MARGIN = 1e-9


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(lists)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(lists), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Scaling by a power of two is exact and keeps the squares in range."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return (row indices, unit vectors) for each group."""
    dims = vectors.value_lengths().to_numpy()
    groups = []
    for rows in (np.flatnonzero(dims == dim) for dim in np.unique(dims)):
        scaled, norms = _rescale_vectors(_to_matrix(vectors.take(rows)))
        groups.append((rows, scaled / norms[:, None]))
    return groups


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    similarities = np.empty(len(vectors))
    for (rows, left), (_, right) in zip(
        _unit_vectors_by_dimension(vectors), _unit_vectors_by_dimension(others)
    ):
        similarities[rows] = (left * right).sum(axis=1)
    return pa.array(similarities)


class _VectorComparator:
    """Executor-side logic for encoding vectors and comparing them within a tile."""

    def __init__(self, threshold: float, band_bits: int, miss_rate: float, seed: int):
        self._threshold, self._seed = threshold, seed
        # Widening the bounds is much cheaper than adding bands, so the bounds get a small share of the miss budget.
        self._bands = Bands(band_bits, threshold, 0.99 * miss_rate, seed)
        self._bound_width = -NormalDist().inv_cdf(0.01 * miss_rate)
        self._quantizers: dict[int, Quantizer] = {}

    def _quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers[dimensions] = Quantizer(dimensions, self._seed)
        return self._quantizers[dimensions]

    def encoded(self, vector_col: str) -> Column:
        """Return a struct column with each vector's binary code, correction factors and band keys."""

        @arrow_udf("code binary, factors array<float>, keys array<long>")
        def encode(vectors: pa.Array) -> pa.Array:
            structs = [None] * len(vectors)
            for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
                bits, factors = self._quantizer(unit_vectors.shape[1]).encode(
                    unit_vectors
                )
                records = zip(
                    rows,
                    np.packbits(bits, axis=1),
                    factors.astype(np.float32),
                    self._bands.keys(bits),
                )
                for row, code, row_factors, keys in records:
                    structs[row] = {
                        "code": code.tobytes(),
                        "factors": row_factors,
                        "keys": keys,
                    }
            return pa.array(structs)

        return encode(vector_col)

    def _undecided(self, tile: pa.Table) -> np.ndarray:
        """Return a mask of the tile's candidate pairs, whose similarity upper bound reaches the threshold.

        Each pair is considered only in the first band where it collides.
        """
        codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
            len(tile), -1
        )
        bits = np.unpackbits(codes, axis=1)
        factors = _to_matrix(tile["factors"])
        quantizer = self._quantizer(tile["dimensions"][0].as_py())
        upper = quantizer.estimates(
            bits, factors
        ) + self._bound_width * quantizer.deviations(factors, self._threshold)
        is_candidate = (upper >= self._threshold) & build_pair_mask(tile)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        is_first_collision = np.ones((len(rows), len(rows)), bool)
        for keys in self._bands.keys(bits[rows]).T[: tile["band"][0].as_py()].copy():
            is_first_collision &= keys[:, None] != keys
        is_candidate[np.ix_(rows, rows)] &= is_first_collision
        return is_candidate

    def filter_tile(self, tile: pa.Table) -> pa.Table:
        return tile.filter(self._undecided(tile).any(axis=1))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector's count of matching rows and the minimum id of its component in the tile."""
        tile = tile.sort_by("vec_id")
        vectors, norms = _rescale_vectors(_to_matrix(tile["embedding"]))
        adjacency = self._undecided(tile) & (
            vectors @ vectors.T / np.outer(norms, norms) >= self._threshold
        )
        edges = tile.select(["key", "vec_id"]).append_column(
            "other", tile["vec_id"].take(label_components(adjacency))
        )
        return edges.append_column(
            "links", [adjacency @ tile["copies"].to_numpy()]
        ).filter(adjacency.any(axis=1))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _assign_buckets(vectors: DataFrame) -> DataFrame:
    """Explode each vector into one row per band and assign its LSH bucket."""
    banded = vectors.select("*", posexplode("keys").alias("band", "bits"))
    return banded.withColumn("bucket", xxhash64("dimensions", "band", "bits")).drop(
        "keys", "bits"
    )


def _group_by_pivot(vectors: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Return (key, vec_id, family, other, links) for vectors near the most common pivot of their oversized buckets."""
    # The pivot is the member with the minimum hash, so it most likely belongs to any cluster dominating the bucket.
    hashed = vectors.withColumn("lot", xxhash64("key"))
    members = _assign_buckets(hashed.select("key", "lot", "dimensions", "keys"))
    members = with_group_totals(
        members, ["bucket"], ["key"], crowd=(F.sum, lit(1)), pivot=(F.min, "lot")
    )
    assignments = members.filter(col("crowd") > block_size).groupBy("key")
    assignments = assignments.agg(mode("pivot", deterministic=True).alias("lot"))
    candidates = vectors.select(
        "key", "vec_id", "copies", "dimensions", "embedding"
    ).join(assignments, "key")
    # Ungrouped vectors use their key as the group id, and a pivot may itself be ungrouped. Negative ids avoid a clash.
    pivots = hashed.select(
        "lot",
        "dimensions",
        (-1 - col("key")).alias("family"),
        col("embedding").alias("pivot"),
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    matched = salted_join(
        materialize(candidates, "crowded"), pivots, ["lot", "dimensions"], ["key"]
    )
    matched = matched.filter(
        arrow_udf(_cosine_similarities, "double")("embedding", "pivot")
        >= half_angle_cosine
    )
    matched = materialize(matched.select("key", "vec_id", "copies", "family"), "close")
    matched = with_group_totals(
        matched, ["family"], ["key"], size=(F.sum, "copies"), other=(F.min, "vec_id")
    )
    return matched.select(
        "key", "vec_id", "family", "other", (col("size") - col("copies")).alias("links")
    )


def _find_cross_group_edges(
    groups: DataFrame,
    vectors: DataFrame,
    comparator: _VectorComparator,
    block_size: int,
) -> DataFrame:
    """Return (key, vec_id, other, links) for each vector and tile in which it has matches outside its pivot group."""
    members = vectors.join(groups.select("key", "family"), "key", "left").select(
        "key",
        "dimensions",
        "code",
        "factors",
        "keys",
        coalesce("family", "key").alias("family"),
    )
    tiles = deal_to_tiles(
        _assign_buckets(members).withColumn("weight", lit(1)), ["key"], block_size
    )
    tile_keys = (*TILE, "dimensions", "band")
    candidates = tiles.groupBy(*tile_keys).applyInArrow(
        lambda tile: comparator.filter_tile(tile), tiles.schema
    )
    return (
        candidates.join(vectors.select("key", "vec_id", "copies", "embedding"), "key")
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: comparator.link_tile(tile),
            "key long, vec_id long, other long, links long",
        )
    )


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    block_size: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning (vec_id, n_links, component_id, kept) for every (vec_id, embedding) row.

    Two rows match if their cosine similarity is at least ``threshold``; there are no false positives. A pair exactly
    at the threshold is missed with probability ``miss_rate``, and more similar pairs less often. The width and
    number of bands grow with the table, so this holds at any scale. ``n_links`` counts a row's direct matches,
    ``component_id`` is the minimum id in its connected component, and ``kept`` flags the row with that id. Each
    task compares about twice ``block_size`` vectors at a time.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match; neither do vectors
    of different dimensions. A row with a null id has no matches and no component, and is kept. Duplicate rows match
    each other, and vectors with the same id share a component. Empty input gives an empty result, and extra columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    is_valid = _is_finite_nonzero(col("embedding")) & col("vec_id").isNotNull()
    df = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )
    df = df.withColumn(
        "digest", unhex(sha2(coalesce(to_json("embedding"), lit("")), 256))
    )
    deduped = df.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"),
        count("embedding").alias("copies"),
        first("embedding").alias("embedding"),
    )
    deduped = materialize(
        deduped.withColumn("key", monotonically_increasing_id()), "vectors"
    )

    band_bits = max(_MIN_BAND_BITS, (2 * deduped.count() // block_size).bit_length())
    comparator = _VectorComparator(threshold, band_bits, miss_rate, seed)
    codes = deduped.filter("copies > 0").withColumn(
        "encoded", comparator.encoded("embedding")
    )
    codes = codes.select(
        "key",
        "vec_id",
        "copies",
        "embedding",
        size("embedding").alias("dimensions"),
        "encoded.*",
    )
    codes = materialize(codes, "codes")

    groups = materialize(_group_by_pivot(codes, threshold, block_size), "families")
    edges = groups.drop("family").unionByName(
        _find_cross_group_edges(groups, codes, comparator, block_size)
    )
    edges = materialize(edges, "links")
    components = connected_components(edges.select("vec_id", "other")).toDF(
        "vec_id", "group"
    )
    results = (
        deduped.join(
            edges.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(components, "vec_id", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + greatest(col("copies") - 1, lit(0))).alias(
                "n_links"
            ),
            when(col("copies") > 0, coalesce("group", "vec_id")).alias("reached"),
        )
    )
    component_id = coalesce("reached", "vec_id")
    return salted_join(
        materialize(df.drop("embedding"), "digests"), results, ["digest"], ["vec_id"]
    ).select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
