"""Crop mix analysis for municipalities: frequent itemsets, k-means clustering and nearest-neighbour search.

A municipality's *mix* is the vector of each crop's share of its planted area, pooled across all years.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    get,
    lit,
    log,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cropstar.functions.arithmetic import excess_over_share, ratio, total, sum_or_zero
from cropstar.models.kernels import fit_centroids, assign_nearest_centroids
from cropstar.models.neighbours import NeighbourSearch
from cropstar.operators.skew import salted_join
from cropstar.schema import PLANTED_AREA, SERIES_KEY
from cropstar.storage import materialize

_SEED_ROUNDS = 3
_SEEDS_PER_ROUND = 100
_SEED_ATTEMPTS = 32
_CONVERGENCE_TOLERANCE = 1e-3
# Squared distances up to this value are treated as floating-point error.
_DISTANCE_EPSILON = 1e-18


def crop_combinations(flat_df: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Find the sets of crops planted together in at least ``min_support`` of all municipality-years."""
    baskets = (
        flat_df.where(col(PLANTED_AREA) > 0)
        .groupBy("cod_municipio", "ano")
        .agg(collect_set("produto").alias("items"))
    )
    baskets = materialize(baskets.select("items"), "baskets")
    n_baskets = baskets.count()
    # FP-growth's support threshold is a double, so relax it slightly and apply the exact filter afterwards.
    itemsets = FPGrowth(minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    return itemsets.where(
        excess_over_share(col("freq"), min_support, lit(n_baskets).cast("bigint")) >= 0
    ).select(
        array_join(sort_array("items"), " | ").alias("crops"),
        size("items").alias("n_crops"),
        col("freq").alias("n_baskets"),
        (col("freq") / n_baskets).alias("support"),
    )


def crop_mixes(flat_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return each municipality's ``plantada_ha`` and ``mix`` (materialized), and the crop names in vector order."""
    planted = (
        flat_df.where(col(PLANTED_AREA) > 0)
        .groupBy(*SERIES_KEY)
        .agg(total(PLANTED_AREA).alias(PLANTED_AREA))
    )
    planted = materialize(planted, "pooled-areas")
    crops = sorted(
        row.produto for row in planted.select("produto").distinct().collect()
    )
    areas = array(
        *(
            sum_or_zero(when(col("produto") == crop, col(PLANTED_AREA)))
            for crop in crops
        )
    )
    mixes = (
        planted.groupBy("cod_municipio")
        .agg(total(PLANTED_AREA).alias("plantada_ha"), areas.alias("mix"))
        .withColumn("mix", transform("mix", lambda area: ratio(area, "plantada_ha")))
    )
    return materialize(mixes, "mixes"), crops


def _vectors_literal(vectors: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(vectors)), "array<array<double>>")


def _squared_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(mixes: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's index as ``cluster``, and the squared distance to it as ``cost``."""
    assign_udf = pandas_udf(
        lambda batch: assign_nearest_centroids(batch, np.array(centroids)),
        "cluster int, cost double",
    )
    return mixes.withColumn("nearest", assign_udf("mix")).select(
        *mixes.columns, "nearest.*"
    )


def _summarize_clusters(assignments: DataFrame, n_crops: int) -> list[Row]:
    """Collect each cluster's ``mean`` mix, size ``n``, total ``cost`` and maximum cost (``farthest``)."""
    # Round away floating-point differences caused by the order in which partial sums are merged.
    mean = array(
        *(F.round(avg(col("mix")[index]), 11) for index in range(n_crops))
    ).alias("mean")
    metrics = (
        count("*").alias("n"),
        F.sum("cost").alias("cost"),
        F.max("cost").alias("farthest"),
    )
    return sorted(assignments.groupBy("cluster").agg(mean, *metrics).collect())


def _sample_mixes_by_cost(
    assignments: DataFrame, sample_size: int, *seeds: int
) -> list[list[float]]:
    """Sample ``sample_size`` municipalities, weighted by ``cost``, and return their distinct mixes."""
    uniform = (
        pmod(xxhash64(*map(lit, seeds), "cod_municipio"), lit(2**52)) + 0.5
    ) / 2**52
    sample = assignments.orderBy(
        (col("cost") / -log(uniform)).desc(), "cod_municipio"
    ).take(sample_size)
    return [
        list(mix)
        for mix in dict.fromkeys(
            tuple(row.mix) for row in sample if row.cost > _DISTANCE_EPSILON
        )
    ]


def _init_centroids(
    mixes: DataFrame, n_crops: int, k: int, seed: int
) -> list[list[float]]:
    """Initialise centroids with k-means|| (Bahmani et al., 2012) over the full dataset.

    Each round favours candidates far from the existing ones, so rare profiles are found even in heavily skewed
    data. The candidate clusters' means, weighted by cluster size, are then reclustered with several restarts.
    """
    candidates = _sample_mixes_by_cost(
        mixes.withColumn("cost", lit(1.0)), _SEEDS_PER_ROUND, seed
    )
    if not candidates:
        return []
    for round_number in range(1, _SEED_ROUNDS):
        candidates = candidates + _sample_mixes_by_cost(
            _assign_clusters(mixes, candidates), _SEEDS_PER_ROUND, seed, round_number
        )
    clusters = _summarize_clusters(_assign_clusters(mixes, candidates), n_crops)
    points = np.array([row.mean for row in clusters])
    weights = np.array([row.n for row in clusters])
    fits = (
        fit_centroids(points, weights, k, [seed, attempt])
        for attempt in range(_SEED_ATTEMPTS)
    )
    return min(fits, key=lambda fit: fit[0])[1].tolist()


@dataclass(frozen=True)
class CropMixClusters:
    """Each municipality's ``cluster`` and centroid ``distance``, and each cluster's mean ``share`` per crop."""

    members: DataFrame
    mean_mixes: DataFrame


def cluster_crop_mixes(
    flat_df: DataFrame, k: int = 6, seed: int = 42
) -> CropMixClusters:
    """Cluster municipalities into at most ``k`` farming profiles using k-means on their crop mixes.

    Lloyd's algorithm runs on the full dataset until convergence. Empty clusters are reseeded, so the result has fewer
    than ``k`` clusters only if there are fewer distinct mixes. Assignments are independent of the partitioning.
    """
    mixes, crops = crop_mixes(flat_df)
    centroids = _init_centroids(mixes, len(crops), k, seed)
    while True:
        assignments = _assign_clusters(mixes, centroids)
        clusters = _summarize_clusters(assignments, len(crops))
        cost_reduction = sum(
            row.n * np.sum(np.subtract(row.mean, centroids[row.cluster]) ** 2)
            for row in clusters
        )
        all_nonempty, centroids = len(clusters) == len(centroids), [
            row.mean for row in clusters
        ]
        if len(clusters) < k and any(
            row.farthest > _DISTANCE_EPSILON for row in clusters
        ):
            centroids = centroids + _sample_mixes_by_cost(
                _assign_clusters(mixes, centroids), k - len(clusters), seed
            )
        elif all_nonempty and cost_reduction <= sum(
            _CONVERGENCE_TOLERANCE * row.cost + _DISTANCE_EPSILON * row.n
            for row in clusters
        ):
            break
    distance = sqrt(
        _squared_distance(col("mix"), get(_vectors_literal(centroids), "cluster"))
    )
    shares = [
        (cluster, *share)
        for cluster, mean in enumerate(centroids)
        for share in zip(crops, mean)
    ]
    return CropMixClusters(
        members=assignments.select(
            "cod_municipio", "plantada_ha", "cluster", distance.alias("distance")
        ),
        mean_mixes=flat_df.sparkSession.createDataFrame(
            shares, "cluster int, produto string, share double"
        ),
    )


def find_peer_municipalities(
    flat_df: DataFrame, n_peers: int = 5, reach: float = 1.0
) -> DataFrame:
    """Find each municipality's nearest neighbours by crop mix. Exact at any scale unless ``reach`` is below 1.

    Many municipalities can share a mix (e.g. all that grow only soy), so mixes are deduplicated before the search.
    Each keeps its lowest ``n_peers + 1`` municipality codes, since no result needs more peers at the same distance.
    """
    mixes, _ = crop_mixes(flat_df)
    municipality_code = col("cod_municipio")
    k = n_peers + 1
    points = (
        mixes.withColumn(
            "nth",
            row_number().over(Window.partitionBy("mix").orderBy(municipality_code)),
        )
        .where(col("nth") <= k)
        .groupBy("mix")
        .agg(
            F.min(municipality_code).alias("id"),
            collect_list(municipality_code).alias("codes"),
        )
    )
    points = materialize(points, "distinct-mixes")
    neighbours = (
        NeighbourSearch(k, reach)
        .run(points)
        .join(
            points.select(
                col("id").alias("neighbour"), explode("codes").alias("peer_code")
            ),
            "neighbour",
        )
        .groupBy("id")
        .agg(
            F.slice(
                sort_array(collect_list(struct("distance", "peer_code"))), 1, k
            ).alias("nearest")
        )
        .join(points.select("id", "mix"), "id")
    )
    peers = F.slice(
        F.filter("nearest", lambda peer: peer.peer_code != municipality_code),
        1,
        n_peers,
    )
    return (
        salted_join(mixes, neighbours, ["mix"], ["cod_municipio"])
        .select(municipality_code, posexplode(peers).alias("index", "peer"))
        .select(
            municipality_code,
            (col("index") + 1).alias("position"),
            "peer.peer_code",
            "peer.distance",
        )
    )
