"""Distributed k-nearest-neighbour search over distinct vectors, without an all-pairs comparison.

Sampled pivots partition the space into Voronoi cells, and oversized cells are split recursively. Each point first
searches its own cell to get an upper bound on its neighbour distances, then probes other cells within that radius.
Each task processes one shard of points and one cell, both of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cropstar.models.kernels import nearest_members, route_to_pivots
from cropstar.operators.skew import join_keys
from cropstar.storage import materialize

_NEIGHBOUR_DDL = "id bigint, neighbour bigint, distance double"
_MAX_TREE_DEPTH = 32


def _assign_root_cell(points: DataFrame) -> DataFrame:
    """Assign all points to the root cell, materializing the result to prevent constant folding of the join key."""
    return materialize(points.withColumn("cell", lit(0).cast("bigint")), "points")


def _join_cells(points: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``cell`` with skew handling, since the root cell holds every point."""
    return join_keys(points, cells, ["cell"], how, spread_by=["id"])


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each point's ``k`` nearest neighbours, including the point itself.

    The search is exact when ``reach`` is 1. Lower values prune cells beyond that fraction of the search radius,
    and each returned distance is at most 1 / reach times the true distance.
    """

    k: int
    reach: float = 1.0
    typical_cell: int = 256
    largest_cell: int = 2048
    most_pivots: int = 1024
    shard: int = 2048

    def run(self, points: DataFrame) -> DataFrame:
        """Return (``id``, ``neighbour``, ``distance``) rows for materialized points with ``id`` and ``mix`` columns."""
        members, pivot_levels = self._cut_into_cells(points)
        search = partial(nearest_members, k=self.k)
        same_cell_neighbours = self._per_cell(members, members, search, _NEIGHBOUR_DDL)
        if not pivot_levels:
            return same_cell_neighbours
        same_cell_neighbours = materialize(same_cell_neighbours, "own-cell")
        radius = when(count("*") == self.k, F.max("distance")).otherwise(float("inf"))
        search_radii = same_cell_neighbours.groupBy("id").agg(radius.alias("radius"))
        queries = _assign_root_cell(
            members.select("id", "mix", col("cell").alias("home")).join(
                search_radii, "id"
            )
        )
        for pivots in pivot_levels:
            queries = self._descend(queries, pivots)
        cross_cell_neighbours = self._per_cell(
            queries.where(col("cell") != col("home")), members, search, _NEIGHBOUR_DDL
        )
        rank = row_number().over(
            Window.partitionBy("id").orderBy("distance", "neighbour")
        )
        return (
            same_cell_neighbours.union(cross_cell_neighbours)
            .withColumn("nth", rank)
            .where(col("nth") <= self.k)
            .drop("nth")
        )

    def _cut_into_cells(self, points: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Partition the points into cells. Return the points with their ``cell``, and the pivots of each tree level."""
        members = _assign_root_cell(
            points.select("id", "mix", lit(0.0).alias("radius"))
        )
        pivot_levels = []
        while len(pivot_levels) < _MAX_TREE_DEPTH:
            cell_size = col("count")
            oversized_cells = materialize(
                members.groupBy("cell").count().where(cell_size > self.largest_cell),
                "crowded",
            )
            if oversized_cells.isEmpty():
                return members, pivot_levels
            n_pivots = least(ceil(cell_size / self.typical_cell), lit(self.most_pivots))
            is_pivot = (
                pmod(xxhash64(lit(len(pivot_levels)), "id"), cell_size) < n_pivots
            )
            pivot_levels.append(
                materialize(
                    _join_cells(members, oversized_cells).where(is_pivot), "pivots"
                )
            )
            members = self._descend(members, pivot_levels[-1])
        raise ValueError("A cell cannot be cut, so its points are not distinct.")

    def _descend(self, points: DataFrame, pivots: DataFrame) -> DataFrame:
        """Route points to their child cells. Points in cells without pivots are left unchanged."""
        routed_points = self._per_cell(
            points,
            pivots,
            partial(route_to_pivots, k=self.k, reach=self.reach),
            points.schema,
        )
        leaf_points = _join_cells(points, pivots.select("cell").distinct(), "left_anti")
        return materialize(routed_points.unionByName(leaf_points), "points")

    def _per_cell(
        self,
        points: DataFrame,
        targets: DataFrame,
        kernel: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``kernel(points, targets)`` to each shard of every cell present in both DataFrames."""
        shard_counts = points.groupBy("cell").agg(
            ceil(count("*") / self.shard).alias("shards")
        )
        shard_counts = materialize(
            shard_counts.join(targets.select("cell").distinct(), "cell", "left_semi"),
            "shards",
        )

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            df = _join_cells(df, shard_counts).withColumn("shard", shard).drop("shards")
            # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
            return df.toDF(*df.columns).groupBy("cell", "shard")

        def apply_kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return (
                kernel(left.drop(columns="shard"), right)
                if len(left)
                else pd.DataFrame()
            )

        shard_id = pmod(xxhash64("id"), col("shards"))
        all_shard_ids = explode(sequence(lit(0), col("shards") - 1))
        replicated_targets = group_by_shard(
            targets.select("cell", "id", "mix"), all_shard_ids
        )
        return (
            group_by_shard(points, shard_id)
            .cogroup(replicated_targets)
            .applyInPandas(apply_kernel, schema)
        )
