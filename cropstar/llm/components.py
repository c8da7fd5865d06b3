"""Connected components of a distributed edge list, or of an adjacency matrix within a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from cropstar.operators.skew import SALT, with_salt
from cropstar.storage import materialize


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean adjacency matrix with the smallest row index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize and salt the distinct edges, directed from the larger node to the smaller, without self-loops."""
    edges = df.select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
    return with_salt(
        materialize(edges.filter("node != parent").distinct(), "edges"),
        ["node", "parent"],
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum parent and edge salts of each node with multiple parents, or both a parent and a child."""
    as_child = struct("node", "parent")
    as_parent = struct(col("parent").alias("node"), lit(None).alias("parent"))
    return (
        edges.select(inline(array(as_child, as_parent)), SALT)
        .groupBy("node")
        .agg(
            F.min("parent").alias("least"),
            count("*").alias("degree"),
            collect_set(SALT).alias("salts"),
        )
        .filter("least IS NOT NULL AND degree > 1")
        .select("node", explode("salts").alias(SALT), "least")
    )


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list, omitting the minimum node of each component.

    Each iteration points a node at its grandparent and connects its other parents to the smallest one, halving
    path lengths until every component is a star. Edges are salted to avoid skew from high-degree nodes.
    """
    edges = _materialize_edges(node_pairs, *map(col, node_pairs.columns))
    while not (
        unconverged := materialize(_find_unconverged_nodes(edges), "unsettled")
    ).isEmpty():
        joined = edges.join(unconverged, ["node", SALT], "left")
        joined = joined.join(
            unconverged.toDF("parent", SALT, "grandparent"), ["parent", SALT], "left"
        )
        src = when(col("least") < col("parent"), col("least")).otherwise(col("node"))
        edges = _materialize_edges(joined, src, coalesce("grandparent", "parent"))
    return edges.select("node", col("parent").alias("component"))
