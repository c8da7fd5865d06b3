"""Pairwise comparison within arbitrarily large buckets, using bounded-size tasks and no per-pair rows.

Each bucket is split into blocks, and a tile is a pair of blocks compared in one task. Members with the same
``family`` are already known to belong together and are not compared. A bucket's largest family gets dedicated
blocks that are never paired with each other, so the cost of a large duplicate group is linear in its size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cropstar.operators.skew import salted_join

TILE = ("bucket", "low_block", "high_block")


def deal_to_tiles(
    members: DataFrame, id_cols: Sequence[str], block_weight: int
) -> DataFrame:
    """Replicate each (bucket, family, weight, ...) row to its tiles, adding ``block`` and the ``TILE`` columns.

    Any two members of a bucket from different families are paired in exactly one tile. Each block has a total weight
    of about ``block_weight``, and single-family buckets produce no tiles. ``members`` is scanned three times.
    """
    family_weights = members.groupBy("bucket", "family").agg(
        F.sum("weight").alias("weight")
    )
    layout = (
        family_weights.groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "family")).alias("main"),
        )
        .filter(col("total") > col("main.weight"))
    )
    # Outer blocks are numbered from 0, followed by the inner blocks, which hold an oversized bucket's largest family.
    inner_weight = when(col("total") > block_weight, col("main.weight")).otherwise(0)
    layout = layout.select(
        "bucket",
        col("main.family").alias("main_family"),
        ceil(inner_weight / block_weight).alias("inner"),
        ceil((col("total") - inner_weight) / block_weight).alias("outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    row_hash = xxhash64("bucket", *id_cols)
    is_inner = (n_inner > 0) & (col("family") == col("main_family"))
    block = when(is_inner, n_outer + pmod(row_hash, n_inner)).otherwise(
        pmod(row_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        salted_join(members, layout, ["bucket"], id_cols)
        .select(
            *members.columns,
            block.alias("block"),
            explode(paired_blocks).alias("partner")
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "weight")
    )


def build_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a symmetric boolean mask of the row pairs to compare in this tile."""
    family = tile["family"].to_numpy()
    block = tile["block"].to_numpy()
    mask = family[:, None] != family
    return (
        mask
        if tile["low_block"][0] == tile["high_block"][0]
        else mask & (block[:, None] != block)
    )
