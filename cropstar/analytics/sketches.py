"""Single-pass approximate aggregations and sampling with bounded state per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    xxhash64,
)

from cropstar.analytics.panel import has_yield
from cropstar.functions.arithmetic import ratio
from cropstar.functions.parsing import parse_whole_number
from cropstar.operators.star import Star
from cropstar.schema import DIM_CROP, FACT_KEY, HARVESTED_AREA, TONNES, DIM_YEAR
from cropstar.storage import materialize

# 2^15 registers give a standard error of about 0.6%.
_HLL_PRECISION = 15
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Map-side sketches are merged into this many groups. The group estimates are summed, so their errors add up too.
_MERGE_GROUPS = 256


def grower_sketches(flat_df: DataFrame) -> DataFrame:
    """Count rows with positive tonnes and build a HyperLogLog sketch of their municipalities per year and crop."""
    return (
        flat_df.filter(col(TONNES) > 0)
        .groupBy("ano", "produto")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("cod_municipio", _HLL_PRECISION).alias("growers"),
        )
    )


def estimate_growers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct municipalities from ``grower_sketches`` alone. A null year or crop marks a cube total."""
    return sketches_df.cube("ano", "produto").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("growers")).alias("n_municipalities"),
    )


def yield_quantiles(star: Star, accuracy: int = 1000) -> DataFrame:
    """Estimate the p10, p50 and p90 yield per crop and year, with a relative rank error of at most 1 / accuracy."""
    quantiles = percentile_approx(
        ratio(TONNES, HARVESTED_AREA), list(_QUANTILES.values()), accuracy
    )
    return (
        star.flat(DIM_CROP, DIM_YEAR)
        .filter(has_yield())
        .groupBy("produto", "ano")
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def most_fetched_places(raw_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every code found in at least ``min_share`` of the raw records, and none below half that share.

    A frequent-items sketch avoids shuffling all codes. With m tracked items, its error is at most 3.5 / m
    of the row count regardless of row order. m is chosen to keep that below ``min_share`` / 8.
    """
    max_items = lit(int(28 / min_share))
    top_k_df = (
        raw_df.select(parse_whole_number(col("cod_local"), "bigint").alias("code"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .filter(col("code").isNotNull())
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            call_function("approx_top_k", col("code"), max_items, max_items).alias(
                "items"
            ),
        )
    )
    top_k_df = materialize(top_k_df, "frequent-codes")
    return (
        top_k_df.select(inline("items"))
        .groupBy(col("item").alias("cod_local"))
        .agg(F.sum("count").alias("est_rows"))
        .withColumn("total_rows", top_k_df.agg(F.sum("n")).scalar())
        .filter(col("est_rows") >= col("total_rows") * (0.75 * min_share))
    )


def audit_sample(
    flat_df: DataFrame, rows_per_stratum: int = 5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of fact rows, stratified by state and crop, for manual review."""
    stratum_cols = ["uf", "produto"]
    stratum_counts_df = flat_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_rows")
    )
    # Spark applies the row_number limit before the shuffle, so each task shuffles only a few rows per stratum.
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_cols).orderBy("ticket", *FACT_KEY)
    )
    return (
        flat_df.withColumn("ticket", xxhash64(lit(seed), *FACT_KEY))
        .withColumn("draw", sample_rank)
        .filter(col("draw") <= rows_per_stratum)
        .join(stratum_counts_df, stratum_cols)
        .select(*stratum_cols, "draw", "stratum_rows", "sk_municipio", "ano", TONNES)
    )
