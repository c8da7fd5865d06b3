"""Reports on area planted but not harvested. The national loss rate is low and masks severe local losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, row_number

from cropstar.analytics.panel import totals
from cropstar.functions.arithmetic import percent, roundable_ratio, total, sum_or_zero
from cropstar.operators.ordering import global_window
from cropstar.operators.star import Star
from cropstar.schema import (
    DIM_CROP,
    HARVEST_KEY,
    HARVESTED_AREA,
    DIM_PLACE,
    PLANTED_AREA,
    SERIES_KEY,
)

MIN_PLANTED_HECTARES = 100_000


def _loss_percent(planted: Column, harvested: Column) -> Column:
    return percent(planted - harvested, planted)


def area_loss_by_state_product(star: Star) -> DataFrame:
    """Return the all-year loss percentage per state and crop, highest first; null if all harvested areas are null."""
    planted = col("plantada_ha")
    harvested = col("colhida_ha")
    loss_pct = roundable_ratio((planted - harvested) * 100, planted)
    return (
        star.flat(DIM_PLACE, DIM_CROP)
        .groupBy("uf", "produto")
        .agg(*totals(PLANTED_AREA, HARVESTED_AREA))
        .filter(planted > 0)
        .withColumn("perda_pct", F.round(loss_pct, 2).cast("double"))
        .orderBy(desc_nulls_last("perda_pct"), "uf", "produto")
    )


def national_area_loss(flat: DataFrame) -> DataFrame:
    """Return one row with the national loss percentage, as a ratio of totals rather than a mean of yearly rates."""
    sums = flat.agg(
        sum_or_zero(PLANTED_AREA).alias("plantada_ha"),
        sum_or_zero(HARVESTED_AREA).alias("colhida_ha"),
    )
    return sums.withColumn(
        "perda_pct", _loss_percent(col("plantada_ha"), col("colhida_ha"))
    )


def area_loss_by_state_product_year(
    flat: DataFrame, min_area: int = MIN_PLANTED_HECTARES
) -> DataFrame:
    """Rank state-crop-year groups with at least ``min_area`` planted by loss percentage, including the national rate.

    Null areas are treated as zero, so a group whose harvested areas are all null is reported as a 100% loss.
    """
    planted = col("plantada_ha")
    harvested = col("colhida_ha")
    all_rows = global_window()
    rank_window = all_rows.orderBy(desc("perda_pct"), "uf", "produto", "ano")
    return (
        flat.groupBy("uf", "produto", "ano")
        .agg(
            sum_or_zero(PLANTED_AREA).alias("plantada_ha"),
            sum_or_zero(HARVESTED_AREA).alias("colhida_ha"),
        )
        .withColumn(
            "national_pct",
            _loss_percent(
                F.sum(planted).over(all_rows), F.sum(harvested).over(all_rows)
            ),
        )
        .filter(planted >= min_area)
        .withColumn("perda_pct", _loss_percent(planted, harvested))
        .withColumn("position", row_number().over(rank_window))
        .select(
            "uf",
            "produto",
            "ano",
            planted,
            harvested,
            "perda_pct",
            "position",
            "national_pct",
        )
    )


def worst_area_loss(flat: DataFrame, min_area: int = MIN_PLANTED_HECTARES) -> DataFrame:
    """Return the top-ranked row of ``area_loss_by_state_product_year``, if any."""
    return (
        area_loss_by_state_product_year(flat, min_area)
        .filter(col("position") == 1)
        .drop("position")
    )


def area_loss_streaks(flat: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar years with area loss for each municipality and crop."""
    planted = col("plantada_ha")
    harvested = col("colhida_ha")
    # Gaps and islands: year minus row number is constant within a streak, so it serves as the streak ID.
    streak_id = col("ano") - row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("ano")
    )
    return (
        flat.dropna(subset=[PLANTED_AREA, HARVESTED_AREA])
        .groupBy(*HARVEST_KEY)
        .agg(*totals(PLANTED_AREA, HARVESTED_AREA))
        .filter((planted > 0) & (planted > harvested))
        .withColumn("run", streak_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            total(planted - harvested).alias("lost_ha"),
            _loss_percent(total(planted), total(harvested)).alias("perda_pct"),
        )
        .filter(col("n_years") >= min_years)
        .drop("run")
    )
