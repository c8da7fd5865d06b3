"""Production totals, top producers and rankings."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    rank,
    row_number,
    struct,
    when,
)

from cropstar.analytics.panel import filter_latest_year, totals, yields
from cropstar.functions.arithmetic import ratio, roundable_ratio, total
from cropstar.operators.ordering import with_running_totals, global_window
from cropstar.operators.skew import SALT, with_salt
from cropstar.operators.star import Star
from cropstar.schema import HARVESTED_AREA, DIM_PLACE, TONNES, DIM_YEAR
from cropstar.storage import materialize

SOY = "Soja (em grão)"


def production_by_year(star: Star) -> DataFrame:
    """Return the fact row count (``linhas``) and tonnes per year, used as control totals for a load."""
    return (
        star.flat(DIM_YEAR)
        .groupBy("ano")
        .agg(count("*").alias("linhas"), *totals(TONNES))
        .orderBy("ano")
    )


def production_yoy(star: Star, by: str = "uf") -> DataFrame:
    """Return yearly tonnes by a place dimension attribute, with the change from the previous year with data."""
    prev_tonnes = col("producao_ano_anterior")
    change_pct = roundable_ratio((col("producao_t") - prev_tonnes) * 100, prev_tonnes)
    return (
        star.flat(DIM_PLACE, DIM_YEAR)
        .groupBy(by, "ano")
        .agg(*totals(TONNES))
        .withColumn(
            "producao_ano_anterior",
            lag("producao_t").over(Window.partitionBy(by).orderBy("ano")),
        )
        .withColumn("variacao_pct", F.round(change_pct, 2).cast("double"))
        .orderBy(by, "ano")
    )


def top_municipalities(star: Star, product: str = SOY, n: int = 10) -> DataFrame:
    """Return a crop's top ``n`` producers, grouped by name and state, for the latest year in the year dimension."""
    harvests = (
        replace(star, years=filter_latest_year(star.years))
        .flat()
        .filter(col("produto") == product)
    )
    sort_cols = [desc_nulls_last("producao_t"), "municipio", "uf"]
    top_producers = yields(harvests, ["municipio", "uf"]).orderBy(*sort_cols).limit(n)
    return top_producers.select(
        row_number().over(global_window().orderBy(*sort_cols)).alias("position"),
        "municipio",
        "uf",
        "producao_t",
        col("colhida_ha").alias(HARVESTED_AREA),
        "rendimento_t_ha",
    )


def top_producers_per_state(flat: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` producers per state, crop and year, with their share of the group's production."""
    group_cols = ["uf", "produto", "ano"]
    producers = materialize(
        yields(flat, [*group_cols, "cod_municipio"]).filter(col("producao_t") > 0),
        "producers",
    )
    state_totals = producers.groupBy(*group_cols).agg(
        F.sum("producao_t").alias("state_t")
    )
    # Spark pushes the row_number limit below the shuffle, so each task sends at most n rows per group.
    position = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("producao_t"), "cod_municipio")
    )
    top_producers = producers.withColumn("position", position).filter(
        col("position") <= n
    )
    return top_producers.join(state_totals, group_cols).select(
        *group_cols,
        "position",
        "cod_municipio",
        "producao_t",
        "colhida_ha",
        "rendimento_t_ha",
        ratio("producao_t", "state_t").alias("state_share"),
    )


def rank_states(flat: DataFrame) -> DataFrame:
    """Return each state's yearly production rank and share, per crop and across all crops (null ``produto``)."""
    crop_totals = flat.groupBy("ano", "uf", "produto").agg(total(TONNES).alias(TONNES))
    grouped = crop_totals.groupingSets(
        [["ano", "produto", "uf"], ["ano", "uf"]], "ano", "produto", "uf"
    )
    window = Window.partitionBy("ano", "produto")
    return grouped.agg(*totals(TONNES)).withColumns(
        {
            "position": rank().over(window.orderBy(desc_nulls_last("producao_t"))),
            "share": ratio("producao_t", F.sum("producao_t").over(window)),
        }
    )


def rank_municipalities(flat: DataFrame) -> DataFrame:
    """Rank municipalities nationally by yearly tonnes, with the cumulative share of all producing at least as much.

    Ties share a rank, and nulls tie for last. A tie can be arbitrarily large, so to avoid skew, municipalities are
    counted per value and salt, the counts are ranked, and the ranks are joined back on the salted key.
    """
    places = materialize(
        flat.groupBy("ano", "cod_municipio").agg(*totals(TONNES)), "code-years"
    )
    # Wrapping tonnes in a struct makes the join null-safe and sorts nulls below all other values.
    places = with_salt(places, ["cod_municipio"]).withColumn(
        "level", struct("producao_t")
    )
    salted_key = ["ano", "level", SALT]
    measures = {"codes": col("count"), "tonnes": col("count") * col("level.producao_t")}
    cumulative = with_running_totals(
        places.groupBy(*salted_key).count(), ["ano"], [desc("level")], measures
    )
    tie_count = F.sum("count").over(Window.partitionBy("ano", "level"))
    ranks = cumulative.select(
        *salted_key,
        (col("running_codes") - tie_count + 1).alias("position"),
        ratio("running_tonnes", "total_tonnes").alias("share"),
    )
    return places.join(ranks, salted_key).select(
        "ano",
        "cod_municipio",
        "producao_t",
        "position",
        when(col("producao_t").isNotNull(), col("share")).alias("cumulative_share"),
    )
