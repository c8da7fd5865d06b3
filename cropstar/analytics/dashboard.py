"""Aggregate tables for the dashboard and the published municipal report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    lit,
    struct,
    when,
)

from cropstar.analytics.panel import totals, with_yield, previous_year_value
from cropstar.functions.arithmetic import percent, ratio, roundable_ratio, total
from cropstar.functions.formatting import format_number_br, format_percent
from cropstar.schema import HARVESTED_AREA, PLANTED_AREA, TONNES, TOTAL_NAMES
from cropstar.storage import materialize

_HIERARCHY = ("regiao", "uf", "cod_municipio")
_LEVELS = ["country", "region", "state", "municipality"]


def _subtotals(flat: DataFrame, *by: str) -> DataFrame:
    return flat.groupBy(*by).agg(count("*").alias("n_rows"), *totals())


def _sum_of_subtotals() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        *(total(name).alias(name) for name in TOTAL_NAMES.values()),
    ]


def fact_counts() -> list[Column]:
    """Return aggregate expressions counting all rows (``facts``) and rows with null tonnes (``unknown``)."""
    return [count("*").alias("facts"), count_if(col(TONNES).isNull()).alias("unknown")]


def coverage(flat: DataFrame) -> DataFrame:
    """Profile the facts in one row: row count, distinct names, codes, crops and years, and the null rate of tonnes."""
    place = ["cod_municipio", "municipio"]
    crop_year = ["produto", "ano"]
    # Four distinct counts would expand each fact row into five; pre-aggregating with grouping sets needs only two.
    return coverage_of_groups(
        flat.groupingSets([place, crop_year], *place, *crop_year).agg(*fact_counts())
    )


def coverage_of_groups(groups: DataFrame) -> DataFrame:
    """Compute ``coverage`` from the ``fact_counts`` of two grouping sets: one by municipality, one by crop and year."""
    n_rows, n_nulls = (
        F.sum(when(col("produto").isNotNull(), col(name)))
        for name in ("facts", "unknown")
    )
    return groups.agg(
        coalesce(n_rows, lit(0)).alias("n_rows"),
        count_distinct("municipio").alias("n_municipalities"),
        count_distinct("cod_municipio").alias("n_codes"),
        count_distinct("produto").alias("n_products"),
        count_distinct("ano").alias("n_years"),
        percent(n_nulls, n_rows).alias("pct_null_quantity"),
    )


def production_kpis(flat: DataFrame) -> DataFrame:
    """Return a cube of volume, area, value and yield by year and crop. A null year or crop marks a total row."""
    return with_yield(
        _subtotals(flat, "ano", "produto")
        .cube("ano", "produto")
        .agg(*_sum_of_subtotals())
    )


def kpis_per_account(flat: DataFrame, grants: DataFrame) -> DataFrame:
    """Return yearly KPIs for each account, restricted to the states it has access to.

    Facts are pre-aggregated by state, so the join doesn't fan out the fact table for every account.
    """
    authorized = _subtotals(flat, "uf", "ano").join(
        grants.select("usuario", "uf").dropna().distinct(), "uf"
    )
    return with_yield(authorized.groupBy("usuario", "ano").agg(*_sum_of_subtotals()))


def geography_drilldown(flat: DataFrame) -> DataFrame:
    """Return yearly volume, yield and share of parent volume at country, region, state and municipality level."""
    places = flat.groupBy("ano", *_HIERARCHY).agg(*totals(TONNES, HARVESTED_AREA))
    places = materialize(places, "place-years").withColumn(
        "depth", lit(len(_HIERARCHY))
    )
    parents = places.groupingSets(
        [["ano"], ["ano", "regiao"], ["ano", "regiao", "uf"]], "ano", "regiao", "uf"
    ).agg(
        total("producao_t").alias("producao_t"),
        total("colhida_ha").alias("colhida_ha"),
        (2 - grouping("regiao") - grouping("uf")).alias("depth"),
    )
    parents = materialize(parents, "parents")

    def build_join_key(depth: Column) -> Column:
        """Build the join key for a row's ancestor at ``depth``. A struct key matches even if the region is null."""
        path = (
            when(depth > level, col(name)).alias(name)
            for level, name in enumerate(_HIERARCHY[:-1])
        )
        return struct("ano", depth.alias("depth"), *path).alias("parent")

    parent_totals = parents.select(
        build_join_key(col("depth")), col("producao_t").alias("parent_t")
    )
    nodes = places.unionByName(parents, allowMissingColumns=True).select(
        "*", build_join_key(col("depth") - 1)
    )
    return with_yield(nodes.join(parent_totals, "parent", "left")).select(
        "ano",
        get(lit(_LEVELS), "depth").alias("level"),
        *_HIERARCHY,
        "producao_t",
        "colhida_ha",
        "rendimento_t_ha",
        ratio("producao_t", "parent_t").alias("parent_share"),
    )


def formatted_municipal_report(flat: DataFrame) -> DataFrame:
    """Format each municipality's yearly production, yield, area loss and production change for publication."""
    tonnes, planted, harvested, prev_tonnes = map(
        col, ("producao_t", "plantada_ha", "colhida_ha", "before")
    )
    return (
        flat.groupBy("cod_municipio", "ano")
        .agg(*totals(TONNES, PLANTED_AREA, HARVESTED_AREA))
        .withColumn("before", previous_year_value(tonnes, ["cod_municipio"]))
        .withColumns(
            {
                "rendimento": roundable_ratio(tonnes, harvested),
                "perda": roundable_ratio((planted - harvested) * 100, planted),
                "variacao": roundable_ratio((tonnes - prev_tonnes) * 100, prev_tonnes),
            }
        )
        .select(
            "cod_municipio",
            "ano",
            format_number_br(tonnes).alias("producao"),
            format_number_br(col("rendimento"), 2).alias("rendimento"),
            format_percent(col("perda")).alias("perda"),
            format_percent(col("variacao"), signed=True).alias("variacao"),
        )
    )
