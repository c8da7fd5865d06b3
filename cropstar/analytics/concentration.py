"""Metrics for the concentration of production across municipalities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cropstar.analytics.panel import filter_latest_year, producers
from cropstar.functions.arithmetic import ratio, total, sum_or_zero
from cropstar.operators.ordering import with_running_totals
from cropstar.schema import TONNES


def _compute_concentration(
    volumes: DataFrame, by: Sequence[str], member_col: str, top: int
) -> DataFrame:
    """Compute concentration metrics per group, ranking by ``producao_t`` descending. Expects one row per member."""
    tonnes = col("producao_t")
    rank = col("running_members")
    ranked = with_running_totals(
        volumes, by, [tonnes.desc(), member_col], {"members": lit(1), "tonnes": tonnes}
    )
    # These terms sum to half the total absolute difference over all ordered pairs, avoiding a self-join.
    gini_term = tonnes * (col("total_members") + 1 - rank * 2)
    return ranked.groupBy(*by).agg(
        count("*").alias("members"),
        total(tonnes).alias("total_t"),
        total(when(rank <= top, tonnes)).alias("top_t"),
        (count_if(col("running_tonnes") * 2 <= col("total_tonnes")) + 1).alias(
            "n_to_half"
        ),
        ratio(F.sum(gini_term), F.sum(tonnes) * count("*")).alias("gini"),
    )


def production_concentration(
    flat: DataFrame, top: int = 50, key: str = "municipio"
) -> DataFrame:
    """Return the top municipalities' share of the latest year's production and how many it takes to exceed half.

    ``n_to_half`` is one plus the number of municipalities whose running total is at most half. The default key is
    the name, which merges municipalities with the same name; pass ``key="cod_municipio"`` to keep them separate.
    """
    volumes = (
        filter_latest_year(flat)
        .groupBy("ano", key)
        .agg(sum_or_zero(TONNES).alias("producao_t"))
    )
    return _compute_concentration(volumes, ["ano"], key, top).select(
        "ano",
        col("members").alias("n_municipalities"),
        "total_t",
        "top_t",
        ratio("top_t", "total_t").alias("share"),
        "n_to_half",
    )


def concentration_by_crop_year(flat: DataFrame, top: int = 50) -> DataFrame:
    """Return the top producers' share, ``n_to_half`` and the Gini coefficient per crop and year."""
    return _compute_concentration(
        producers(flat), ["produto", "ano"], "cod_municipio", top
    ).select(
        "produto",
        "ano",
        col("members").alias("n_producers"),
        "total_t",
        ratio("top_t", "total_t").alias("top_share"),
        "n_to_half",
        "gini",
    )
