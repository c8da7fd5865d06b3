"""Prices per tonne and price indices. Values are nominal BRL, not adjusted for inflation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, max_by, min_by, product, struct

from cropstar.analytics.panel import totals, previous_year_value
from cropstar.functions.arithmetic import percent_change, ratio, sum_or_zero
from cropstar.operators.ordering import global_window
from cropstar.schema import TONNES, PRODUCTION_VALUE


def price_per_tonne(flat: DataFrame) -> DataFrame:
    """Return each year's implied price in BRL per tonne and its percentage change since the first year."""
    first_price = first("r_por_t").over(global_window().orderBy("ano"))
    return (
        flat.groupBy("ano")
        .agg(
            ratio(sum_or_zero(PRODUCTION_VALUE) * 1000, sum_or_zero(TONNES)).alias(
                "r_por_t"
            )
        )
        .withColumn("var_pct", percent_change("r_por_t", first_price))
        .orderBy("ano")
    )


def price_change(flat: DataFrame) -> DataFrame:
    """Return one row comparing the price per tonne in the first and last year, or no rows for empty input."""
    summary = price_per_tonne(flat).agg(
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
        min_by("r_por_t", "ano").alias("first_price"),
        max_by("r_por_t", "ano").alias("last_price"),
        max_by("var_pct", "ano").alias("var_pct"),
    )
    return summary.filter(col("first_year").isNotNull())


def price_volume_indices(flat: DataFrame) -> DataFrame:
    """Decompose each state's yearly change in value into a Laspeyres volume index and a Paasche price index.

    Only crops present in both years are included, so adding or dropping a crop affects neither index.
    """
    value = col("valor_mil_reais")
    tonnes = col("producao_t")
    prev = col("before")
    value_at_prev_prices = F.sum(ratio(prev.valor_mil_reais, prev.producao_t) * tonnes)
    cumulative_window = Window.partitionBy("uf").orderBy("ano")
    return (
        flat.filter((col(TONNES) > 0) & (col(PRODUCTION_VALUE) > 0))
        .groupBy("uf", "produto", "ano")
        .agg(*totals(TONNES, PRODUCTION_VALUE))
        .withColumn(
            "before", previous_year_value(struct(value, tonnes), ["uf", "produto"])
        )
        .filter(prev.isNotNull())
        .groupBy("uf", "ano")
        .agg(
            count("*").alias("n_crops"),
            (value_at_prev_prices / F.sum(prev.valor_mil_reais)).alias("volume_index"),
            (F.sum(value) / value_at_prev_prices).alias("price_index"),
        )
        .withColumns(
            {
                "value_index": col("volume_index") * col("price_index"),
                "chained_volume": product("volume_index").over(cumulative_window),
                "chained_price": product("price_index").over(cumulative_window),
            }
        )
    )
