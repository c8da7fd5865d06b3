"""Shared filters and aggregations for reports on the annual panel data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, lag, when

from cropstar.functions.arithmetic import ratio, total
from cropstar.schema import HARVEST_KEY, HARVESTED_AREA, TONNES, TOTAL_NAMES


def totals(*measures: str) -> list[Column]:
    """Return sum expressions for the measures (all four by default), aliased to their report column names."""
    return [
        total(measure).alias(TOTAL_NAMES[measure])
        for measure in measures or TOTAL_NAMES
    ]


def with_yield(totals_df: DataFrame) -> DataFrame:
    """Add ``rendimento_t_ha`` as total tonnes divided by total harvested area, not a mean of finer-grained yields."""
    return totals_df.withColumn("rendimento_t_ha", ratio("producao_t", "colhida_ha"))


def has_yield() -> Column:
    """Return a predicate for non-null tonnes and positive harvested area. Zero tonnes count as a yield of zero."""
    return col(TONNES).isNotNull() & (col(HARVESTED_AREA) > 0)


def has_positive_yield() -> Column:
    """Return a predicate for positive tonnes and harvested area, so that log yield is defined."""
    return (col(TONNES) > 0) & (col(HARVESTED_AREA) > 0)


def yields(flat: DataFrame, by: Sequence[str] = HARVEST_KEY) -> DataFrame:
    """Return tonnes, harvested area and yield per group. Each sum ignores nulls independently."""
    return with_yield(flat.groupBy(*by).agg(*totals(TONNES, HARVESTED_AREA)))


def producers(flat: DataFrame) -> DataFrame:
    """Return ``producao_t`` per municipality code, crop and year, keeping only positive totals."""
    return flat.groupBy(*HARVEST_KEY).agg(*totals(TONNES)).filter(col("producao_t") > 0)


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Keep rows with the maximum ``ano``."""
    return df.filter(col("ano") == df.agg(F.max("ano")).scalar())


def filter_first_and_latest_year(df: DataFrame) -> DataFrame:
    """Keep rows with the minimum or maximum ``ano``, for long-term comparisons."""
    year_bounds = df.agg(array(F.min("ano"), F.max("ano"))).scalar()
    return df.filter(array_contains(year_bounds, col("ano")))


def previous_year_value(value: Column | str, partition_cols: Sequence[str]) -> Column:
    """Return ``value`` for year ``ano - 1``, or null if that year is missing. Expects one row per series and year."""
    window = Window.partitionBy(*partition_cols).orderBy("ano")
    return when(lag("ano").over(window) == col("ano") - 1, lag(value).over(window))
