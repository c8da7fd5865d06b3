"""Decomposition of production growth by area, yield, producer entry and exit, and crop switching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    log,
    struct,
    when,
)

from cropstar.analytics.panel import producers, totals, previous_year_value
from cropstar.functions.arithmetic import ratio, sum_or_zero
from cropstar.operators.ordering import global_window
from cropstar.operators.star import Star
from cropstar.schema import (
    HARVEST_KEY,
    HARVESTED_AREA,
    PLANTED_AREA,
    SERIES_KEY,
    TONNES,
    TOTAL_TYPE,
)


def growth_area_vs_yield(flat: DataFrame) -> DataFrame:
    """Decompose the first-to-last-year production change per state and crop into area and yield effects.

    Each factor's change is weighted by the other's midpoint, so the two effects sum to the total with no residual.
    """

    def sum_for_year(year_col: str, measure: str) -> Column:
        return sum_or_zero(when(col("ano") == col(year_col), col(measure)))

    all_rows = global_window()
    tonnes0, tonnes1, area0, area1 = map(col, ("tonnes0", "tonnes1", "area0", "area1"))
    yield0 = ratio(tonnes0, area0)
    yield1 = ratio(tonnes1, area1)
    group_cols = ["uf", "produto", "first_year", "last_year"]
    return (
        flat.groupBy("uf", "produto", "ano")
        .agg(*totals(TONNES, HARVESTED_AREA))
        .withColumns(
            {
                "first_year": F.min("ano").over(all_rows),
                "last_year": F.max("ano").over(all_rows),
            }
        )
        .groupBy(*group_cols)
        .agg(
            sum_for_year("first_year", "producao_t").alias("tonnes0"),
            sum_for_year("last_year", "producao_t").alias("tonnes1"),
            sum_for_year("first_year", "colhida_ha").alias("area0"),
            sum_for_year("last_year", "colhida_ha").alias("area1"),
        )
        .filter((area0 > 0) & (area1 > 0))
        .select(
            *group_cols,
            (tonnes1 - tonnes0).cast(TOTAL_TYPE).alias("change_t"),
            ((area1 - area0) * (yield0 + yield1) / 2).alias("area_effect_t"),
            ((yield1 - yield0) * (area0 + area1) / 2).alias("yield_effect_t"),
        )
    )


def municipal_growth_drivers(flat: DataFrame) -> DataFrame:
    """Decompose yearly log growth per municipality and crop into planted area, area retention and yield components."""
    measures = ("plantada_ha", "colhida_ha", "producao_t")
    growth = {name: log(ratio(name, col("before")[name])) for name in measures}
    planted, harvested, tonnes = map(col, measures)
    return (
        flat.groupBy(*HARVEST_KEY)
        .agg(*totals(PLANTED_AREA, HARVESTED_AREA, TONNES))
        .filter((planted > 0) & (harvested > 0) & (tonnes > 0))
        .withColumn("before", previous_year_value(struct(*measures), SERIES_KEY))
        .filter(col("before").isNotNull())
        .select(
            *HARVEST_KEY,
            growth["producao_t"].alias("total_growth"),
            growth["plantada_ha"].alias("planting_growth"),
            (growth["colhida_ha"] - growth["plantada_ha"]).alias("retention_growth"),
            (growth["producao_t"] - growth["colhida_ha"]).alias("yield_growth"),
        )
    )


def producer_entry_exit(star: Star) -> DataFrame:
    """Decompose each crop's yearly production change by entering, exiting and continuing municipalities."""
    year = col("ano")
    tonnes = col("producao_t")
    prev_tonnes = col("before")
    exits_next_year = (
        ~lead(year)
        .over(Window.partitionBy(*SERIES_KEY).orderBy(year))
        .eqNullSafe(year + 1)
    )
    # A municipality has no row for its exit year, so generate one from its last producing year.
    curr_row = struct(year, tonnes, prev_tonnes)
    exit_row = struct(
        (year + 1).alias("ano"), lit(None).alias("producao_t"), tonnes.alias("before")
    )
    years = star.years.select(year)
    return (
        producers(star.flat())
        .withColumns(
            {
                "before": previous_year_value(tonnes, SERIES_KEY),
                "stops": exits_next_year,
            }
        )
        .select(
            "produto",
            inline(
                when(col("stops"), array(curr_row, exit_row)).otherwise(array(curr_row))
            ),
        )
        .groupBy("produto", "ano")
        .agg(
            count_if(prev_tonnes.isNull()).alias("n_entered"),
            count_if(tonnes.isNull()).alias("n_exited"),
            count(tonnes - prev_tonnes).alias("n_continued"),
            sum_or_zero(when(prev_tonnes.isNull(), tonnes)).alias("entered_t"),
            sum_or_zero(when(tonnes.isNull(), prev_tonnes)).alias("exited_t"),
            sum_or_zero(tonnes - prev_tonnes).alias("continued_change_t"),
        )
        .filter(year.isin(years) & (year - 1).isin(years))
    )


def leading_crop_transitions(flat: DataFrame) -> DataFrame:
    """Count transitions in municipalities' most-planted crop between consecutive years."""
    municipality_window = Window.partitionBy("cod_municipio").orderBy(
        "ano", desc("plantada_ha"), "produto"
    )
    is_leading_crop = ~lag("ano").over(municipality_window).eqNullSafe(col("ano"))
    from_crop_window = Window.partitionBy("ano", "from_crop")
    return (
        flat.groupBy(*HARVEST_KEY)
        .agg(*totals(PLANTED_AREA))
        .filter(col("plantada_ha") > 0)
        .withColumn("leads", is_leading_crop)
        .filter("leads")
        .withColumn("from_crop", previous_year_value("produto", ["cod_municipio"]))
        .filter(col("from_crop").isNotNull())
        .groupBy("ano", "from_crop", col("produto").alias("to_crop"))
        .agg(count("*").alias("n_municipalities"))
        .withColumn(
            "share",
            ratio("n_municipalities", F.sum("n_municipalities").over(from_crop_window)),
        )
    )
