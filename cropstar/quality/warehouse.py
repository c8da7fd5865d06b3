"""Data quality checks on the warehouse: orphaned facts, time series gaps, shared names, outliers and missing tonnes."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exp,
    lag,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from cropstar.analytics.panel import has_positive_yield
from cropstar.functions.arithmetic import percent, ratio, sum_or_zero
from cropstar.operators.ordering import exact_median
from cropstar.operators.star import Star
from cropstar.schema import (
    DIM_CROP,
    DIMENSIONS,
    HARVEST_KEY,
    HARVESTED_AREA,
    SERIES_KEY,
    TONNES,
    DIM_YEAR,
    Table,
)
from cropstar.storage import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_SIGMA = 1.4826
_MIN_SPREAD = 1e-9


def orphan_counts(star: Star) -> DataFrame:
    """Count facts with an unmatched foreign key (``orfas``) for each dimension (``dimensao``)."""

    def count_orphans(dimension: Table) -> DataFrame:
        orphans = (
            star.facts.groupBy(*dimension.key)
            .count()
            .join(star[dimension], list(dimension.key), "left_anti")
        )
        return orphans.agg(
            lit(dimension.name.removeprefix("dim_")).alias("dimensao"),
            coalesce(F.sum("count"), lit(0)).alias("orfas"),
        )

    return reduce(DataFrame.unionByName, map(count_orphans, DIMENSIONS))


def count_missing_by_year_product(star: Star) -> DataFrame:
    """Return the count and percentage of facts with null tonnes per year and crop."""
    return (
        star.flat(DIM_CROP, DIM_YEAR)
        .groupBy("ano", "produto")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(TONNES).isNull()).alias("n_missing"),
        )
        .withColumn("pct_missing", percent("n_missing", "n_rows"))
    )


def find_shared_municipality_names(places: DataFrame, facts: DataFrame) -> DataFrame:
    """Find names shared by multiple municipality codes, with the tonnes that grouping by name would merge."""
    tonnes_by_key = facts.groupBy("sk_municipio").agg(F.sum(TONNES).alias("tonnes"))
    tonnes_by_code = (
        places.join(tonnes_by_key, "sk_municipio", "left")
        .groupBy("municipio", "cod_municipio")
        .agg(sum_or_zero("tonnes").alias("tonnes"), collect_set("uf").alias("states"))
    )
    # A code mapped to several states explodes into one row per state. Sum only the first to avoid double counting.
    is_first_state = col("nth") == 0
    return (
        tonnes_by_code.select("*", posexplode("states").alias("nth", "uf"))
        .groupBy("municipio")
        .agg(
            count_if(is_first_state).alias("n_codes"),
            count_distinct("uf").alias("n_states"),
            sum_or_zero(when(is_first_state, col("tonnes"))).alias("producao_t"),
            F.max("tonnes").alias("largest_code_t"),
        )
        .filter(col("n_codes") > 1)
    )


def find_panel_gaps(flat_df: DataFrame) -> DataFrame:
    """Find runs of years with missing tonnes within each time series, which would distort year-over-year changes.

    ``null_years`` counts the years in the gap that have facts, but only with null tonnes.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    year, row_number = col("ano"), col("nth")
    return (
        flat_df.groupBy(*HARVEST_KEY)
        .agg((count(TONNES) > 0).alias("reported"))
        .withColumn("nth", F.row_number().over(series_window))
        .filter("reported")
        .select(
            *SERIES_KEY,
            (lag(year).over(series_window) + 1).alias("first_missing"),
            (year - 1).alias("last_missing"),
            (year - lag(year).over(series_window) - 1).alias("n_years"),
            (row_number - lag(row_number).over(series_window) - 1).alias("null_years"),
        )
        .filter(col("n_years") > 0)
    )


def detect_yield_outliers(
    star: Star, threshold: float = 3.5, min_facts: int = 10
) -> DataFrame:
    """Find facts whose yield is an outlier for their crop and year, e.g. because of a unit error.

    ``score`` is a robust z-score of the log yield, based on its exact median and median absolute deviation (MAD).
    """
    group_keys = ["produto", "ano"]
    facts = (
        star.flat(DIM_CROP, DIM_YEAR)
        .filter(has_positive_yield())
        .select(
            "sk_municipio",
            *group_keys,
            ratio(TONNES, HARVESTED_AREA).alias("rendimento_t_ha"),
        )
    )
    log_yield = log("rendimento_t_ha")
    deviation = log_yield - col("middle")
    medians = exact_median(facts, group_keys, log_yield, "middle").filter(
        col("n") >= min_facts
    )
    with_median = facts.join(materialize(medians, "middles"), group_keys)
    mads = exact_median(with_median, group_keys, F.abs(deviation), "spread").filter(
        col("spread") >= _MIN_SPREAD
    )
    z_score = try_divide(deviation, col("spread") * _MAD_TO_SIGMA)
    return (
        with_median.join(materialize(mads, "spreads"), group_keys)
        .select(
            *facts.columns, exp("middle").alias("typical_t_ha"), z_score.alias("score")
        )
        .filter(F.abs("score") > threshold)
    )


def estimate_missing_tonnes(flat_df: DataFrame) -> DataFrame:
    """Impute null tonnes from the harvested area and the state yield, falling back to the national yield."""
    group_keys = ["uf", "produto", "ano"]
    harvested = flat_df.filter(col(HARVESTED_AREA) > 0)
    state_totals = harvested.groupBy(*group_keys).agg(
        count(TONNES).alias("donors"),
        F.sum(TONNES).alias("tonnes"),
        F.sum(when(col(TONNES).isNotNull(), col(HARVESTED_AREA))).alias("area"),
    )
    country_window = Window.partitionBy("produto", "ano")
    has_state_donors = col("donors") > 0
    n_donors, tonnes, area = (
        when(has_state_donors, col(name)).otherwise(F.sum(name).over(country_window))
        for name in ("donors", "tonnes", "area")
    )
    donor_yields = state_totals.select(
        *group_keys,
        when(has_state_donors, "state")
        .when(n_donors > 0, "country")
        .otherwise("none")
        .alias("basis"),
        n_donors.alias("n_donors"),
        ratio(tonnes, area).alias("donor_yield"),
    )
    return (
        harvested.filter(col(TONNES).isNull())
        .join(materialize(donor_yields, "donor-yields"), group_keys)
        .select(
            "sk_municipio",
            "produto",
            "ano",
            "basis",
            "n_donors",
            (col("donor_yield") * col(HARVESTED_AREA)).alias("estimated_t"),
        )
    )
