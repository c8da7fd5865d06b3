"""Reports on yield (tonnes per harvested hectare): levels, changes, benchmarks and crop failures."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cropstar.analytics.panel import has_yield, yields
from cropstar.functions.arithmetic import (
    excess_over_share,
    percent_change,
    ratio,
    sum_or_zero,
)
from cropstar.operators.ordering import exact_quantile, global_window
from cropstar.schema import HARVEST_KEY, HARVESTED_AREA, SERIES_KEY, TONNES
from cropstar.storage import materialize


def weighted_yield(
    flat: DataFrame, by: Sequence[str] = ("uf", "produto", "ano")
) -> DataFrame:
    """Compute yield as a ratio of sums, as the same ratio over complete rows, and as an unweighted row mean."""
    tonnes = col(TONNES)
    area = col(HARVESTED_AREA)
    is_complete = tonnes.isNotNull() & area.isNotNull()
    return flat.groupBy(*by).agg(
        count("*").alias("n_rows"),
        ratio(F.sum(tonnes), F.sum(area)).alias("rendimento_t_ha"),
        ratio(F.sum(when(is_complete, tonnes)), F.sum(when(is_complete, area))).alias(
            "paired_t_ha"
        ),
        avg(when(has_yield(), ratio(tonnes, area))).alias("mean_t_ha"),
    )


def relevant_states(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return first- and last-year yields for states with at least ``min_share`` of the last year's production.

    The threshold excludes states with negligible production, whose percentage changes are noise. The first and
    last year are determined across the whole dataset, not per state.
    """

    def get_year_value(year_col: str, value: Column) -> Column:
        return F.max(when(col("ano") == col(year_col), value))

    all_rows = global_window()
    states = (
        flat.groupBy("uf", "ano")
        .agg(
            sum_or_zero(TONNES).alias("tonnes"),
            sum_or_zero(HARVESTED_AREA).alias("area"),
        )
        .withColumns(
            {
                "first_year": F.min("ano").over(all_rows),
                "last_year": F.max("ano").over(all_rows),
            }
        )
        .groupBy("uf", "first_year", "last_year")
        .agg(
            get_year_value("last_year", col("tonnes")).alias("producao_t"),
            get_year_value("first_year", ratio("tonnes", "area")).alias("rend_first"),
            get_year_value("last_year", ratio("tonnes", "area")).alias("rend_last"),
        )
        .withColumn("national_t", F.sum("producao_t").over(all_rows))
    )
    national_tonnes = col("national_t")
    excess = excess_over_share(col("producao_t"), min_share, national_tonnes)
    meets_min_share = ((national_tonnes > 0) & (excess >= 0)) | (
        (national_tonnes < 0) & (excess <= 0)
    )
    return (
        states.filter(meets_min_share)
        .withColumn("share", ratio("producao_t", national_tonnes))
        .drop("national_t")
    )


def yield_change_by_state(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the first-to-last-year yield change for ``relevant_states``, or no rows if fewer than two qualify."""
    return (
        relevant_states(flat, min_share)
        .withColumn("n_relevant", count("*").over(global_window()))
        .filter(
            (col("n_relevant") >= 2)
            & (col("rend_first") > 0)
            & col("rend_last").isNotNull()
        )
        .select(
            "uf", "first_year", "last_year", "n_relevant", "rend_first", "rend_last"
        )
        .withColumn("var_pct", percent_change("rend_last", "rend_first"))
    )


def yield_extremes(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return one row with the best and worst state in ``yield_change_by_state``, or no rows if it is empty."""
    change_pct = col("var_pct")
    return (
        yield_change_by_state(flat, min_share)
        .groupBy("first_year", "last_year", "n_relevant")
        .agg(
            min_by("uf", struct(-change_pct, "uf")).alias("best_uf"),
            F.max(change_pct).alias("best_pct"),
            min_by("uf", struct(change_pct, "uf")).alias("worst_uf"),
            F.min(change_pct).alias("worst_pct"),
        )
    )


def municipality_productivity(flat: DataFrame) -> DataFrame:
    """Return area and yield per municipality and year, with the yield change from its previous year with data."""
    window = Window.partitionBy("cod_municipio").orderBy("ano")
    return yields(flat, ["cod_municipio", "ano"]).select(
        "cod_municipio",
        "ano",
        "colhida_ha",
        "rendimento_t_ha",
        lag("ano").over(window).alias("ano_anterior"),
        percent_change("rendimento_t_ha", lag("rendimento_t_ha").over(window)).alias(
            "variacao_pct"
        ),
    )


def yield_mix_vs_efficiency(flat: DataFrame) -> DataFrame:
    """Decompose the ratio of state to national yield into crop mix and efficiency indices.

    ``expected_yield`` is what the state would get if each of its crops yielded the national average.
    """

    def compute_national_yield(*by: str) -> Column:
        window = Window.partitionBy("ano", *by)
        return ratio(F.sum("producao_t").over(window), F.sum("colhida_ha").over(window))

    area = col("colhida_ha")
    return (
        yields(flat.filter(has_yield()), ["uf", "produto", "ano"])
        .withColumn("national_yield", compute_national_yield())
        .withColumn("crop_yield", compute_national_yield("produto"))
        .groupBy("uf", "ano")
        .agg(
            ratio(F.sum("producao_t"), F.sum(area)).alias("state_yield"),
            F.max("national_yield").alias("national_yield"),
            (F.sum(col("crop_yield") * area) / F.sum(area)).alias("expected_yield"),
        )
        .withColumn("mix_index", try_divide("expected_yield", "national_yield"))
        .withColumn("efficiency_index", try_divide("state_yield", "expected_yield"))
    )


def yield_benchmark(flat: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Compare each municipality's yield with the ``quantile`` for its state, crop and year, with the gap in tonnes."""
    peer_cols = ["uf", "produto", "ano"]
    harvests = materialize(
        yields(flat.filter(has_yield()), [*peer_cols, "cod_municipio"]), "harvests"
    )
    municipal_yield = col("rendimento_t_ha")
    benchmarks = (
        harvests.groupBy(*peer_cols)
        .agg(ratio(F.sum("producao_t"), F.sum("colhida_ha")).alias("state_yield"))
        .join(
            exact_quantile(
                harvests, peer_cols, municipal_yield, Fraction(str(quantile))
            ),
            peer_cols,
        )
    )
    return harvests.join(materialize(benchmarks, "benchmarks"), peer_cols).select(
        *peer_cols,
        "cod_municipio",
        municipal_yield,
        col("n").alias("n_peers"),
        "state_yield",
        col("lower").alias("benchmark_yield"),
        greatest((col("lower") - municipal_yield) * col("colhida_ha"), lit(0.0)).alias(
            "gap_t"
        ),
    )


def crop_failure_years(
    flat: DataFrame, threshold: float = 0.7, lookback: int = 5, min_years: int = 3
) -> DataFrame:
    """Find harvests with a yield below ``threshold`` times the trailing baseline for the same municipality and crop."""
    baseline_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("ano").rangeBetween(-lookback, -1)
    )
    tonnes = col("producao_t")
    area = col("colhida_ha")
    baseline_tonnes = col("usual_tonnes")
    baseline_area = col("usual_area")
    is_below_threshold = (
        excess_over_share(tonnes * baseline_area, threshold, baseline_tonnes * area) < 0
    )
    baseline_yield = ratio(baseline_tonnes, baseline_area)
    return (
        yields(flat.filter(has_yield()))
        .withColumns(
            {
                "baseline_years": count("*").over(baseline_window).cast("int"),
                "usual_tonnes": F.sum(tonnes).over(baseline_window),
                "usual_area": F.sum(area).over(baseline_window),
            }
        )
        .filter(
            (col("baseline_years") >= min_years)
            & (baseline_tonnes > 0)
            & is_below_threshold
        )
        .select(
            *HARVEST_KEY,
            "rendimento_t_ha",
            "baseline_years",
            baseline_yield.alias("baseline_t_ha"),
            (baseline_yield * area - tonnes).alias("shortfall_t"),
        )
    )
