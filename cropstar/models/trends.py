"""Yield trend models that separate long-term change from year-to-year variation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    exp,
    flatten,
    floor,
    get,
    lit,
    log,
    regr_slope,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from cropstar.analytics.panel import has_positive_yield, has_yield, yields
from cropstar.functions.arithmetic import ratio
from cropstar.models.kernels import fit_huber_line, solve_year_effects
from cropstar.operators.star import Star
from cropstar.schema import (
    DIM_CROP,
    HARVEST_KEY,
    HARVESTED_AREA,
    SERIES_KEY,
    TONNES,
    DIM_YEAR,
)
from cropstar.storage import materialize

_BINS_PER_THRESHOLD = 500


def fit_yield_trends(flat_df: DataFrame) -> DataFrame:
    """Fit a yield trend for each place and crop with at least three years of data.

    Returns the least-squares slope (t/ha per year), the residual standard deviation, and the Theil-Sen slope,
    which is robust to outliers such as a failed harvest. A series has at most one point per year, so it is
    processed as a single small array.
    """
    points = col("points")
    slopes = col("slopes")
    n = size("points")

    def add_squared_residual(acc: Column, point: Column) -> Column:
        return (
            acc
            + (point.y - col("mean_y") - col("slope") * (point.ano - col("mean_year")))
            ** 2
        )

    def compute_pairwise_slopes(point: Column, index: Column) -> Column:
        return transform(
            F.slice(points, 1, index),
            lambda other: (point.y - other.y) / (point.ano - other.ano),
        )

    median = (
        get(slopes, shiftright(size(slopes) - 1, 1))
        + get(slopes, shiftright(size(slopes), 1))
    ) / 2
    return (
        yields(flat_df.where(has_yield()))
        .withColumnRenamed("rendimento_t_ha", "y")
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("ano", "y"))).alias("points"),
            regr_slope("y", "ano").alias("slope"),
            avg("y").alias("mean_y"),
            avg("ano").alias("mean_year"),
        )
        .where(n >= 3)
        .withColumn(
            "slopes", sort_array(flatten(transform(points, compute_pairwise_slopes)))
        )
        .select(
            *SERIES_KEY,
            n.alias("n_years"),
            "slope",
            sqrt(aggregate(points, lit(0.0), add_squared_residual) / (n - 2)).alias(
                "residual_sd"
            ),
            median.alias("median_slope"),
        )
    )


def fit_robust_crop_yield_trend(star: Star, threshold: float = 0.25) -> DataFrame:
    """Fit a linear trend to each crop's log yields by minimizing the mean Huber loss.

    To avoid iterating over the facts, Spark aggregates them into a fine-grained histogram per year, whose size
    depends on the range of yields rather than the row count. The loss is purely quadratic or linear in all but two
    bins per year, and in those the bin mean represents its facts exactly. A second pass computes the true loss.
    """
    facts = (
        star.flat(DIM_CROP, DIM_YEAR)
        .where(has_positive_yield())
        .select("produto", "ano", log(ratio(TONNES, HARVESTED_AREA)).alias("y"))
    )
    crop_window = Window.partitionBy("produto")
    trend_lines = (
        facts.groupBy(
            "produto",
            "ano",
            floor(col("y") * (_BINS_PER_THRESHOLD / threshold)).alias("bin"),
        )
        .agg(avg("y").alias("y"), count("*").alias("n"))
        .withColumn(
            "has_trend", F.min("ano").over(crop_window) < F.max("ano").over(crop_window)
        )
        .where("has_trend")
        .groupBy("produto")
        .applyInPandas(
            lambda bins: fit_huber_line(bins, threshold),
            "produto string, base_year int, level double, growth double",
        )
    )
    abs_residual = F.abs(
        col("y") - col("level") - col("growth") * (col("ano") - col("base_year"))
    )
    loss = when(abs_residual <= threshold, abs_residual**2 / 2).otherwise(
        (abs_residual - threshold / 2) * threshold
    )
    return (
        facts.join(materialize(trend_lines, "lines"), "produto")
        .groupBy(*trend_lines.columns)
        .agg(count("*").alias("n_rows"), avg(loss).alias("mean_loss"))
        .select("produto", "n_rows", "base_year", "level", "growth", "mean_loss")
    )


@dataclass(frozen=True)
class FixedEffects:
    """Log-scale place and year effects per crop, and the fitted yield (``expected_t_ha``) of each harvest."""

    places: DataFrame
    years: DataFrame
    fitted: DataFrame

    def write(self, folder: str) -> None:
        """Overwrite the Parquet tables ``place_effects`` and ``year_effects``."""
        self.places.write.parquet(f"{folder}/place_effects", mode="overwrite")
        self.years.write.parquet(f"{folder}/year_effects", mode="overwrite")


def fit_place_and_year_effects(flat_df: DataFrame) -> FixedEffects:
    """Fit a two-way fixed effects model (place and year) to each crop's log yields by least squares.

    Demeaning each series eliminates the place effects and leaves one equation per year, whose terms
    are sums over the places. The fit is therefore exact in two passes, even for an unbalanced panel.
    """
    harvests = materialize(
        yields(flat_df.where(has_positive_yield())).select(
            *HARVEST_KEY, "rendimento_t_ha"
        ),
        "yields",
    )
    years = sorted(row.ano for row in harvests.select("ano").distinct().collect())
    series_window = Window.partitionBy(*SERIES_KEY)
    log_yield = log("rendimento_t_ha")
    overlap = (
        F.sum(array_contains("years", year).cast("int") / size("years"))
        for year in years
    )
    year_effects = (
        harvests.withColumns(
            {
                "years": collect_list("ano").over(series_window),
                "mean": avg(log_yield).over(series_window),
            }
        )
        .groupBy("produto", "ano")
        .agg(
            F.sum(log_yield - col("mean")).alias("deviation"),
            array(*overlap).alias("overlap"),
        )
        .groupBy("produto")
        .applyInPandas(
            lambda pdf: solve_year_effects(pdf, years),
            "produto string, ano int, year_effect double",
        )
    )
    year_effects = materialize(year_effects, "year-effects")
    joined_df = harvests.join(year_effects, ["produto", "ano"])
    place_effect = avg(log_yield - col("year_effect"))
    expected_yield = exp(place_effect.over(series_window) + col("year_effect"))
    return FixedEffects(
        places=joined_df.groupBy("produto", "cod_municipio").agg(
            place_effect.alias("place_effect")
        ),
        years=year_effects,
        fitted=joined_df.select(
            "produto",
            "cod_municipio",
            "ano",
            "rendimento_t_ha",
            expected_yield.alias("expected_t_ha"),
        ),
    )
