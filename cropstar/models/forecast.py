"""Forecasting models trained on earlier years, with the latest year held out for testing."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    exp,
    lit,
    log,
    median,
    struct,
    tanh,
    var_pop,
    when,
)

from cropstar.analytics.panel import has_positive_yield, totals, with_yield
from cropstar.functions.arithmetic import ratio
from cropstar.schema import (
    HARVEST_KEY,
    HARVESTED_AREA,
    PLANTED_AREA,
    SERIES_KEY,
    TONNES,
)
from cropstar.storage import materialize


def _aggregate_harvests(flat_df: DataFrame, *measures: str) -> tuple[DataFrame, Column]:
    """Return materialized totals per municipality, crop and year (with the state), and a latest-year predicate."""
    harvests = materialize(
        flat_df.groupBy(*HARVEST_KEY).agg(F.max("uf").alias("uf"), *totals(*measures)),
        "harvests",
    )
    return harvests, col("ano") == lit(harvests.agg(F.max("ano")).first()[0])


def _shrink_to_prior(
    weighted_sum: Column, weight: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Shrink the mean ``weighted_sum / weight`` towards ``prior``. A lower weight gives stronger shrinkage."""
    zero = lit(0)
    return (coalesce(weighted_sum, zero) + prior * prior_weight) / (
        coalesce(weight, zero) + prior_weight
    )


def forecast_yields(flat_df: DataFrame) -> DataFrame:
    """Return predicted and actual yields for the latest year, with the crop's historical average as a baseline.

    Log yield is modelled as the crop's national trend plus a constant per-series offset. The offset is the series'
    median residual, which is robust to droughts and unit errors. Short series are shrunk towards a prior combining
    the state's offset for the crop and the municipality's offset across crops. New series use the prior alone.
    """
    harvests, is_latest = _aggregate_harvests(
        flat_df.filter(has_positive_yield()), TONNES, HARVESTED_AREA
    )
    harvests = with_yield(harvests)
    log_yield = log("rendimento_t_ha")
    trends = (
        harvests.filter(~is_latest)
        .groupBy("produto")
        .agg(
            avg(log_yield).alias("mean"),
            avg("ano").alias("mean_year"),
            # Adding 1 to the variance regularises slopes fitted on only two or three years.
            (covar_pop(log_yield, "ano") / (var_pop("ano") + 1)).alias("slope"),
            ratio(F.sum("producao_t"), F.sum("colhida_ha")).alias("baseline_t_ha"),
        )
    )
    trends = materialize(trends, "trends")
    # tanh leaves small drifts almost unchanged and bounds extrapolation to distant years.
    drift = tanh(col("slope") * (col("ano") - col("mean_year")))
    fallback_mean = trends.agg(avg("mean")).first()[0]
    trend = coalesce(col("mean") + drift, lit(fallback_mean))
    test_record = struct(
        "ano",
        col("rendimento_t_ha").alias("actual_t_ha"),
        "baseline_t_ha",
        trend.alias("trend"),
    )
    series = (
        harvests.join(trends, "produto", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("uf").alias("uf"),
            count_if(~is_latest).alias("years"),
            median(when(~is_latest, log_yield - trend)).alias("offset"),
            F.max(when(is_latest, test_record)).alias("test"),
        )
    )
    series = materialize(series, "series")
    state_offsets = series.groupBy("uf", "produto").agg(
        _shrink_to_prior(F.sum("offset"), F.count("offset"), 0.0, 1).alias("state")
    )
    municipality_window = Window.partitionBy("cod_municipio")
    residual = col("offset") - col("state")
    prior = col("state") + _shrink_to_prior(
        F.sum(residual).over(municipality_window),
        F.count(residual).over(municipality_window),
        0.0,
        1,
    )
    offset = _shrink_to_prior(col("offset") * col("years"), col("years"), prior, 2)
    return (
        series.join(materialize(state_offsets, "state-offsets"), ["uf", "produto"])
        .withColumn("predicted_t_ha", exp(col("test.trend") + offset))
        .filter(col("test").isNotNull())
        .select(
            *SERIES_KEY,
            "test.ano",
            "test.actual_t_ha",
            "test.baseline_t_ha",
            "predicted_t_ha"
        )
    )


def _with_loss_history(plantings: DataFrame) -> DataFrame:
    """Add area loss rates per state, municipality and series, using only the years before each planting.

    Each rate is shrunk towards its parent level, so a municipality with no history gets its state's rate.
    """

    def compute_historical_rate(
        losses: Column, count: Column, prior: Column | float, *partition_cols: str
    ) -> Column:
        history_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("ano")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return _shrink_to_prior(
            F.sum(losses).over(history_window),
            F.sum(count).over(history_window),
            prior,
            5,
        )

    loss_flag = col("lost").cast("int")
    one = lit(1)
    state_rates = (
        plantings.groupBy("uf", "ano")
        .agg(F.sum(loss_flag).alias("losses"), F.count("*").alias("n"))
        .select(
            "uf",
            "ano",
            compute_historical_rate(col("losses"), col("n"), 0.2, "uf").alias(
                "state_rate"
            ),
        )
    )
    return (
        plantings.join(materialize(state_rates, "state-rates"), ["uf", "ano"])
        .withColumn(
            "place_rate",
            compute_historical_rate(loss_flag, one, col("state_rate"), "cod_municipio"),
        )
        .withColumn(
            "series_rate",
            compute_historical_rate(loss_flag, one, col("place_rate"), *SERIES_KEY),
        )
    )


def predict_area_loss_risk(flat_df: DataFrame) -> DataFrame:
    """Return the probability of area loss (``risk``) and the actual outcome for each planting in the latest year.

    Trains a logistic regression on earlier years, with planted area and historical loss rates as features.
    Falls back to the series' historical rate if the training data doesn't contain both classes.
    """
    valid_df = flat_df.filter((col(PLANTED_AREA) > 0) & col(HARVESTED_AREA).isNotNull())
    plantings, is_latest = _aggregate_harvests(valid_df, PLANTED_AREA, HARVESTED_AREA)
    plantings = plantings.withColumn("lost", col("colhida_ha") < col("plantada_ha"))
    log_odds = (
        log(col(rate) / (1 - col(rate)))
        for rate in ("state_rate", "place_rate", "series_rate")
    )
    examples = materialize(_with_loss_history(plantings), "examples").withColumns(
        {
            "features": array_to_vector(array(*log_odds, log("plantada_ha"))),
            "label": col("lost").cast("double"),
        }
    )
    train_df = examples.filter(~is_latest)
    test_df = examples.filter(is_latest)
    if train_df.select("lost").distinct().count() < 2:
        return test_df.select(*HARVEST_KEY, "lost", col("series_rate").alias("risk"))
    model = LogisticRegression(regParam=1e-3, maxIter=15, tol=1e-4).fit(train_df)
    return model.transform(test_df).select(
        *HARVEST_KEY, "lost", vector_to_array("probability")[1].alias("risk")
    )
