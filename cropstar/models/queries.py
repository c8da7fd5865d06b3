"""Query entry points that run the models on a folder of tables. Fitted parameters are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from cropstar.models import crop_mix, forecast, trends
from cropstar.sources.tables import read_flat, read_star
from cropstar.storage import create_scratch_folder


def yield_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yield trend and dispersion of each series."""
    return trends.fit_yield_trends(read_flat(spark, folder))


def robust_crop_yield_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an outlier-robust national yield trend for each crop."""
    return trends.fit_robust_crop_yield_trend(read_star(spark, folder))


def place_and_year_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the municipality and year fixed effects, and return the fitted yield for each harvest."""
    effects = trends.fit_place_and_year_effects(read_flat(spark, folder))
    effects.write(create_scratch_folder(spark, "effects"))
    return effects.fitted


def crop_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sets of crops that are frequently planted together."""
    return crop_mix.crop_combinations(read_flat(spark, folder))


def crop_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Write each cluster's mean crop mix, and return each municipality's cluster assignment."""
    clusters = crop_mix.cluster_crop_mixes(read_flat(spark, folder))
    clusters.mean_mixes.write.parquet(
        create_scratch_folder(spark, "mean-mixes"), mode="append"
    )
    return clusters.members


def approx_peer_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Find five peers with a similar crop mix for each municipality."""
    return crop_mix.find_peer_municipalities(read_flat(spark, folder))


def yield_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest year's yields from earlier years."""
    return forecast.forecast_yields(read_flat(spark, folder))


def area_loss_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest year's area loss probabilities from earlier years."""
    return forecast.predict_area_loss_risk(read_flat(spark, folder))
