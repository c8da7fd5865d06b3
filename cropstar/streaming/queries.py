"""Streaming jobs as one-off queries over a folder of tables. Each runs in a scratch folder and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from cropstar.schema import TOTAL_NAMES
from cropstar.sources.tables import (
    read_flat,
    read_observations,
    restore_downloads,
    stream_observations,
)
from cropstar.storage import create_scratch_folder
from cropstar.streaming import alerts, extracts, records


def stream_extracts_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the downloaded files and return the resulting cells."""
    live_table = extracts.start_cell_stream(
        spark, restore_downloads(spark, folder), create_scratch_folder(spark, "stream")
    )
    return live_table.finish()


def stream_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently fetched value of each measurement."""
    observations = stream_observations(spark, folder)
    backlog = read_observations(spark, folder)
    live_table = records.keep_latest_values(
        observations, create_scratch_folder(spark, "stream"), backlog=backlog
    )
    return live_table.finish()


def stream_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per state, crop and year, counting each measurement once."""
    observations = stream_observations(spark, folder)
    backlog = read_observations(spark, folder)
    live_table = records.keep_state_totals(
        observations, create_scratch_folder(spark, "stream"), backlog=backlog
    )
    return live_table.finish().select(
        "uf", "produto", "ano", "n_cells", *TOTAL_NAMES.values(), "rendimento_t_ha"
    )


def stream_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of unusable records and missing values."""
    live_table = records.keep_daily_quality(
        stream_observations(spark, folder), create_scratch_folder(spark, "stream")
    )
    return live_table.finish()


def stream_cell_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time at which each cell first had all four measures."""
    live_table = records.keep_cell_completion(
        stream_observations(spark, folder), create_scratch_folder(spark, "stream")
    )
    return live_table.finish()


def stream_area_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the harvested-area records that exceed the planted area as of their fetch time."""
    live_table = alerts.keep_area_alerts(
        stream_observations(spark, folder), create_scratch_folder(spark, "stream")
    )
    return live_table.finish()


def stream_warehouse_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming records whose tonnage differs from the warehouse value."""
    observations = stream_observations(spark, folder)
    flat_df = read_flat(spark, folder)
    return alerts.keep_warehouse_drift(
        observations, flat_df, create_scratch_folder(spark, "stream")
    ).finish()
