"""Queries that run the sources and sinks against a folder of tables. Output files go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from cropstar.schema import DIM_PLACE
from cropstar.sources import extracts, sample
from cropstar.sources.star_csv import read_star_csv, write_star_csv
from cropstar.sources.tables import (
    read_archive,
    read_star,
    read_table,
    restore_downloads,
)
from cropstar.storage import create_scratch_folder


def extract_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archived download is readable and, if not, why."""
    return extracts.audit_files(read_archive(spark, folder))


def resolve_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON keys for year, place, crop and variable in each archived download."""
    return extracts.resolve_keys(read_archive(spark, folder))


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived downloads to files and read their long-format records."""
    return extracts.read_extract_folder(spark, restore_downloads(spark, folder)).records


def union_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the archived downloads' records with the observations into a single ingestion input."""
    archived_df = extracts.parse_extracts(read_archive(spark, folder)).records
    return extracts.union_extracts(
        archived_df, read_table(spark, folder, "observations")
    )


def star_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema to CSV and read it back as a denormalized table."""
    export_folder = create_scratch_folder(spark, "star-csv")
    write_star_csv(read_star(spark, folder), export_folder)
    return read_star_csv(spark, export_folder).flat()


def generate_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic records for every municipality in the warehouse, for sharing or load testing."""
    grouped_places = read_table(spark, folder, DIM_PLACE.name).groupBy("cod_municipio")
    return sample.generate_sample_records(
        grouped_places.agg(max_by("municipio", "sk_municipio").alias("municipio"))
    )


def inject_dirty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Inject missing-value markers and duplicates into the observations to test downstream handling."""
    return sample.inject_markers_and_duplicates(
        read_table(spark, folder, "observations")
    )
