"""Queries that run the cleaning, modelling and staging steps on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from cropstar.operators import access, cleaning, constraints, modelling, staging
from cropstar.operators.cells import build_cells, checked_cells
from cropstar.schema import FACT_KEY, FACT_PRODUCTION, MEASURES
from cropstar.sources.tables import (
    read_observations,
    read_staged_star,
    read_star,
    read_table,
    write_star,
)
from cropstar.storage import create_scratch_folder


def typed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records as parsed during ingestion, before filtering or deduplication."""
    return cleaning.cast_records(read_observations(spark, folder)).select(
        *cleaning.CLEAN_COLUMNS
    )


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed record per measurement."""
    return cleaning.clean_and_validate_records(read_observations(spark, folder))


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per municipality, crop and year, with its four measures."""
    return checked_cells(read_observations(spark, folder)).rows


def build_dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Build the place dimension from the observations."""
    return modelling.place_dimension(build_cells(read_observations(spark, folder)))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the crop dimension from the observations."""
    return modelling.build_validated_crop_dimension(
        build_cells(read_observations(spark, folder))
    )


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the year dimension from the observations."""
    return modelling.year_dimension(build_cells(read_observations(spark, folder)))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join the facts to all three dimensions to produce a denormalized table for analysis."""
    return read_star(spark, folder).flat()


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each table in the star schema."""
    return read_star(spark, folder).row_counts()


def cast_staging_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the staged facts to the warehouse schema."""
    return staging.cast_staging(
        read_table(spark, folder, f"stg_{FACT_PRODUCTION.name}"), FACT_PRODUCTION
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows that violate each warehouse constraint."""
    return constraints.count_violations(
        staging.cast_delivery(read_staged_star(spark, folder))
    )


def restricted_star(
    spark: SparkSession, folder: str, account: str = "regional_co"
) -> DataFrame:
    """Write the four tables with row-level security applied for an account, and return the visible facts."""
    output_folder = create_scratch_folder(spark, "restricted-star")
    grants = read_table(spark, folder, "access_grants")
    write_star(
        access.apply_row_level_security(read_star(spark, folder), grants, account),
        output_folder,
    )
    star = read_star(spark, output_folder)
    return (
        star.facts.join(star.places, "sk_municipio")
        .join(star.crops, "sk_produto", "left")
        .join(star.years, "sk_tempo", "left")
        .select(*FACT_KEY, "uf", "produto", "ano", *MEASURES)
    )
