"""Data quality queries over a folder of tables. See the underlying modules for details of each check."""

from pyspark.sql import DataFrame, SparkSession

from cropstar.operators.cells import build_cells
from cropstar.operators.constraints import split_valid_and_rejected
from cropstar.operators.merging import lookup_surrogate_keys
from cropstar.operators.modelling import unresolved_keys
from cropstar.quality import identity, reconcile, records, warehouse
from cropstar.schema import FACT_PRODUCTION, DIM_PLACE
from cropstar.sources.tables import (
    read_flat,
    read_observations,
    read_staged_star,
    read_star,
    read_table,
)
from cropstar.storage import create_scratch_folder


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of nulls in each column of the cells built from the observations."""
    return records.null_profile(build_cells(read_observations(spark, folder)))


def count_inconsistent_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count observed harvests whose harvested area exceeds the planted area."""
    return records.count_inconsistent_area(
        build_cells(read_observations(spark, folder))
    )


def count_unresolved_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count observed harvests whose municipality, crop or year has no surrogate key in the warehouse yet."""
    return unresolved_keys(
        lookup_surrogate_keys(
            read_star(spark, folder), build_cells(read_observations(spark, folder))
        )
    )


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ingestion audit counts for the observations."""
    return records.ingest_audit(read_observations(spark, folder))


def rejected_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the observations that ingestion drops, and return the quarantine table."""
    return records.quarantine_records(
        read_observations(spark, folder), create_scratch_folder(spark, "quarantine")
    )


def marker_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count measurements by value kind: number, zero or missing-value reason."""
    return records.count_value_kinds(read_observations(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find measurements whose duplicate records have conflicting values."""
    return records.find_conflicting_duplicates(read_observations(spark, folder))


def production_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute production totals as of each month end."""
    return records.compute_production_vintages(read_observations(spark, folder))


def published_yield_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare computed yields with published yields."""
    return records.check_published_yields(read_observations(spark, folder))


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts with no matching dimension row."""
    return warehouse.orphan_counts(read_star(spark, folder))


def missing_by_year_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts with null tonnes per year and crop."""
    return warehouse.count_missing_by_year_product(read_star(spark, folder))


def shared_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names shared by multiple municipalities."""
    places, facts = (
        read_table(spark, folder, table.name) for table in (DIM_PLACE, FACT_PRODUCTION)
    )
    return warehouse.find_shared_municipality_names(places, facts)


def panel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing years within each time series."""
    return warehouse.find_panel_gaps(read_flat(spark, folder))


def yield_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts whose yield is an outlier."""
    return warehouse.detect_yield_outliers(read_star(spark, folder))


def estimate_missing_tonnes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate production for facts with null tonnes."""
    return warehouse.estimate_missing_tonnes(read_flat(spark, folder))


def reconcile_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile warehouse tonnes against external control totals."""
    return reconcile.reconcile_control_totals(
        read_star(spark, folder), read_table(spark, folder, "control_totals")
    )


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the warehouse against the valid rows of the staged delivery."""
    valid_star, _ = split_valid_and_rejected(read_staged_star(spark, folder))
    return reconcile.diff_harvests(read_flat(spark, folder), valid_star.flat())


def municipality_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the name history of each municipality."""
    return identity.build_name_history(build_cells(read_observations(spark, folder)))


def link_recoded_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Map each code and name in the observations, warehouse and early harvests to its current municipality."""
    harvests = read_flat(spark, folder), read_table(spark, folder, "early_harvests")
    return identity.link_municipalities(read_observations(spark, folder), *harvests)
