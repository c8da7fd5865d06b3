"""Jobs that load a delivery into the warehouse, either all-or-nothing or with invalid rows quarantined."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropstar.analytics.production import production_by_year
from cropstar.operators.constraints import count_violations, split_valid_and_rejected
from cropstar.operators.staging import cast_delivery
from cropstar.operators.star import Star
from cropstar.session import run_in_parallel
from cropstar.sources.star_csv import StagedCsv, stage_delivery
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import scratch_scope

log = logging.getLogger(__name__)

REJECTED_ROWS = "rejected_rows.parquet"
RAGGED_RECORDS = "ragged_records.parquet"


@dataclass(frozen=True)
class RefreshReport:
    """Violation counts per (table, rule), and the warehouse control totals after the run."""

    violations: dict[tuple[str, str], int]
    control_totals: DataFrame

    @property
    def status(self) -> str:
        return "refused" if self.violations else "loaded"


@dataclass(frozen=True)
class QuarantineReport:
    """Loaded and rejected row counts per table."""

    loaded: dict[str, int]
    rejected: dict[str, int]


def control_totals(star: Star) -> DataFrame:
    """Return the row count (``linhas``) per table, and the fact count and tonnes per year, labelled by ``item``."""
    yearly_totals = production_by_year(star).select(
        col("ano").cast("string").alias("item"), "linhas", "producao_t"
    )
    return (
        star.row_counts()
        .withColumnRenamed("tabela", "item")
        .unionByName(yearly_totals, allowMissingColumns=True)
    )


def full_refresh(
    spark: SparkSession,
    csv_folder: str,
    namespace: str,
    location: str | None = None,
    buckets: int = 0,
) -> RefreshReport:
    """Overwrite the warehouse with the star schema in ``csv_folder``. Any violation leaves the warehouse unchanged.

    A record with too few or too many fields violates the ``fields:short`` or ``fields:long`` rule. The files
    are parsed only once, so the loaded rows are exactly the ones that were validated.
    """
    warehouse = Warehouse(spark, namespace, location, buckets)
    with scratch_scope(spark):
        staged = stage_delivery(spark, csv_folder)
        delivery = cast_delivery(staged.star)
        violations = {
            (table, f"fields:{status}"): n
            for (table, status), n in staged.ragged_counts.items()
        }
        violations |= {
            (table, rule): n
            for table, rule, n in count_violations(delivery).collect()
            if n
        }
        if not violations:
            warehouse.replace(delivery)
    report = RefreshReport(violations, control_totals(warehouse.star()))
    for (table, rule), n in sorted(violations.items()):
        log.warning("%s rows of %s break %s.", n, table, rule)
    log.info("The delivery in %s was %s.", csv_folder, report.status)
    return report


def stage_with_quarantine(
    spark: SparkSession, csv_folder: str, quarantine_folder: str
) -> StagedCsv:
    """Stage a delivery's CSV files as strings, quarantining records with the wrong field count intact in Parquet."""
    staged = stage_delivery(spark, csv_folder)
    staged.ragged.write.parquet(
        f"{quarantine_folder}/{RAGGED_RECORDS}", mode="overwrite"
    )
    for (table, status), n in staged.ragged_counts.items():
        log.warning(
            "%s records of %s are too %s, and were set aside.", n, table, status
        )
    return staged


def load_with_quarantine(
    staged: Star, warehouse: Warehouse, quarantine_folder: str
) -> QuarantineReport:
    """Overwrite the warehouse with a staged delivery's valid rows, and quarantine the rest in a Parquet table."""
    with scratch_scope(staged.spark):
        accepted, rejected = split_valid_and_rejected(staged)
        # Write the quarantine table first, so a load is never committed without it.
        loaded_counts, rejected_counts, _ = run_in_parallel(
            staged.spark,
            [
                accepted.row_counts().collect,
                rejected.groupBy("tabela").count().collect,
                partial(
                    rejected.write.parquet,
                    f"{quarantine_folder}/{REJECTED_ROWS}",
                    mode="overwrite",
                ),
            ],
        )
        warehouse.replace(accepted)
    report = QuarantineReport(
        dict(loaded_counts),
        dict.fromkeys(dict(loaded_counts), 0) | dict(rejected_counts),
    )
    log.info("Loaded %s: %s", warehouse.namespace, report)
    return report


def load_csv_with_quarantine(
    csv_folder: str, warehouse: Warehouse, quarantine_folder: str
) -> QuarantineReport:
    """Stage a delivery's CSV files and load the valid rows. Records with the wrong field count are also rejected."""
    with scratch_scope(warehouse.spark):
        staged = stage_with_quarantine(warehouse.spark, csv_folder, quarantine_folder)
        report = load_with_quarantine(staged.star, warehouse, quarantine_folder)
    for (table, _), n in staged.ragged_counts.items():
        report.rejected[table] += n
    return report
