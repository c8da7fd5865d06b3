"""Ingestion job that turns extracts or long-format records into a validated CSV star schema and a run audit.

All validation runs before the first write, so a run that fails it leaves the previous output intact.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstar.errors import IntegrityError
from cropstar.operators.cells import checked_cells
from cropstar.operators.modelling import (
    build_facts,
    crop_dimension,
    place_dimension,
    unresolved_keys,
    year_dimension,
)
from cropstar.operators.star import Star
from cropstar.quality.records import build_ingest_audit, file_report, null_profile
from cropstar.schema import STAR_TABLES
from cropstar.session import run_in_parallel
from cropstar.sources.downloads import Inbox
from cropstar.sources.extracts import read_extract_folder
from cropstar.sources.star_csv import write_csv, write_star_csv
from cropstar.storage import materialize_measured, scratch_scope

log = logging.getLogger(__name__)

QUALITY_REPORT = "relatorio_qualidade"
RUN_AUDIT = "ingest_audit"
FILE_REPORT = "file_report.parquet"


@dataclass(frozen=True)
class IngestReport:
    """Row counts per stage and output table, plus the variables and crops retained after cleaning."""

    raw_rows: int
    clean_rows: int
    discarded_rows: int
    cells: int
    flagged_cells: int
    table_rows: dict[str, int]
    variables: list[str]
    crops: list[str]


def _build_star_schema(cells: DataFrame) -> tuple[Star, list[int]]:
    """Return a star with one fact per materialized cell, and its dimension row counts. Raises on unresolved keys."""

    def materialize_dimension(
        builder: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, list]:
        return materialize_measured(builder(cells), "dimension", F.count("*"))

    tasks = (
        partial(materialize_dimension, builder)
        for builder in (place_dimension, crop_dimension, year_dimension)
    )
    dimensions, row_counts = zip(*run_in_parallel(cells.sparkSession, tasks))
    facts = build_facts(cells, *dimensions)
    # This check reads only the three key columns of the cells.
    if unresolved_count := unresolved_keys(facts).collect()[0].n:
        raise IntegrityError(f"{unresolved_count} facts lack the key of a dimension.")
    return Star(*dimensions, facts), [count for (count,) in row_counts]


def ingest_records(
    records: DataFrame, output_folder: str, file_audit: DataFrame | None = None
) -> IngestReport:
    """Ingest untyped long-format records, writing the four star tables, the null profile and the run audit as CSV.

    Also writes ``FILE_REPORT`` if the ``file_audit`` of the source files is provided.
    """
    spark = records.sparkSession
    with scratch_scope(spark):
        count_rows_per_file = partial(
            materialize_measured,
            records.groupBy("src_file").count(),
            "files",
            F.sum("count"),
        )
        cells, (rows_per_file, (raw_rows,)) = run_in_parallel(
            spark, [partial(checked_cells, records), count_rows_per_file]
        )
        star, dimension_counts = _build_star_schema(cells.rows)

        def write_file_report() -> None:
            report = file_report(file_audit, records, cells.drafts)
            report.write.parquet(f"{output_folder}/{FILE_REPORT}", mode="overwrite")

        write_tasks = [
            lambda: write_star_csv(star, output_folder),
            lambda: write_csv(null_profile(cells.rows), output_folder, QUALITY_REPORT),
            lambda: write_csv(
                build_ingest_audit(rows_per_file, cells.drafts),
                output_folder,
                RUN_AUDIT,
            ),
        ]
        run_in_parallel(
            spark,
            write_tasks if file_audit is None else [write_file_report, *write_tasks],
        )
    report = IngestReport(
        raw_rows=raw_rows,
        clean_rows=cells.clean_rows,
        discarded_rows=raw_rows - cells.clean_rows,
        cells=cells.cells,
        flagged_cells=cells.flagged_cells,
        table_rows={
            table.name: n
            for table, n in zip(STAR_TABLES, [*dimension_counts, cells.cells])
        },
        variables=cells.variables,
        crops=cells.crops,
    )
    log.info("Wrote the star to %s: %s", output_folder, report)
    return report


def ingest_extracts(
    spark: SparkSession, inbox: Inbox, output_folder: str, strict: bool = False
) -> IngestReport:
    """Ingest a folder of JSON extracts into the star schema. Invalid files are reported, or fail a ``strict`` run."""
    with scratch_scope(spark):
        extracts = read_extract_folder(spark, inbox, strict)
        return ingest_records(extracts.records, output_folder, extracts.audit)
