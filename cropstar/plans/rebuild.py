"""Resumable end-to-end pipeline: ingest extracts to CSV, load the warehouse, and write findings and reports."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cropstar.plans.analyse import ANALYSES, analyse_warehouse
from cropstar.plans.findings import write_findings
from cropstar.plans.ingest import ingest_extracts
from cropstar.plans.load import load_csv_with_quarantine
from cropstar.quality.reconcile import compare_with_files
from cropstar.sources.downloads import Inbox
from cropstar.sources.star_csv import read_star_csv
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import read_text, scratch_scope, write_text

log = logging.getLogger(__name__)

COMPARISON = "files_against_warehouse"


@dataclass(frozen=True)
class Rebuild:
    """Rebuilds all outputs from the extracts in ``input_folder``.

    Writes ``star`` (CSV), ``quarantine``, ``findings.md`` and ``reports`` under ``output_folder``. The
    ``progress`` checkpoint file records the last completed stage.
    """

    input_folder: Inbox
    output_folder: str
    warehouse: Warehouse
    strict: bool = False

    def run(self) -> DataFrame:
        """Resume an interrupted run or start a new one. Returns the reconciliation of CSV and warehouse totals."""
        spark = self.warehouse.spark
        stages = {
            "ingest": self._ingest,
            "load": self._load,
            "findings": self._findings,
            "reports": self._reports,
        }
        stage_names = list(stages)
        checkpoint_path = f"{self.output_folder}/progress"
        last_completed = read_text(spark, checkpoint_path)
        if last_completed in stage_names[:-1]:
            log.info("Going on after the stage %s.", last_completed)
            stage_names = stage_names[stage_names.index(last_completed) + 1 :]
        for name in stage_names:
            with scratch_scope(spark):
                stages[name]()
            write_text(spark, checkpoint_path, name)
        return spark.read.parquet(f"{self.output_folder}/reports/{COMPARISON}")

    @property
    def _star_folder(self) -> str:
        return f"{self.output_folder}/star"

    def _ingest(self) -> None:
        ingest_extracts(
            self.warehouse.spark, self.input_folder, self._star_folder, self.strict
        )

    def _load(self) -> None:
        load_csv_with_quarantine(
            self._star_folder, self.warehouse, f"{self.output_folder}/quarantine"
        )

    def _findings(self) -> None:
        write_findings(
            self.warehouse.spark,
            self._star_folder,
            f"{self.output_folder}/findings.md",
            markdown=True,
        )

    def _reports(self) -> None:
        reconcile = partial(
            compare_with_files, read_star_csv(self.warehouse.spark, self._star_folder)
        )
        analyse_warehouse(
            self.warehouse,
            f"{self.output_folder}/reports",
            ANALYSES | {COMPARISON: reconcile},
        )
