"""Pivot long-format measurements into cells: one row per place, year and crop."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    when,
)

from cropstar.errors import NoDataError
from cropstar.functions.geography import derive_state
from cropstar.operators.cleaning import (
    NO_USABLE_RECORDS_MESSAGE,
    partition_dedup_candidates,
    first_delivered,
)
from cropstar.schema import (
    AMOUNT_TYPE,
    AREA_FLAG,
    CELL_KEY,
    FACT_VALUES,
    HARVESTED_AREA,
    LOST_AREA,
    MEASURES,
    PLANTED_AREA,
)
from cropstar.storage import materialize_measured

CELL_COLUMNS = (*CELL_KEY, "municipio", "uf", *FACT_VALUES)


def kept_record(campo: str) -> Column:
    """Return the ``draft_cells`` struct column holding a measure's source record, which is null if there is none."""
    return col(f"kept_{campo}")


def draft_cells(typed_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pivot usable typed records to one row per place, year and crop, without filtering out invalid cells.

    Deduplication and pivoting run as a single aggregation, so they share one shuffle and also support
    streaming. A measure is null if its retained record has no place name.
    """
    pivoted_df = typed_df.groupBy(*CELL_KEY).agg(
        *(
            first_delivered("valor", "municipio", where=col("campo") == measure).alias(
                f"kept_{measure}"
            )
            for measure in measures
        )
    )
    records = {measure: kept_record(measure) for measure in MEASURES}
    values = {
        measure: when(record.municipio.isNotNull(), record.valor)
        for measure, record in records.items()
    }
    place_name = greatest(*(record.municipio for record in records.values()))
    drafts = pivoted_df.withColumns(
        {"municipio": place_name, "uf": derive_state(col("cod_local")), **values}
    )
    return with_area_loss(drafts)


def with_area_loss(harvests: DataFrame) -> DataFrame:
    """Add the lost area, rounded to one decimal, and flag rows where harvested area exceeds planted area."""
    lost_area = col(PLANTED_AREA) - col(HARVESTED_AREA)
    return harvests.withColumns(
        {
            LOST_AREA: bround(lost_area, 1).try_cast(AMOUNT_TYPE),
            AREA_FLAG: lost_area < 0,
        }
    )


def is_valid_cell() -> Column:
    """Return whether a draft cell has a known state and at least one non-null measure."""
    return col("uf").isNotNull() & coalesce(*MEASURES).isNotNull()


def pivot_measures(typed_df: DataFrame) -> DataFrame:
    """Pivot usable records, deduplicated or not, into valid cells with lost area and the area inconsistency flag."""
    return draft_cells(typed_df).filter(is_valid_cell()).select(*CELL_COLUMNS)


def build_cells(records: DataFrame) -> DataFrame:
    """Clean and pivot untyped records."""
    return pivot_measures(partition_dedup_candidates(records))


@dataclass(frozen=True)
class ValidatedCells:
    """Materialized ``draft_cells`` output with at least one valid cell, plus its row counts, variables and crops."""

    drafts: DataFrame
    clean_rows: int
    cells: int
    flagged_cells: int
    variables: list[str]
    crops: list[str]

    @property
    def rows(self) -> DataFrame:
        return self.drafts.filter(is_valid_cell()).select(*CELL_COLUMNS)


def checked_cells(records: DataFrame) -> ValidatedCells:
    """Clean, pivot and materialize records. Raise ``NoDataError`` if no clean rows or no valid cells remain."""
    lineage_columns = (
        kept_record(name).dropFields("src_pos", "valor").alias(f"kept_{name}")
        for name in MEASURES
    )
    drafts, (cell_count, flagged_count, crops, *measure_counts) = materialize_measured(
        draft_cells(partition_dedup_candidates(records)).select(
            *CELL_COLUMNS, *lineage_columns
        ),
        "cells",
        count_if(is_valid_cell()),
        count_if(is_valid_cell() & col(AREA_FLAG)),
        collect_set("produto"),
        *(F.count(kept_record(measure)) for measure in MEASURES),
    )
    if not sum(measure_counts):
        raise NoDataError(NO_USABLE_RECORDS_MESSAGE)
    if not cell_count:
        raise NoDataError(
            f"None of the {sum(measure_counts)} clean records has a value, a name and a known state."
        )
    variables = sorted(
        measure for measure, count in zip(MEASURES, measure_counts) if count
    )
    return ValidatedCells(
        drafts, sum(measure_counts), cell_count, flagged_count, variables, sorted(crops)
    )
