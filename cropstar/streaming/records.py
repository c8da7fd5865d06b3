"""Live tables over a stream of untyped, long-format records.

State is managed by Spark's built-in streaming aggregation. It pre-aggregates on the map side, so a location that is
fetched repeatedly needs only one state row per measurement and causes no task skew.

A streaming DataFrame cannot be counted, so jobs with sort-based aggregation accept a ``backlog``: the same records
read as a batch DataFrame, used to choose the number of tasks and state partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from cropstar.functions.arithmetic import ratio
from cropstar.functions.bitmaps import count_positions, position_word
from cropstar.functions.dates import utc_day
from cropstar.operators.cells import draft_cells
from cropstar.operators.cleaning import (
    is_usable,
    last_fetched,
    cast_records,
    usable_records,
)
from cropstar.operators.spreading import Spread
from cropstar.schema import (
    CELL_KEY,
    CELL_ORDER,
    MEASUREMENT_KEY,
    MEASURES,
    RECORD_KEY,
    TOTAL_NAMES,
)
from cropstar.streaming.live_table import (
    LiveTable,
    start_upsert_stream,
    state_partitions,
)
from cropstar.streaming.totals import ROW_COUNT, RetractableSums, start_totals_stream


def _plan_partitioning(backlog: DataFrame | None, key_cols: Sequence[str]) -> Spread:
    return (
        Spread(key_cols)
        if backlog is None
        else Spread.of(backlog, key_cols, usable_records)
    )


def keep_latest_values(
    records: DataFrame,
    folder: str,
    every: str | None = None,
    backlog: DataFrame | None = None,
) -> LiveTable:
    """Maintain the most recently fetched value of each measurement, so revisions replace earlier values."""
    spread = _plan_partitioning(backlog, MEASUREMENT_KEY)
    usable_df = spread.deal(usable_records(records), RECORD_KEY, open_ended=bool(every))
    latest_records = usable_df.groupBy(*MEASUREMENT_KEY).agg(
        last_fetched("valor", "fetched_at").alias("last")
    )
    latest_values = latest_records.select(
        *MEASUREMENT_KEY,
        *(f"last.{name}" for name in ("valor", "fetched_at", *RECORD_KEY)),
    )
    with state_partitions(records.sparkSession, spread.tasks):
        return start_upsert_stream(latest_values, MEASUREMENT_KEY, folder, every)


def keep_cell_completion(
    records: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track when each cell was first seen, how many non-null measures it has, and when it first had all four."""

    def first_non_null_at(measure: str) -> Column:
        return F.min(
            when(
                (col("campo") == measure) & col("valor").isNotNull(), col("fetched_at")
            )
        )

    n_known = sum(
        first_non_null_at(measure).isNotNull().cast("int") for measure in MEASURES
    )
    completion = (
        usable_records(records)
        .groupBy(*CELL_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            n_known.alias("n_known"),
            when(
                n_known == len(MEASURES), greatest(*map(first_non_null_at, MEASURES))
            ).alias("complete_at"),
        )
    )
    return start_upsert_stream(completion, CELL_KEY, folder, every)


def keep_state_totals(
    records: DataFrame,
    folder: str,
    every: str | None = None,
    backlog: DataFrame | None = None,
) -> LiveTable:
    """Maintain totals per state, crop and year over the cells batch ingestion would build from the records so far."""
    spread = _plan_partitioning(backlog, CELL_KEY)
    records_with_uf = usable_records(records).filter(col("uf").isNotNull())
    cells = draft_cells(
        spread.deal(records_with_uf, RECORD_KEY, open_ended=bool(every))
    )
    derived_cols = {
        "n_cells": col(ROW_COUNT),
        "rendimento_t_ha": ratio("producao_t", "colhida_ha"),
    }
    sums = RetractableSums(
        ["uf", "produto", "ano"], list(TOTAL_NAMES.values()), derived_cols
    )
    with state_partitions(records.sparkSession, spread.tasks):
        return start_totals_stream(
            cells.withColumnsRenamed(TOTAL_NAMES),
            CELL_KEY,
            CELL_ORDER,
            sums,
            folder,
            every,
        )


def keep_daily_quality(
    records: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain distinct record counts per UTC fetch date: total, unusable, missing value and unknown state.

    Duplicates can arrive at any time, so every record must be tracked. A bitmap with one bit per record needs
    1/64 of the state rows that ``dropDuplicates`` would keep.
    """
    conditions = {
        "n_records": lit(True),
        "n_unusable": ~is_usable(),
        "n_missing": is_usable() & col("valor").isNull(),
        "n_unknown_state": is_usable() & col("uf").isNull(),
    }
    position = col("src_pos")
    key_cols = ["fetch_day", "src_file", "word"]
    bitmap_counts = (
        cast_records(records)
        .withColumns(
            {"fetch_day": utc_day(col("fetched_at")), "word": position_word(position)}
        )
        .groupBy(*key_cols)
        .agg(
            *(
                count_positions(when(condition, position)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return start_totals_stream(
        bitmap_counts,
        key_cols,
        ["fetch_day"],
        RetractableSums(["fetch_day"], list(conditions)),
        folder,
        every,
    )
