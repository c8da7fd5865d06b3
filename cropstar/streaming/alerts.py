"""Record-level streaming alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from cropstar.functions.arithmetic import ratio, total
from cropstar.operators.cleaning import first_delivered, usable_records
from cropstar.operators.ordering import with_running_totals
from cropstar.operators.skew import salted_join
from cropstar.operators.spreading import Spread
from cropstar.schema import (
    AMOUNT_TYPE,
    CELL_KEY,
    CELL_ORDER,
    HARVESTED_AREA,
    PLANTED_AREA,
    RECORD_KEY,
    TONNES,
    TOTAL_TYPE,
)
from cropstar.sources.keyed_table import KeyedTable
from cropstar.storage import materialize, create_scratch_folder
from cropstar.streaming.live_table import LiveTable, start

# Source file and position identify a record. The cell key is included so that reads can be filtered by cell.
_KEY = (*RECORD_KEY, *CELL_KEY)
_KEY_DDL = "src_file string, src_pos bigint, cod_local bigint, ano int, produto string"
_AREA_ALERT_DDL = f"{_KEY_DDL}, fetched_at timestamp, colhida_ha {AMOUNT_TYPE}, plantada_ha {AMOUNT_TYPE}"
_DRIFT_DDL = (
    f"{_KEY_DDL}, incoming_t {AMOUNT_TYPE}, stored_t {TOTAL_TYPE}, rel_diff double"
)


def _filter_non_null_measures(records: DataFrame, *measures: str) -> DataFrame:
    return usable_records(records).filter(
        col("campo").isin(*measures) & col("valor").isNotNull()
    )


def area_alerts(areas: DataFrame) -> DataFrame:
    """Return the harvested-area records that exceed the planted area as of their fetch time.

    The as-of join is a running maximum over each cell's timeline, so it avoids pairing rows and scales to any cell
    size. ``areas`` must hold deduplicated, typed area records. It is scanned several times and should be materialized.
    """
    spread = Spread.of(areas, CELL_KEY)
    is_harvested = col("campo") == HARVESTED_AREA
    planted_records = (
        spread.deal(areas.filter(~is_harvested), RECORD_KEY)
        .groupBy(*CELL_KEY, "campo", "fetched_at")
        .agg(first_delivered("valor").alias("first"))
        .select(*CELL_KEY, "campo", "fetched_at", "first.*")
    )
    timeline = with_running_totals(
        planted_records.unionByName(areas.filter(is_harvested)),
        by=CELL_KEY,
        order=["fetched_at", is_harvested, *RECORD_KEY],
        values={"planting": when(~is_harvested, struct("fetched_at", "valor"))},
        combine=F.max,
        add=greatest,
        ranges=spread.tasks,
    )
    planted_area = col("running_planting.valor")
    return timeline.filter(is_harvested & (col("valor") > planted_area)).select(
        *_KEY,
        "fetched_at",
        col("valor").alias("colhida_ha"),
        planted_area.alias("plantada_ha"),
    )


def keep_area_alerts(
    records: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain a table of ``area_alerts`` over all records so far. Late records can raise or retract an alert."""
    spark = records.sparkSession
    areas = _filter_non_null_measures(records, PLANTED_AREA, HARVESTED_AREA).select(
        *_KEY, "campo", "fetched_at", "valor"
    )
    history = KeyedTable(spark, f"{folder}/areas", _KEY, areas.schema, CELL_ORDER)
    table = KeyedTable(spark, f"{folder}/table", _KEY, _AREA_ALERT_DDL, CELL_ORDER)

    def process_batch(version: int, batch_df: DataFrame) -> None:
        incoming = materialize(batch_df, "incoming-areas")
        spread = Spread.of(incoming, CELL_KEY)
        history.upsert(version, spread.deal(incoming, RECORD_KEY).distinct())
        changed_keys = materialize(
            spread.deal(history.changes(version).select(*CELL_KEY)).distinct(),
            "touched-cells",
        )
        timelines = materialize(history.read(matching=changed_keys), "timelines")
        current_alerts = area_alerts(timelines).withColumn("raised", lit(True))
        previous_alerts = table.read(before=version, matching=changed_keys).select(
            *_KEY
        )
        table.upsert(
            version,
            current_alerts.join(previous_alerts, list(_KEY), "full"),
            delete_where=col("raised").isNull(),
        )

    return LiveTable(start(areas, folder, process_batch, every, history, table), table)


def keep_warehouse_drift(
    records: DataFrame, flat_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain a table of incoming records whose tonnage differs from their cell's total in the flattened star schema."""
    spark = records.sparkSession
    grouped_by_cell = flat_df.withColumnRenamed("cod_municipio", "cod_local").groupBy(
        *CELL_KEY
    )
    warehouse_totals = grouped_by_cell.agg(total(TONNES).alias("stored_t")).dropna()
    baseline = KeyedTable(
        spark,
        create_scratch_folder(spark, "tonnes"),
        CELL_KEY,
        warehouse_totals.schema,
        CELL_ORDER,
    )
    baseline.upsert(0, warehouse_totals)
    tonnes = _filter_non_null_measures(records, TONNES).select(
        *_KEY, col("valor").alias("incoming_t")
    )
    table = KeyedTable(spark, f"{folder}/table", RECORD_KEY, _DRIFT_DDL)
    difference = col("incoming_t") - col("stored_t")

    def process_batch(version: int, batch_df: DataFrame) -> None:
        incoming = materialize(batch_df.distinct(), "incoming-tonnes")
        mismatches = (
            salted_join(
                incoming,
                baseline.read(matching=incoming.select(*CELL_KEY).distinct()),
                CELL_KEY,
                RECORD_KEY,
            )
            .filter(difference != 0)
            .withColumn("rel_diff", ratio(difference, F.abs("stored_t")))
        )
        table.upsert(version, mismatches)

    return LiveTable(start(tonnes, folder, process_batch, every, table), table)
