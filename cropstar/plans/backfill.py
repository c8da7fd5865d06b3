"""Backfill the warehouse with harvests from older yearbooks, which may use legacy municipality codes."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cropstar.analytics.panel import totals
from cropstar.functions.arithmetic import total
from cropstar.functions.geography import derive_state
from cropstar.functions.text import strip
from cropstar.operators.cells import with_area_loss
from cropstar.operators.merging import (
    lookup_surrogate_keys,
    extend_dimensions,
    find_unused_key_range,
    collect_year_keys,
)
from cropstar.operators.skew import salted_join
from cropstar.operators.star import Star
from cropstar.schema import (
    CELL_KEY,
    HARVEST_KEY,
    HARVESTED_AREA,
    LOST_AREA,
    MEASURES,
    MAX_NAME_LENGTH,
    SERIES_KEY,
    STAR_TABLES,
    TONNES,
)
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import materialize

log = logging.getLogger(__name__)

REJECTED_HARVESTS = "set_aside.parquet"


def _link_and_validate_harvests(
    harvests: DataFrame, links: DataFrame, existing_star: Star
) -> DataFrame:
    """Add each row's current ``cod_local`` and ``place_name``, and its rejection ``reason`` (null if valid)."""
    join_keys = ["cod_municipio", "municipio"]
    places = links.select(
        *join_keys, col("place_code").alias("cod_local"), "place_name"
    )
    linked = materialize(
        salted_join(harvests, places, join_keys, ["row_id"], "left"), "linked-harvests"
    )
    first_rows = (
        linked.filter("cod_local IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(F.min("row_id").alias("row_id"))
    )
    existing_keys = (
        existing_star.flat()
        .select(col("cod_municipio").alias("cod_local"), "ano", "produto")
        .distinct()
    )
    first_rows = first_rows.join(
        existing_keys.withColumn("taken", lit(True)), list(CELL_KEY), "left"
    )
    reason = (
        when(col("cod_local").isNull(), "unknown_place")
        .when(col("vacant").isNull(), "duplicate")
        .when(coalesce(*MEASURES).isNull(), "no_measures")
        .when(~col("vacant"), "already_stored")
    )
    validated = linked.join(
        first_rows.select("row_id", col("taken").isNull().alias("vacant")),
        "row_id",
        "left",
    )
    return validated.select(
        *harvests.columns, "cod_local", "place_name", reason.alias("reason")
    )


def backfill(
    warehouse: Warehouse, harvests: DataFrame, links: DataFrame, output_folder: str
) -> DataFrame:
    """Insert historical ``harvests``, using ``links`` to map each code and name to its ``place_code``.

    Rows are deduplicated by place, crop and year, keeping the lowest ``row_id``. That row is inserted unless all its
    measures are null or the fact already exists. All other rows are written to ``REJECTED_HARVESTS`` with a ``reason``.
    Existing rows and keys are unchanged, and new dimension rows and facts are committed atomically, so an interrupted
    run is safe to retry. Returns the inserted (cod_municipio, produto, ano) keys with a ``relinked`` flag.
    """
    existing_star = warehouse.star()
    validated = materialize(
        _link_and_validate_harvests(harvests, links, existing_star), "judged-harvests"
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        *harvests.columns, "reason"
    )
    rejected.write.parquet(f"{output_folder}/{REJECTED_HARVESTS}", mode="overwrite")

    accepted = validated.filter("reason IS NULL")
    cells = accepted.select(
        *CELL_KEY,
        strip(col("place_name")).substr(1, MAX_NAME_LENGTH).alias("municipio"),
        *MEASURES,
    )
    cells = with_area_loss(cells.withColumn("uf", derive_state(col("cod_local"))))
    extended_star = extend_dimensions(
        existing_star,
        cells,
        find_unused_key_range(*(existing_star[table] for table in STAR_TABLES)),
    )
    new_facts = materialize(lookup_surrogate_keys(extended_star, cells), "early-facts")
    if year_keys := collect_year_keys(new_facts):
        warehouse.revise(
            replace(extended_star, facts=existing_star.facts.unionByName(new_facts)),
            year_keys,
        )
    log.info("Added harvests to %s years of %s.", len(year_keys), warehouse.namespace)
    is_relinked = (col("cod_local") != col("cod_municipio")).alias("relinked")
    return accepted.select(
        col("cod_local").alias("cod_municipio"), "produto", "ano", is_relinked
    )


def summarize_backfilled_series(
    flat: DataFrame, backfilled_keys: DataFrame
) -> DataFrame:
    """Return the year range, measure totals and fact counts (all, backfilled and relinked) per place and crop."""
    series = flat.join(backfilled_keys, list(HARVEST_KEY), "left").groupBy(*SERIES_KEY)
    return series.agg(
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
        count("*").alias("n_rows"),
        count("relinked").alias("n_backfilled"),
        count_if("relinked").alias("n_relinked"),
        *totals(TONNES, HARVESTED_AREA),
        total(LOST_AREA).alias("lost_ha"),
    )
