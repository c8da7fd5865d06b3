"""Jobs that upsert new downloads into existing tables without a full rebuild."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cropstar.operators.merging import (
    extend_dimensions,
    detect_fact_changes,
    detect_place_changes,
    find_unused_key_range,
    collect_year_keys,
)
from cropstar.operators.modelling import describe_places
from cropstar.schema import FACT_KEY, STAR_TABLES
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import materialize

log = logging.getLogger(__name__)


def upsert_places(warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    """Upsert new and renamed places from ``cells``, without changing existing keys or rewriting facts.

    New surrogate keys are unused in both the dimension and the fact table. Returns the full updated dimension
    with each row's ``action``: inserted, updated, unchanged, or kept if no incoming place matched it.
    """
    existing_star = warehouse.star()
    new_keys = find_unused_key_range(
        existing_star.places, existing_star.facts.select("sk_municipio")
    )
    changes = materialize(
        detect_place_changes(existing_star.places, describe_places(cells), new_keys),
        "changes",
    )
    upserts = changes.filter(col("action") != "unchanged").drop("action")
    if not upserts.isEmpty():
        places = existing_star.places.join(
            upserts, "sk_municipio", "left_anti"
        ).unionByName(upserts)
        warehouse.revise(replace(existing_star, places=places), year_keys=[])
    actions = changes.select("sk_municipio", "action")
    return (
        warehouse.star()
        .places.join(actions, "sk_municipio", "left")
        .fillna({"action": "kept"})
    )


def merge_revisions(warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    """Upsert new and revised harvests from ``cells`` into the warehouse.

    Only years with changes are rewritten, and their orphan facts are preserved. New dimension rows and facts
    are committed atomically, so an interrupted run needs no rollback. Returns the denormalized facts after the
    merge, each with its ``action`` (inserted, updated, unchanged or kept) and a ``new_place`` flag.
    """
    cells = materialize(cells, "cells")
    existing_star = warehouse.star()
    new_keys = find_unused_key_range(*(existing_star[table] for table in STAR_TABLES))
    extended_star = extend_dimensions(existing_star, cells, new_keys)
    incoming_year_keys = collect_year_keys(
        extended_star.years.join(cells.select("ano").distinct(), "ano")
    )
    merge_target = replace(
        extended_star,
        facts=existing_star.facts.filter(col("sk_tempo").isin(incoming_year_keys)),
    )
    incoming = materialize(detect_fact_changes(merge_target, cells), "incoming-facts")
    upserts = incoming.filter(col("action") != "unchanged").drop("action")
    if changed_year_keys := collect_year_keys(upserts):
        facts = existing_star.facts.join(
            upserts, list(FACT_KEY), "left_anti"
        ).unionByName(upserts)
        warehouse.revise(replace(extended_star, facts=facts), changed_year_keys)
    log.info("Revised %s years of %s.", len(changed_year_keys), warehouse.namespace)
    return (
        warehouse.star()
        .flat()
        .join(incoming.select(*FACT_KEY, "action"), list(FACT_KEY), "left")
        .fillna({"action": "kept"})
        .withColumn("new_place", col("sk_municipio").between(new_keys[0], new_keys[-1]))
    )
