"""Tests for backfilling the warehouse with early harvests. All municipalities are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest

from cropstar.crosscheck import load_sql
from cropstar.plans.backfill import (
    REJECTED_HARVESTS,
    backfill,
    summarize_backfilled_series,
)
from cropstar.plans.queries import backfill_early_harvests
from cropstar.quality.queries import link_recoded_municipalities
from cropstar.schema import FACT_PRODUCTION, STAR_TABLES
from cropstar.sources.tables import SCHEMAS
from cropstar.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    make_star,
)

STORED_HARVESTS = [
    (5100001, "Alfa", "Soja", 2004, 10, 9, 30, 1),
    (5100001, "Alfa Nova", "Soja", 2005, 10, 9, 40, 1),
]
ORPHAN_FACT = (3, 1, 1, 1, 1, 1, 1, None, None)
LINKS = [
    (5100009, "ALFA", 5100001, "Alfa Nova"),
    (5100001, "Alfa", 5100001, "Alfa Nova"),
    (0, "Alfa", None, None),
]
LINKS += [(4100001, "Beta", 4100001, " Beta ")]
BACKFILL_ROWS = [
    (1, 5100009, "ALFA", "Soja", 2002, 10.25, 10, 20, 1),
    (2, 5100001, "Alfa", "Soja", 2002, 1, 1, 1, 1),
    (3, 5100001, "Alfa", "Soja", 2003, None, None, None, None),
    (4, 5100001, "Alfa", "Soja", 2003, 1, 1, 1, 1),
    (5, 5100001, "Alfa", "Soja", 2004, 1, 1, 1, 1),
    (6, 0, "Alfa", "Soja", 2001, 1, 1, 1, 1),
    (7, 4100001, "Beta", "Aveia", 2004, 4, 5, None, None),
]


def test_backfill_keeps_first_row_per_key_reports_rejections_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    star = make_star(spark, STORED_HARVESTS)
    star = replace(
        star, facts=star.facts.union(make_df(spark, FACT_PRODUCTION.ddl, [ORPHAN_FACT]))
    )
    warehouse.replace(star)
    links_df = make_df(
        spark,
        "cod_municipio bigint, municipio string, place_code bigint, place_name string",
        LINKS,
    )

    def run_backfill():
        return backfill(
            warehouse,
            make_df(spark, SCHEMAS["early_harvests"], BACKFILL_ROWS),
            links_df,
            str(tmp_path),
        )

    def fail_commit(*_):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Warehouse, "_commit", fail_commit)
        run_backfill()
    inserted_df = run_backfill()
    backfilled_star = warehouse.star()
    assert collect_sorted_rows(
        summarize_backfilled_series(backfilled_star.flat(), inserted_df)
    ) == [
        (4100001, "Aveia", 2004, 2004, 1, 1, 0, None, 5, -1),
        (5100001, "Soja", 2002, 2005, 3, 1, 1, 90, 28, Decimal("0.2")),
    ]
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{REJECTED_HARVESTS}"), "row_id", "reason"
        )
    )
    assert reasons == {
        2: "duplicate",
        3: "no_measures",
        4: "duplicate",
        5: "already_stored",
        6: "unknown_place",
    }
    assert all(
        set(collect_sorted_rows(star[table]))
        < set(collect_sorted_rows(backfilled_star[table]))
        for table in STAR_TABLES
    )
    new_facts_df = backfilled_star.flat().join(
        inserted_df, ["cod_municipio", "produto", "ano"]
    )
    assert collect_sorted_rows(
        new_facts_df, "sk_municipio", "municipio", "flag_area_inconsistente"
    ) == [
        (2, "Alfa Nova", False),
        (4, "Beta", True),
    ]
    assert run_backfill().isEmpty() and collect_sorted_rows(
        warehouse.star().facts
    ) == collect_sorted_rows(backfilled_star.facts)


def test_backfilled_series_match_reference_sql_given_same_links(spark, small_tables):
    connection = connect_duckdb(small_tables)
    connection.register(
        "links", link_recoded_municipalities(spark, small_tables).toArrow()
    )
    expected = connection.sql(load_sql("plans/backfilled_series")).to_arrow_table()
    assert sum(expected["n_relinked"].to_pylist()) > 0
    assert_same_rows(backfill_early_harvests(spark, small_tables).toArrow(), expected)
