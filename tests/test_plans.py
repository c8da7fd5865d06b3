"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import col

from cropstar.analytics import queries as analytics
from cropstar.analytics.production import top_municipalities
from cropstar.operators import queries as operators
from cropstar.operators.cells import build_cells
from cropstar.schema import DIM_PLACE
from cropstar.sources.extracts import audit_files
from cropstar.sources.tables import read_observations, read_star, read_table
from cropstar.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_executed_plan

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def test_cleaning_and_pivoting_use_one_shuffle_with_partial_aggregation(spark, tables):
    plan = get_executed_plan(build_cells(read_observations(spark, tables)))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")
    assert "fetched_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, tables: build_cells(read_table(spark, tables, "observations")),
        operators.cast_staging_fact,
        analytics.formatted_municipal_report,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tables, capsys, query):
    result = query(spark, tables)
    result.collect()
    result.explain("codegen")
    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    assert max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_extract_json_is_parsed_once(spark, tables):
    assert (
        get_executed_plan(audit_files(read_table(spark, tables, "raw_extracts"))).count(
            "from_json"
        )
        == 1
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, tables):
    plan = get_executed_plan(analytics.top_soy_municipalities(spark, tables))
    assert "EqualTo(produto,Soja" in plan and "TakeOrderedAndProject" in plan
    assert "area_plantada_ha" not in plan and "SortMergeJoin" not in plan


def test_latest_year_filter_uses_dynamic_partition_pruning(spark, tables, warehouse):
    warehouse.replace(read_star(spark, tables))
    assert "dynamicpruning" in get_executed_plan(top_municipalities(warehouse.star()))


def test_bucketed_warehouse_joins_places_without_shuffle(
    spark, small_tables, tmp_path, without_broadcasts
):
    star = read_star(spark, small_tables)
    Warehouse(spark, "bucketed", str(tmp_path), buckets=3).replace(star)
    joined_df = Warehouse(spark, "reopened", str(tmp_path)).star().flat(DIM_PLACE)
    assert "Exchange" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df.toArrow(), star.flat(DIM_PLACE).toArrow())


@pytest.mark.parametrize(
    "query", [analytics.top_producers_per_state, analytics.audit_sample]
)
def test_top_n_per_group_applies_window_group_limit_before_shuffle(
    spark, tables, query
):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, tables))
    )


def test_input_is_not_shuffled_just_to_increase_parallelism(spark, tmp_path, tables):
    observations_df = read_table(spark, tables, "observations")
    observations_df.repartition(8, col("src_pos")).write.parquet(
        f"{tmp_path}/observations.parquet"
    )
    assert "Exchange" not in get_executed_plan(
        operators.typed_observations(spark, str(tmp_path))
    )
    assert "Exchange" not in get_executed_plan(
        operators.typed_observations(spark, tables)
    )
