"""Tests that a hot key (one cell dominating the records) neither skews any task's sort nor changes the results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from cropstar.operators import cells
from cropstar.operators import queries as operators
from cropstar.operators.cleaning import clean_records, partition_dedup_candidates
from cropstar.plans import queries as plans
from cropstar.quality import queries as quality
from cropstar.sources.tables import SCHEMAS
from tests.odd_rows import NEW_MONTH_TIMESTAMP, PLANTED, TONNES
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tests.test_spreading import (
    SHARE,
    assert_balanced_partitions,
    get_max_partition_size,
    small_tasks,
    write_skewed_tables,
)

RECORDS_PER_CELL = 6


@pytest.fixture(scope="module")
def flooded(spark, tmp_path_factory) -> str:
    return write_skewed_tables(
        spark, tmp_path_factory.mktemp("flooded"), flood=6 * SHARE
    )


@pytest.mark.parametrize(
    "query",
    [
        operators.pivot_measures,
        operators.build_dim_product,
        operators.build_dim_time,
        quality.count_inconsistent_area,
        quality.count_unresolved_keys,
        quality.null_profile,
        plans.upsert_dim_municipality,
    ],
)
def test_cell_partitions_stay_balanced_with_hot_key(spark, flooded, monkeypatch, query):
    expected = query(spark, flooded).toArrow()
    original_draft_cells = cells.draft_cells
    max_partition_sizes = []

    def spy_draft_cells(typed_df):
        drafts_df = original_draft_cells(typed_df)
        max_partition_sizes.append(get_max_partition_size(drafts_df))
        return drafts_df

    monkeypatch.setattr(cells, "draft_cells", spy_draft_cells)
    with small_tasks(spark):
        assert_same_rows(query(spark, flooded).toArrow(), expected)
    assert max(max_partition_sizes) * RECORDS_PER_CELL < 2 * SHARE


@pytest.mark.parametrize(
    "query",
    [quality.ingest_audit, quality.rejected_observations, quality.marker_census],
)
def test_record_reports_account_for_all_hot_key_rows(spark, flooded, query):
    assert_balanced_partitions(spark, query, flooded)


def test_deduplication_keeps_first_record_of_hot_key(spark):
    # All records are synthetic. For each hot key, deduplication must keep the record with value 1.
    duplicate_indices = range(2 * SHARE)
    hot_key_groups = [
        [*(("b", n, "2") for n in duplicate_indices), ("a", 9, "1")],
        [*(("a", 0, "1") for _ in duplicate_indices), ("a", 1, "0")],
        [*(("a", 0, "2") for _ in duplicate_indices), ("a", 0, "1")],
        [*(("a", n, "2") for n in duplicate_indices), ("a", None, "1")],
        [*((None, None, "1") for _ in duplicate_indices), ("a", 0, "0")],
    ]
    codes = range(5100001, 5100001 + len(hot_key_groups))
    rows = [
        (
            file,
            position,
            str(code),
            None,
            TONNES,
            "2020",
            "Soja",
            value,
            NEW_MONTH_TIMESTAMP,
        )
        for code, group in zip(codes, hot_key_groups)
        for file, position, value in group
    ]
    rows += [
        (
            "z",
            code,
            str(code),
            "Alfa",
            PLANTED,
            "2020",
            "Soja",
            "5",
            NEW_MONTH_TIMESTAMP,
        )
        for code in codes
    ]
    records_df = make_df(spark, SCHEMAS["observations"], rows)
    with small_tasks(spark):
        candidates_df = partition_dedup_candidates(records_df)
        clean_df = clean_records(records_df)
    assert collect_sorted_rows(clean_df, "cod_local", "valor") == [
        (code, Decimal(value)) for code in codes for value in (1, 5)
    ]
    assert candidates_df.count() < SHARE / 5
    assert candidates_df.select(
        "cod_local", spark_partition_id()
    ).distinct().count() == len(codes)
