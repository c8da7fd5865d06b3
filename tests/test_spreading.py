"""Tests that large single-file inputs are repartitioned before sorting, without changing the results."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cropstar.operators import queries as operators
from cropstar.operators.cells import build_cells
from cropstar.operators.spreading import ROWS_PER_TASK, Spread, estimate_num_partitions
from cropstar.plans import queries as plans
from cropstar.quality import queries as quality
from cropstar.schema import CELL_KEY
from cropstar.sources.keyed_table import KeyedTable
from cropstar.sources.tables import (
    SCHEMAS,
    read_observations,
    stream_observations,
    write_star,
)
from cropstar.streaming import queries as streaming
from cropstar.streaming.records import keep_latest_values, keep_state_totals
from tests.odd_rows import (
    EARLIER_TIMESTAMP,
    HARVESTED,
    NEW_MONTH_TIMESTAMP,
    PLANTED,
    TONNES,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_harvest_row,
    get_executed_plan,
    collect_sorted_rows,
    make_star,
)

SHARE = 500


def write_skewed_tables(spark, folder, flood: int) -> str:
    """Write a small star schema and one observations file with two rows per key, plus ``flood`` rows for a hot key."""
    # All records are synthetic.
    fetched_at_by_file = {"b": EARLIER_TIMESTAMP, "a": NEW_MONTH_TIMESTAMP}
    combinations = product(
        fetched_at_by_file,
        range(5100001, 5100251),
        (PLANTED, HARVESTED, TONNES),
        (2020, 2021),
        ("Soja", "Milho"),
    )
    rows = [
        (
            file,
            n,
            str(code),
            f"Lugar {n % 3}",
            variable,
            str(year),
            crop,
            str(n % 7) if n % 11 else "X",
            fetched_at_by_file[file],
        )
        for n, (file, code, variable, year, crop) in enumerate(combinations)
    ]
    # Half of the extra hot-key rows are exact duplicates of one record.
    rows += [
        (
            "c",
            n % 2 * n,
            "5100001",
            "Alfa",
            HARVESTED,
            "2021",
            "Soja",
            "9",
            NEW_MONTH_TIMESTAMP,
        )
        for n in range(flood)
    ]
    make_df(spark, SCHEMAS["observations"], rows).coalesce(1).write.parquet(
        f"{folder}/observations.parquet"
    )
    write_star(make_star(spark, [make_harvest_row(5100001, t=1)]), str(folder))
    return str(folder)


@pytest.fixture(scope="module")
def even(spark, tmp_path_factory) -> str:
    return write_skewed_tables(spark, tmp_path_factory.mktemp("even"), flood=0)


@pytest.fixture(scope="module")
def flooded(spark, tmp_path_factory) -> str:
    return write_skewed_tables(
        spark, tmp_path_factory.mktemp("flooded"), flood=6 * SHARE
    )


@contextmanager
def small_tasks(spark) -> Iterator[None]:
    spark.conf.set(ROWS_PER_TASK, SHARE)
    try:
        yield
    finally:
        spark.conf.unset(ROWS_PER_TASK)


def get_max_partition_size(df) -> int:
    return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())


def assert_balanced_partitions(spark, query, folder: str) -> None:
    """Assert that a low rows-per-task target preserves results and bounds partition size when grouping by cell key."""
    expected = query(spark, folder).toArrow()
    dataframe_cls = type(spark.range(0))
    max_partition_sizes = []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(df, *columns):
        if set(CELL_KEY) <= {column for column in columns if isinstance(column, str)}:
            max_partition_sizes.append(get_max_partition_size(df))
        return original_group_by(df, *columns)

    with small_tasks(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "groupBy", spy_group_by)
        assert_same_rows(query(spark, folder).toArrow(), expected)
    assert expected.num_rows > 0 and max(max_partition_sizes) < 2 * SHARE


@pytest.mark.parametrize("delivery", ["even", "flooded"])
def test_area_alerts_balance_partitions_for_large_batch(spark, request, delivery):
    assert_balanced_partitions(
        spark, streaming.stream_area_alerts, request.getfixturevalue(delivery)
    )


def test_keyed_table_repartitions_large_upserts_and_does_not_broadcast_large_key_sets(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, v int", ["id"])
    keys_df = spark.range(12 * SHARE)
    with small_tasks(spark):
        table.upsert(0, keys_df.withColumn("v", lit(0)))
        table.upsert(1, keys_df.filter("id % 3 = 0").withColumn("v", lit(1)))
        matched_df = table.read(matching=keys_df.filter("id % 2 = 0"))
        full_df = table.read()
    assert len(
        table.changes(0).inputFiles()
    ) == 12 and "Broadcast" not in get_executed_plan(matched_df)
    expected = [(key, int(key % 3 == 0)) for key in range(12 * SHARE)]
    assert (
        collect_sorted_rows(full_df) == expected
        and collect_sorted_rows(matched_df) == expected[::2]
    )


def test_clean_observations_balances_partitions_with_hot_key(spark, flooded):
    assert_balanced_partitions(spark, operators.clean_observations, flooded)


@pytest.mark.parametrize(
    "query",
    [
        operators.build_dim_municipality,
        operators.build_dim_product,
        operators.build_dim_time,
        quality.count_inconsistent_area,
        quality.count_unresolved_keys,
        quality.ingest_audit,
        plans.ingest_observations_to_star,
        quality.null_profile,
        plans.upsert_dim_municipality,
    ],
)
def test_single_file_is_repartitioned_before_grouping_by_cell_key(spark, even, query):
    assert_balanced_partitions(spark, query, even)


def test_pivot_measures_balances_partitions_with_hot_key(spark, flooded):
    assert_balanced_partitions(spark, operators.pivot_measures, flooded)


def test_large_input_is_shuffled_once_before_sorting(spark, even):
    with small_tasks(spark):
        plan = get_executed_plan(build_cells(read_observations(spark, even)))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert plan.index("Sort [") < plan.index("Exchange")


@pytest.mark.parametrize(
    "keep, delivery, every",
    [
        (keep_state_totals, "even", None),
        (keep_state_totals, "flooded", "1 second"),
        (keep_latest_values, "even", None),
    ],
)
def test_backlog_size_determines_stream_shuffle_and_state_partitions(
    spark, request, tmp_path, capsys, keep, delivery, every
):
    folder = request.getfixturevalue(delivery)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    observations_df = read_observations(spark, folder)
    table_path = f"{tmp_path}/observations.parquet"
    backlog_df = observations_df.filter("src_file <> 'a'")
    backlog_df.write.parquet(table_path)
    stream_df = stream_observations(spark, str(tmp_path))
    with small_tasks(spark):
        live_table = keep(stream_df, f"{tmp_path}/live", every, backlog_df)
    try:
        live_table.query.processAllAvailable()
    finally:
        live_table.stop()
    live_table.query.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Sort [") < plan.rindex("Exchange")
    assert (
        live_table.query.recentProgress[0].stateOperators[0].numShufflePartitions
        >= backlog_df.count() / SHARE
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    observations_df.filter("src_file = 'a'").write.parquet(table_path, "append")
    expected_df = keep(
        stream_observations(spark, folder), f"{tmp_path}/unsized"
    ).finish()
    assert_same_rows(
        keep(stream_df, f"{tmp_path}/live").finish().toArrow(), expected_df.toArrow()
    )


def test_only_hot_keys_are_split_across_partitions(spark):
    df = spark.range(20 * SHARE).select(
        "id", when(col("id") % 2 == 0, col("id") % 2000).alias("key")
    )
    with small_tasks(spark):
        repartitioned_df = Spread.of(df, ["key"]).deal(df, ["id"])
    partitions_per_key_df = (
        repartitioned_df.select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert get_max_partition_size(repartitioned_df) < 2 * SHARE and collect_sorted_rows(
        partitions_per_key_df.filter("count > 1"), "key"
    ) == [(None,)]


def test_partition_count_scales_with_row_count(spark):
    with small_tasks(spark):
        partition_counts = [
            estimate_num_partitions(spark.range(multiplier * SHARE))
            for multiplier in (0, 1, 2, 99, 600, 4000)
        ]
    assert partition_counts == [0, 0, 4, 100, 200, 1000]
