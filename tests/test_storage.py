"""Tests for scratch space, CSV I/O, keyed tables and the warehouse."""

import csv
import io
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from cropstar.errors import CropstarError, RaggedCsvError
from cropstar.schema import FACT_PRODUCTION, DIM_PLACE, STAR_TABLES
from cropstar.sources import csv_records, star_csv
from cropstar.sources.keyed_table import KeyedTable
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import create_scratch_folder, scratch_scope
from tests.support import (
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    make_star,
    write_files,
)

HARVESTS = [
    (5100001, "Alfa", "Soja", 2020, 10, 9, 30, 40),
    (4100001, "Beta", "Milho", 2021, 5, 5, None, 0),
]


def read_csv_records(spark, folder: str, column_counts: dict[str, int]):
    return csv_records.with_fields_array(
        csv_records.parse_tables(spark, folder, column_counts)
    )


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    unscoped_path = Path(urlsplit(create_scratch_folder(spark, "outside")).path)
    with scratch_scope(spark):
        scoped_uri = create_scratch_folder(spark, "inside")
        assert Path(urlsplit(scoped_uri).path).is_dir()
    assert scoped_uri.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_path.is_dir() and not Path(urlsplit(scoped_uri).path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CropstarError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "any"
        )


@pytest.mark.parametrize("chunk_bytes", [5, csv_records.CHUNK_BYTES])
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", chunk_bytes)
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        "\\",
        'a\\"b',
        '"',
        '""',
        "#x",
        "a,b",
        "null",
        "\ufeffa",
        "e\u0301",
        None,
    ]
    ddl = "a string, n int, b string"
    rows = [(text, n, text) for n, text in enumerate(texts)]
    star_csv.write_csv(make_df(spark, ddl, rows), str(tmp_path), "t")
    assert set(
        collect_sorted_rows(star_csv.read_csv(spark, str(tmp_path), "t", ddl))
    ) == set(rows)


def test_csv_output_has_header_empty_nulls_and_capitalised_booleans(spark, tmp_path):
    df = make_df(
        spark,
        "x decimal(18,2), text string, flag boolean",
        [(1e15, "", True), (None, None, False)],
    )
    star_csv.write_csv(df.coalesce(1), str(tmp_path), "t")
    (part_file,) = (tmp_path / "t.csv").glob("part-*.csv")
    assert part_file.read_text() == "x,text,flag\n1000000000000000.00,,True\n,,False\n"


def test_external_csv_file_columns_are_read_by_position(spark, tmp_path):
    folder = write_files(
        tmp_path, {"t.csv": 'other,names\r\n1,"São, João"\r\n,False\r\n'}
    )
    assert collect_sorted_rows(
        star_csv.read_csv(spark, folder, "t", "a string, b string")
    ) == [(None, "False"), ("1", "São, João")]


@pytest.mark.parametrize("chunk_bytes", [1, 7, csv_records.CHUNK_BYTES])
def test_csv_parsing_is_independent_of_line_endings_and_chunk_boundaries(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", chunk_bytes)
    text = '\ufeff\n"k\n",f\n1,True\r\n2,False\n\n\r\n  \n"a\r\n\n""b"",",c\\\r\n5" disk,\n,,"x\ny"\n""\n\ufeff,z'
    folder = write_files(
        tmp_path,
        {"t.csv": text, "header.csv": "k,f", "none.csv": "", "line.csv": "k,f\r\n"},
    )
    records_df = read_csv_records(
        spark, folder, dict.fromkeys(["t", "header", "none", "line"], 2)
    )
    assert collect_sorted_rows(records_df, "fields", "status") == [
        ([""], "short"),
        (["", "", "x\ny"], "long"),
        (["  "], "short"),
        (["1", "True"], "ok"),
        (["2", "False"], "ok"),
        (['5" disk', ""], "ok"),
        (['a\r\n\n"b",', "c\\"], "ok"),
        (["\ufeff", "z"], "ok"),
    ]


def test_csv_parsing_matches_python_csv_reader_on_random_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "CHUNK_BYTES", 40)
    rng = random.Random(1)
    bodies = {
        str(n): "".join(
            rng.choices(['"', '"', ",", ",", "\n", "\r\n", "a", "é", " "], k=300)
        )
        for n in range(30)
    }
    folder = write_files(
        tmp_path, {f"{name}.csv": f"k,f\n{body}" for name, body in bodies.items()}
    )
    expected = [
        (name, row)
        for name, body in bodies.items()
        for row in csv.reader(io.StringIO(body, newline=""))
        if row
    ]
    assert collect_sorted_rows(
        read_csv_records(spark, folder, dict.fromkeys(bodies, 2)), "tabela", "fields"
    ) == sorted(expected)


def test_read_csv_rejects_ragged_rows(spark, tmp_path):
    with pytest.raises(RaggedCsvError, match="1 records of t.csv are too long"):
        star_csv.read_csv(
            spark, write_files(tmp_path, {"t.csv": "a\n1,5\n"}), "t", "a double"
        )


def test_keyed_table_handles_upserts_deletes_replays_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k int, v int", snapshot_every=2)
    assert collect_sorted_rows(table.read()) == []
    batches = [{1: 1, 2: 2}, {2: None, 3: 3}, {1: -1}, {1: 5, 3: -1}, {}]
    expected_states = [{}]
    for version, batch in enumerate(batches):
        assert table.next_version() == version
        for _ in range(2):
            table.upsert(
                version,
                make_df(spark, "k int, v int", batch.items()),
                col("v").eqNullSafe(-1),
            )
        expected_states.append(
            {k: v for k, v in (expected_states[-1] | batch).items() if v != -1}
        )
    assert [
        dict(table.read(before=version).collect())
        for version in range(len(expected_states))
    ] == expected_states
    assert collect_sorted_rows(
        table.read(matching=make_df(spark, "k int", [(1,), (3,)]))
    ) == [(1, 5)]
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_expire_deletes_own_superseded_versions_and_lists_those_from_earlier_runs(
    spark, tmp_path
):
    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), ["k"], "k int", snapshot_every=1)
        for _ in range(2)
    )
    for version, writer in enumerate([previous_run_table, table, table, table]):
        writer.upsert(version, make_df(spark, "k int", [(version,)]))
    assert table.expire() == [f"{tmp_path}/0000000000-changes"]
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 2, 2, 3, 3]
    assert (table.read().count(), table.read(before=3).count()) == (4, 3)


def test_key_lookup_pushes_down_filter_on_clustering_column(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["k", "ano"], "k int, ano int", clustered_by=["ano", "k"]
    )
    table.upsert(0, make_df(spark, "k int, ano int", [(1, 2020), (1, 2021), (2, 2021)]))
    matched_df = table.read(matching=make_df(spark, "k int, ano int", [(1, 2021)]))
    assert "EqualTo(ano,2021)" in get_executed_plan(matched_df) and collect_sorted_rows(
        matched_df
    ) == [(1, 2021)]


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k int")
    table.upsert(0, make_df(spark, "k int", [(1,)]))
    write_files(tmp_path / "0000000001-changes", {"part-0.parquet": "cut short"})
    assert (collect_sorted_rows(table.read()), table.next_version()) == ([(1,)], 1)


def query_warehouse_tables(warehouse: Warehouse) -> list[list[tuple]]:
    """Return the sorted rows of the four star schema tables, read through the SQL catalog."""
    return [
        collect_sorted_rows(
            warehouse.spark.table(f"{warehouse.namespace}.{table.name}")
        )
        for table in STAR_TABLES
    ]


def test_warehouse_updates_are_atomic(spark, warehouse):
    star = make_star(spark, HARVESTS)
    assert query_warehouse_tables(warehouse) == [[], [], [], []]
    assert (
        spark.table(f"{warehouse.namespace}.{FACT_PRODUCTION.name}").dtypes
        == star.facts.dtypes
    )
    warehouse.replace(star)
    snapshot = warehouse.star()
    new_star = make_star(spark, HARVESTS[1:])
    failing_facts_df = new_star.facts.repartition(1).withColumn(
        "sk_produto", raise_error("disk full").cast("bigint")
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.replace(replace(new_star, facts=failing_facts_df))
    assert query_warehouse_tables(warehouse) == [
        collect_sorted_rows(star[table]) for table in STAR_TABLES
    ]
    warehouse.replace(new_star)
    assert query_warehouse_tables(warehouse) == [
        collect_sorted_rows(new_star[table]) for table in STAR_TABLES
    ]
    warehouse.clear()
    assert query_warehouse_tables(warehouse) == [[], [], [], []]
    assert collect_sorted_rows(snapshot[DIM_PLACE]) == collect_sorted_rows(star.places)


def test_temporary_warehouse_drops_namespace_on_exit(spark):
    with Warehouse.temporary(spark) as temp_warehouse:
        assert spark.catalog.databaseExists(temp_warehouse.namespace)
    assert not spark.catalog.databaseExists(temp_warehouse.namespace)


def test_new_catalog_reads_existing_data_at_same_location(spark, tmp_path):
    star = make_star(spark, HARVESTS)
    location = str(tmp_path / "the farm's data")
    Warehouse(spark, "first_catalog", location).replace(star)
    assert collect_sorted_rows(
        Warehouse(spark, "second_catalog", location).star().flat()
    ) == collect_sorted_rows(star.flat())
    assert [path.name for path in tmp_path.iterdir()] == ["the farm's data"]
