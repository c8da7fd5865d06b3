"""Tests that live tables match batch SQL results despite out-of-order rows, micro-batching and restarts."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cropstar.crosscheck import load_sql
from cropstar.operators.cells import build_cells
from cropstar.plans.incremental import RecordStore
from cropstar.sources.keyed_table import KeyedTable
from cropstar.sources.tables import SCHEMAS, read_flat, stream_observations
from cropstar.streaming import alerts, records
from cropstar.streaming.extracts import start_cell_stream
from tests.odd_rows import (
    EARLIER_TIMESTAMP,
    HARVESTED,
    NEW_MONTH_TIMESTAMP,
    PLANTED,
    TONNES,
)
from tests.support import (
    Stop,
    assert_same_rows,
    connect_duckdb,
    make_extract,
    make_df,
    collect_sorted_rows,
    rows_scanned,
    write_files,
)


def fail_batch_after_write(patch, version: int) -> None:
    """Fail a micro-batch after it writes its results, forcing the stream to replay it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, written_version, *args, **kwargs):
        original_upsert(table, written_version, *args, **kwargs)
        if written_version == version and table.folder.endswith("/table"):
            raise Stop

    patch.setattr(KeyedTable, "upsert", upsert_then_fail)


@pytest.fixture(scope="module")
def shuffled(small_tables, tmp_path_factory) -> str:
    """Write the observations to three Parquet files in random order and return the base folder."""
    table = pq.read_table(f"{small_tables}/observations.parquet")
    folder = tmp_path_factory.mktemp("shuffled")
    (folder / "observations.parquet").mkdir()
    for file_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(5).permutation(table.num_rows), 3)
    ):
        pq.write_table(
            table.take(row_indices),
            folder / "observations.parquet" / f"{file_index}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "keep, sql",
    [
        (records.keep_latest_values, "latest_values"),
        (records.keep_cell_completion, "cell_completion"),
        (records.keep_state_totals, "state_totals"),
        (records.keep_daily_quality, "daily_quality"),
        (alerts.keep_area_alerts, "area_alerts"),
        (alerts.keep_warehouse_drift, "warehouse_drift"),
    ],
)
def test_out_of_order_stream_matches_batch_sql_after_restart(
    spark, small_tables, shuffled, tmp_path, monkeypatch, keep, sql
):
    static_dfs = (
        [read_flat(spark, small_tables)] if keep is alerts.keep_warehouse_drift else []
    )

    def start_stream():
        return keep(
            stream_observations(spark, shuffled, files_per_batch=1),
            *static_dfs,
            str(tmp_path),
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        fail_batch_after_write(patch, version=1)
        start_stream().finish()
    live_table = start_stream()
    expected = (
        connect_duckdb(small_tables).sql(load_sql(f"streaming/{sql}")).to_arrow_table()
    )
    assert_same_rows(
        live_table.finish().select(*expected.column_names).toArrow(), expected
    )
    assert live_table.table.next_version() == 3 and expected.num_rows > 0


def append_and_stream_observations(spark, folder: Path, *rows):
    """Append (file, variable, value, timestamp) rows for one cell key and return the observations stream."""
    observation_rows = [
        (file, 1, "5100001", "Alfa", variable, "2020", "Soja", value, fetched_at)
        for file, variable, value, fetched_at in rows
    ]
    make_df(spark, SCHEMAS["observations"], observation_rows).write.parquet(
        f"{folder}/observations.parquet", "append"
    )
    return stream_observations(spark, str(folder))


def test_late_planted_area_update_retracts_alert(spark, tmp_path):
    stream_df = append_and_stream_observations(
        spark,
        tmp_path,
        ("b", PLANTED, "5", EARLIER_TIMESTAMP),
        ("c", HARVESTED, "8", NEW_MONTH_TIMESTAMP),
    )
    alerts_df = alerts.keep_area_alerts(stream_df, f"{tmp_path}/live").finish()
    assert collect_sorted_rows(alerts_df, "colhida_ha", "plantada_ha") == [(8, 5)]
    stream_df = append_and_stream_observations(
        spark, tmp_path, ("a", PLANTED, "9", EARLIER_TIMESTAMP)
    )
    assert alerts.keep_area_alerts(stream_df, f"{tmp_path}/live").finish().isEmpty()


def test_running_stream_deletes_group_with_no_remaining_cells(spark, tmp_path):
    stream_df = append_and_stream_observations(
        spark, tmp_path, ("b", TONNES, "5", EARLIER_TIMESTAMP)
    )
    live_table = records.keep_state_totals(
        stream_df, f"{tmp_path}/live", every="200 milliseconds"
    )
    try:
        live_table.query.processAllAvailable()
        assert collect_sorted_rows(
            live_table.read(), "n_cells", "producao_t", "plantada_ha"
        ) == [(1, 5, None)]
        append_and_stream_observations(
            spark, tmp_path, ("a", TONNES, "X", NEW_MONTH_TIMESTAMP)
        )
        live_table.query.processAllAvailable()
        assert live_table.read().isEmpty()
    finally:
        live_table.query.stop()


def make_harvest_records(spark, src_file: str, place_ids: range):
    """Generate observations for three measures, two crops and three years per place."""
    return spark.sql(
        f"""SELECT '{src_file}' AS src_file, monotonically_increasing_id() AS src_pos, string(5100000 + id) AS cod_local,
                   'Alfa' AS nome_local, variavel, ano, produto, string(ascii('{src_file}') - length(variavel)) AS v,
                   timestamp '2025-03-01' AS fetched_at
            FROM range({place_ids.start}, {place_ids.stop}, {place_ids.step})
            LATERAL VIEW explode(array('{PLANTED}', '{HARVESTED}', '{TONNES}')) AS variavel
            LATERAL VIEW explode(array('2020', '2021', '2022')) AS ano
            LATERAL VIEW explode(array('Soja', 'Milho')) AS produto"""
    )


@pytest.mark.parametrize(
    "keep",
    [records.keep_state_totals, alerts.keep_area_alerts, alerts.keep_warehouse_drift],
)
def test_small_batch_across_all_crops_and_years_avoids_full_scan(spark, tmp_path, keep):
    history_df = make_harvest_records(spark, "m", range(20_000))
    table_path = f"{tmp_path}/observations.parquet"
    history_df.write.parquet(table_path)
    static_dfs = [
        build_cells(history_df).withColumnRenamed("cod_local", "cod_municipio")
    ] * (keep is alerts.keep_warehouse_drift)
    live_table = keep(
        stream_observations(spark, str(tmp_path)),
        *static_dfs,
        f"{tmp_path}/live",
        every="200 milliseconds",
    )
    try:
        live_table.query.processAllAvailable()
        with rows_scanned(spark) as rows_per_stage:
            make_harvest_records(spark, "a", range(1234, 20_000, 11_000)).coalesce(
                1
            ).write.parquet(table_path, "append")
            live_table.query.processAllAvailable()
    finally:
        live_table.stop()
    stored_cell_count = 20_000 * 6
    assert (
        0 < max(rows_per_stage) < stored_cell_count / 8
        and sum(rows_per_stage) < stored_cell_count / 3
    )
    assert not live_table.table.changes(1).isEmpty()


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    live_table = start_cell_stream(
        spark, write_files(input_dir, {}), f"{tmp_path}/live", every="1 second"
    )
    try:
        write_files(
            input_dir,
            {
                "download": make_extract(
                    [("5100001", "Alfa", PLANTED, "2020", "Soja", "5")]
                )
            },
        )
        (input_dir / "download").rename(input_dir / "_new.json")
        deadline = time.monotonic() + 120
        while live_table.read().isEmpty():
            assert (
                live_table.query.isActive
                and live_table.feeder.isActive
                and time.monotonic() < deadline
            )
            time.sleep(0.5)
    finally:
        live_table.stop()
    assert collect_sorted_rows(live_table.read(), "cod_local", "area_plantada_ha") == [
        (5100001, 5)
    ]


def test_late_file_that_sorts_first_updates_and_deletes_cells(
    spark, tmp_path, monkeypatch
):
    def make_extract_json(*observations) -> str:
        return make_extract(
            [
                ("5100001", "Alfa", variable, year, "Soja", value)
                for variable, year, value in observations
            ]
        )

    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    write_files(
        input_dir,
        {
            "m.json": make_extract_json((PLANTED, "2020", "5"), (PLANTED, "2021", "6")),
            "zero.json": "",
        },
    )
    assert start_cell_stream(spark, str(input_dir), output_dir).finish().count() == 2
    write_files(
        input_dir,
        {
            "a.json": make_extract_json(
                (HARVESTED, "2020", "4"), (PLANTED, "2021", "-")
            ),
            "cut.json": "[{",
        },
    )
    os.utime(
        input_dir / "a.json",
        (EARLIER_TIMESTAMP.timestamp(), EARLIER_TIMESTAMP.timestamp()),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        fail_batch_after_write(patch, version=1)
        start_cell_stream(spark, str(input_dir), output_dir).finish()
    assert collect_sorted_rows(
        start_cell_stream(spark, str(input_dir), output_dir).finish(),
        "ano",
        "perda_area_ha",
    ) == [(2020, 1)]
    statuses = dict(
        collect_sorted_rows(
            RecordStore(spark, output_dir).ledger.read(), "src_file", "status"
        )
    )
    assert statuses == {
        "a.json": "ok",
        "cut.json": "malformed",
        "m.json": "ok",
        "zero.json": "malformed",
    }
