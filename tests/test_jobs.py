"""Tests for job outputs, input rejection and recovery after a failure."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cropstar import cli
from cropstar.operators import skew
from cropstar.operators.cells import build_cells
from cropstar.operators.constraints import count_violations, split_valid_and_rejected
from cropstar.plans import rebuild, slices
from cropstar.plans.analyse import ANALYSES
from cropstar.plans.findings import render_findings, write_findings
from cropstar.plans.incremental import RecordStore, load_new_extracts
from cropstar.plans.load import (
    RAGGED_RECORDS,
    REJECTED_ROWS,
    full_refresh,
    load_csv_with_quarantine,
    load_with_quarantine,
)
from cropstar.plans.revise import merge_revisions, upsert_places
from cropstar.schema import FACT_PRODUCTION
from cropstar.sources.keyed_table import KeyedTable
from cropstar.sources.star_csv import write_star_csv
from cropstar.sources.tables import read_staged_star
from cropstar.sources.warehouse import Warehouse
from tests.odd_rows import SOY, TONNES
from tests.support import (
    Stop,
    make_extract,
    make_df,
    make_records_df,
    collect_sorted_rows,
    make_star,
    write_files,
)

HARVESTS = [
    (5100001, "Alfa", "Soja", 2020, None, None, 30, None),
    (5100001, "Alfa", "Soja", 2021, 10, 10, 40, None),
    (4100001, "Beta", "Milho", 2021, 5, 5, None, 0),
]
DOWNLOADED_RECORDS = [
    ("5100001", "Alfa Nova - MT", TONNES, "2020", "Soja", "30"),
    ("5100001", "Alfa Nova - MT", TONNES, "2021", "Soja", "45"),
    ("4300001", "Gama - RS", TONNES, "2022", SOY, "7"),
]
ORPHAN_FACT = (3, 1, 2, 1, 1, 1, 1, None, None)


def stop(*args, **kwargs):
    raise Stop


def get_part_file_mtimes(directory: str | Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@pytest.fixture
def star_with_orphan(spark):
    star = make_star(spark, HARVESTS)
    return replace(
        star, facts=star.facts.union(make_df(spark, FACT_PRODUCTION.ddl, [ORPHAN_FACT]))
    )


def test_full_refresh_loads_valid_input_and_rejects_invalid_input(
    spark, tmp_path, star_with_orphan
):
    valid_dir, invalid_dir, location = (
        str(tmp_path / name) for name in ("sound", "flawed", "warehouse")
    )
    write_star_csv(make_star(spark, HARVESTS), valid_dir)
    write_star_csv(star_with_orphan, invalid_dir)
    totals = [("2020", 1, 30), ("2021", 2, 40)]
    totals += [
        ("dim_municipio", 2, None),
        ("dim_produto", 2, None),
        ("dim_tempo", 2, None),
        ("fato_producao", 3, None),
    ]
    for input_dir, status in [
        (valid_dir, "loaded"),
        (valid_dir, "loaded"),
        (invalid_dir, "refused"),
    ]:
        report = full_refresh(spark, input_dir, "refreshed", location)
        assert (report.status, collect_sorted_rows(report.control_totals)) == (
            status,
            totals,
        )
    assert report.violations == {("fato_producao", "foreign_key:sk_municipio"): 1}


def test_ragged_records_are_rejected_or_quarantined(spark, tmp_path, warehouse):
    input_dir = str(tmp_path / "delivery")
    quarantine_dir = str(tmp_path / "quarantine")
    write_star_csv(make_star(spark, HARVESTS), input_dir)
    # Synthetic malformed records: one with a decimal comma and one truncated line.
    ragged_lines = ["2,1,1,100,5,90.0,300.0,400.0,10.5,False", "2,1,2,12"]
    write_files(
        tmp_path / "delivery" / f"{FACT_PRODUCTION.name}.csv",
        {"more.csv": "\r\n".join(["header", *ragged_lines])},
    )
    report = full_refresh(spark, input_dir, warehouse.namespace)
    assert report.violations == {
        (FACT_PRODUCTION.name, "fields:short"): 1,
        (FACT_PRODUCTION.name, "fields:long"): 1,
    }
    assert warehouse.star().facts.isEmpty()

    assert (
        load_csv_with_quarantine(input_dir, warehouse, quarantine_dir).rejected[
            FACT_PRODUCTION.name
        ]
        == 2
    )
    assert collect_sorted_rows(warehouse.star().facts) == collect_sorted_rows(
        make_star(spark, HARVESTS).facts
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{quarantine_dir}/{RAGGED_RECORDS}")
    ) == [
        (FACT_PRODUCTION.name, ragged_lines[0].split(","), 10, "long"),
        (FACT_PRODUCTION.name, ragged_lines[1].split(","), 4, "short"),
    ]


def test_rejected_rows_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, small_tables, monkeypatch
):
    _, expected = split_valid_and_rejected(read_staged_star(spark, small_tables))
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    assert collect_sorted_rows(
        split_valid_and_rejected(read_staged_star(spark, small_tables))[1]
    ) == collect_sorted_rows(expected)


def test_every_staged_row_is_loaded_or_quarantined(
    spark, small_tables, tmp_path, warehouse
):
    staged = read_staged_star(spark, small_tables)
    report = load_with_quarantine(staged, warehouse, str(tmp_path))
    assert {
        name: n + report.rejected[name] for name, n in report.loaded.items()
    } == dict(staged.row_counts().collect())
    assert count_violations(warehouse.star()).filter("violations > 0").isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / REJECTED_ROWS))
    assert dict(quarantine_df.groupBy("tabela").count().collect()) == report.rejected
    row = quarantine_df.filter("staged_row LIKE '%\"900003\"%'").first()
    assert (row.tabela, row.reasons, json.loads(row.staged_row)["uf"]) == (
        "dim_municipio",
        "not_null:uf",
        "",
    )


def test_upsert_places_preserves_surrogate_keys_and_skips_orphan_keys(
    spark, warehouse, star_with_orphan
):
    warehouse.replace(star_with_orphan)
    fact_mtimes = get_part_file_mtimes(
        f"{warehouse.location.removeprefix('file:')}/{FACT_PRODUCTION.name}_by_load"
    )
    for actions in (
        ["updated", "kept", "inserted"],
        ["unchanged", "kept", "unchanged"],
    ):
        result = upsert_places(
            warehouse, build_cells(make_records_df(spark, DOWNLOADED_RECORDS))
        )
        expected = list(zip([1, 2, 4], ["Alfa Nova", "Beta", "Gama"], actions))
        assert (
            collect_sorted_rows(result, "sk_municipio", "municipio", "action")
            == expected
        )
    assert collect_sorted_rows(
        spark.table(f"{warehouse.namespace}.dim_municipio"), "municipio"
    )[0] == ("Alfa Nova",)
    assert fact_mtimes and fact_mtimes == get_part_file_mtimes(
        f"{warehouse.location.removeprefix('file:')}/{FACT_PRODUCTION.name}_by_load"
    )


@pytest.mark.parametrize("job", [upsert_places, merge_revisions])
def test_assigns_surrogate_keys_when_max_bigint_is_in_use(spark, warehouse, job):
    star = make_star(spark, HARVESTS)
    orphan = (*[2**63 - 1] * 3, *ORPHAN_FACT[3:])
    warehouse.replace(
        replace(
            star, facts=star.facts.union(make_df(spark, FACT_PRODUCTION.ddl, [orphan]))
        )
    )
    inserted_df = job(
        warehouse, build_cells(make_records_df(spark, DOWNLOADED_RECORDS))
    ).filter("action = 'inserted'")
    assert collect_sorted_rows(inserted_df, "cod_municipio", "sk_municipio") == [
        (4300001, 3)
    ]
    assert orphan in collect_sorted_rows(warehouse.star().facts)


def test_merge_rewrites_only_changed_years_and_recovers_from_failed_commit(
    spark, warehouse, star_with_orphan, monkeypatch
):
    cells = build_cells(make_records_df(spark, DOWNLOADED_RECORDS))
    warehouse.replace(star_with_orphan)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Warehouse, "_commit", stop)
        merge_revisions(warehouse, cells)
    assert collect_sorted_rows(warehouse.star().facts) == collect_sorted_rows(
        star_with_orphan.facts
    )

    merged_df = merge_revisions(warehouse, cells)
    assert collect_sorted_rows(
        merged_df,
        "cod_municipio",
        "ano",
        "area_plantada_ha",
        "quantidade_t",
        "action",
        "new_place",
    ) == [
        (4100001, 2021, 5, None, "kept", False),
        (4300001, 2022, None, 7, "inserted", True),
        (5100001, 2020, None, 30, "unchanged", False),
        (5100001, 2021, None, 45, "updated", False),
    ]
    facts = collect_sorted_rows(
        spark.table(f"{warehouse.namespace}.{FACT_PRODUCTION.name}")
    )
    assert ORPHAN_FACT in facts and len(facts) == 5
    written_df = spark.table(f"{warehouse.namespace}.{FACT_PRODUCTION.name}_by_load")
    assert written_df.filter("sk_tempo = 1").count() == 1

    assert set(collect_sorted_rows(merge_revisions(warehouse, cells), "action")) == {
        ("kept",),
        ("unchanged",),
    }
    assert collect_sorted_rows(warehouse.star().facts) == facts


def test_replace_slices_overwrites_only_incoming_partitions(spark, tmp_path):
    history_dir = str(tmp_path)
    slices.replace_slices(make_star(spark, HARVESTS).flat(), history_dir, "old")
    mtimes_before = get_part_file_mtimes(history_dir)
    incoming_rows = [
        (4300001, "Gama", crop, 2021, 1, 1, 1, 1) for crop in ("Soja", "soja", "")
    ]
    for _ in range(2):
        slices.replace_slices(
            make_star(spark, incoming_rows).flat(), history_dir, "new"
        )
    assert collect_sorted_rows(
        slices.read_history(spark, history_dir),
        "produto",
        "ano",
        "cod_municipio",
        "origin",
    ) == [
        ("", 2021, 4300001, "new"),
        ("Milho", 2021, 4100001, "old"),
        ("Soja", 2020, 5100001, "old"),
        ("Soja", 2021, 4300001, "new"),
        ("soja", 2021, 4300001, "new"),
    ]
    assert len(mtimes_before.items() & get_part_file_mtimes(history_dir).items()) == 2
    assert slices.read_history(spark, history_dir, "Soja").count() == 2


def test_replace_slices_retry_matches_uninterrupted_run(spark, tmp_path):
    incoming_df = make_star(
        spark, [(4300001, "Gama", crop, 2021, 1, 1, 1, 1) for crop in ("Soja", "Milho")]
    ).flat()
    baseline_dir = str(tmp_path / "straight")
    retry_dir = str(tmp_path / "stopped")
    for history_dir in (baseline_dir, retry_dir):
        slices.replace_slices(make_star(spark, HARVESTS).flat(), history_dir, "old")
    # Simulate two failures: one during the write, and one after only the first partition is committed.
    with pytest.raises(PySparkException, match="disk full"):
        slices.replace_slices(
            incoming_df.withColumn("uf", raise_error("disk full").cast("string")),
            retry_dir,
            "new",
        )
    assert collect_sorted_rows(
        slices.read_history(spark, retry_dir)
    ) == collect_sorted_rows(slices.read_history(spark, baseline_dir))
    slices.replace_slices(incoming_df.filter("produto = 'Soja'"), retry_dir, "new")
    for history_dir in (baseline_dir, retry_dir):
        slices.replace_slices(incoming_df, history_dir, "new")
    assert collect_sorted_rows(
        slices.read_history(spark, retry_dir)
    ) == collect_sorted_rows(slices.read_history(spark, baseline_dir))
    assert collect_sorted_rows(
        slices.read_history(spark, retry_dir), "ano", "origin"
    ) == [(2020, "old"), (2021, "new"), (2021, "new")]


def test_incremental_load_ingests_each_file_once_despite_failure(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")

    def run_load(files: dict[str, str]) -> tuple:
        return tuple(
            load_new_extracts(spark, write_files(input_dir, files), store_dir).first()
        )

    assert run_load({"m.json": make_extract(DOWNLOADED_RECORDS), "zero.json": ""}) == (
        2,
        3,
        3,
        0,
        3,
    )
    mtimes_before = get_part_file_mtimes(store_dir)
    # Change the file contents so that reprocessing it would be detected.
    assert run_load(
        {"m.json": make_extract([("4100001", "Beta", TONNES, "2020", "Soja", "1")])}
    ) == (0, 0, 0, 0, 3)
    assert get_part_file_mtimes(store_dir) == mtimes_before

    original_upsert = KeyedTable.upsert
    late_files = {
        name: make_extract([(*DOWNLOADED_RECORDS[0][:5], value)])
        for name, value in [("a.json", "X"), ("z.json", "9")]
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda table, *args: (stop if "run" in table.key else original_upsert)(
                table, *args
            ),
        )
        run_load(late_files)
    assert run_load({}) == (2, 2, 0, 1, 3)
    assert collect_sorted_rows(
        RecordStore(spark, store_dir).records.read(), "ano", "valor"
    ) == [(2020, None), (2021, 45), (2022, 7)]


def test_rebuild_resumes_from_first_incomplete_stage(
    spark, tmp_path, warehouse, monkeypatch
):
    long_name_record = ("4100002", "x" * 121, TONNES, "2021", "Soja", "2")
    input_dir = write_files(
        tmp_path / "inbox",
        {"a.json": make_extract([*DOWNLOADED_RECORDS, long_name_record])},
    )
    output_dir = tmp_path / "out"
    job = rebuild.Rebuild(input_dir, str(output_dir), warehouse)
    stages = [
        "ingest_extracts",
        "load_csv_with_quarantine",
        "write_findings",
        "compare_with_files",
    ]
    for completed_stage, failing_stage in zip(stages, stages[1:]):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(rebuild, failing_stage, stop)
            job.run()
        monkeypatch.setattr(
            rebuild,
            completed_stage,
            lambda *args, **kwargs: pytest.fail("A finished stage ran again."),
        )
    assert collect_sorted_rows(job.run()) == [
        ("MT", 2020, 1, 30, 1, 30, True),
        ("MT", 2021, 1, 45, 1, 45, True),
        ("PR", 2021, 1, 2, 0, None, False),
        ("RS", 2022, 1, 7, 1, 7, True),
    ]
    assert {path.name for path in (output_dir / "reports").iterdir()} == {
        *ANALYSES,
        rebuild.COMPARISON,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/reports/top_soy_municipalities"), "municipio"
    ) == [("Gama",)]
    assert spark.read.parquet(f"{output_dir}/quarantine/{REJECTED_ROWS}").count() == 2
    assert (
        (output_dir / "findings.md")
        .read_text(encoding="utf-8")
        .startswith("## Findings")
    )

    monkeypatch.setattr(rebuild, stages[0], stop)
    with pytest.raises(Stop):
        job.run()


def test_findings_that_cannot_be_computed_are_skipped_with_a_warning(
    spark, tmp_path, caplog
):
    write_star_csv(make_star(spark, HARVESTS), str(tmp_path))
    with caplog.at_level(logging.WARNING, "cropstar"):
        findings = write_findings(
            spark, str(tmp_path), str(tmp_path / "findings.txt")
        ).collect()
    skipped = [
        (row.finding, row.figures, row.text)
        for row in findings
        if row.status == "skipped"
    ]
    assert skipped == [("yield", None, None), ("loss", None, None)]
    assert len(caplog.messages) == 2
    lines = (tmp_path / "findings.txt").read_text(encoding="utf-8").splitlines()
    assert lines == [
        f"1. {findings[0].text}",
        f"2. {findings[1].text}",
        f"3. {findings[4].text}",
    ]
    assert render_findings(["a", "b"], markdown=True) == "## Findings\n\n- a\n- b\n"


def test_cli_runs_sample_load_and_analyse_end_to_end(spark, tmp_path, capsys):
    star_dir = str(tmp_path / "star")
    location = str(tmp_path / "warehouse")
    assert cli.main(["sample", star_dir, "--places", "12"]) == 0
    assert (
        cli.main(
            ["load", star_dir, "sampled", "--location", location, "--buckets", "2"]
        )
        == 0
    )
    assert "fato_producao" in capsys.readouterr().out
    assert spark.table("sampled.dim_municipio").count() == 12
    assert Warehouse.existing(spark, "sampled").buckets == 2
    mtimes_before = get_part_file_mtimes(location)
    assert cli.main(["analyse", "sampled", f"{tmp_path}/analyses"]) == 0
    assert {path.name for path in (tmp_path / "analyses").iterdir()} == set(
        ANALYSES
    ) and get_part_file_mtimes(location) == mtimes_before
    assert cli.main(["analyse", "never_loaded", f"{tmp_path}/analyses"]) == 1
    assert not spark.catalog.databaseExists("never_loaded")
    assert cli.main(["ingest", write_files(tmp_path / "empty", {}), star_dir]) == 1


def test_cli_runs_query_by_name(spark, small_tables, tmp_path):
    assert (
        cli.main(
            ["query", "orphan_counts", small_tables, "--save", f"{tmp_path}/result"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
