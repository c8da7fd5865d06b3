"""Tests for ingesting extracts and records into the star schema. Results are hand-computed; bad files are synthetic."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import lit

from cropstar.errors import BadExtractError, IntegrityError, NoDataError
from cropstar.operators.cells import build_cells
from cropstar.operators.cleaning import clean_and_validate_records
from cropstar.operators.modelling import build_validated_crop_dimension
from cropstar.plans import ingest
from cropstar.plans.incremental import RecordStore, load_new_extracts
from cropstar.quality.records import rejected_records
from cropstar.schema import MEASURES
from cropstar.sources.downloads import Listing, RestoredFolder, list_files
from cropstar.sources.extracts import audit_files, read_extract_folder
from cropstar.sources.star_csv import read_csv, read_star_csv
from cropstar.streaming.extracts import start_cell_stream
from tests.odd_rows import FILES, HARVESTED, PLANTED, TONNES, VALUE
from tests.support import (
    make_extract,
    make_df,
    make_records_df,
    collect_sorted_rows,
    write_files,
)

RECORDS = [
    ("5100001", "Alfa - MT", PLANTED, "2020", "Soja", "100"),
    ("5100001", "Alfa - MT", HARVESTED, "2020", "Soja", "\t90\t"),
    ("5100001", "Alfa (MT)", TONNES, "2020", "Soja", "X"),
    ("5100001", "Alfa - MT", TONNES, "2020", "Soja", "300"),
    ("5100001", "Alfa - MT", "Rendimento médio", "2020", "Soja", "3333"),
    ("4100001", "Beta-Mirim (PR)", "Área plantada (ha)", "2021", "Milho", "10"),
    ("4100001", "Beta-Mirim (PR)", HARVESTED, "2021", "Milho", "12"),
    ("4100001", "Beta-Mirim (PR)", PLANTED, "2021", "Trigo", "-"),
    ("9900001", "Gama - ZZ", PLANTED, "2021", "Soja", "5"),
    ("abc", "Gama - MT", PLANTED, "2021", "Soja", "5"),
    ("4300001", "Delta - RS", VALUE, "2021", "Soja", "0"),
]
SINGLE_RECORD_EXTRACT = make_extract(RECORDS[:1])


def test_ingestion_produces_star_schema_null_profile_and_report(spark, tmp_path):
    report = ingest.ingest_records(make_records_df(spark, RECORDS), str(tmp_path))
    table_rows = {
        "dim_municipio": 3,
        "dim_produto": 2,
        "dim_tempo": 2,
        "fato_producao": 3,
    }
    counts = {
        "raw_rows": 11,
        "clean_rows": 8,
        "discarded_rows": 3,
        "cells": 3,
        "flagged_cells": 1,
    }
    distinct_values = {
        "variables": sorted(MEASURES),
        "crops": ["Milho", "Soja", "Trigo"],
    }
    assert report == ingest.IngestReport(
        **counts, table_rows=table_rows, **distinct_values
    )
    audit_df = read_csv(
        spark, str(tmp_path), ingest.RUN_AUDIT, "metric string, item string, n bigint"
    )
    assert (
        dict(collect_sorted_rows(audit_df.filter("item = 'all'"), "metric", "n"))
        == counts
    )
    star = read_star_csv(spark, str(tmp_path))
    assert collect_sorted_rows(star.facts) == [
        (1, 1, 2, 10, 12, None, None, -2, True),
        (2, 2, 2, None, None, None, 0, None, None),
        (3, 2, 1, 100, 90, None, None, 10, False),
    ]
    assert collect_sorted_rows(star.places)[0] == (1, 4100001, "Beta-Mirim", "PR", "S")
    assert collect_sorted_rows(star.crops) == [
        (1, "Milho", "Grãos"),
        (2, "Soja", "Grãos"),
    ]
    assert collect_sorted_rows(star.years)[1] == (2, 2021, 2020, date(2021, 12, 31))
    null_profile = dict(
        read_csv(
            spark,
            str(tmp_path),
            ingest.QUALITY_REPORT,
            "coluna string, pct_nulos double",
        ).collect()
    )
    assert [null_profile[name] for name in ("uf", *MEASURES)] == [
        0,
        33.33,
        33.33,
        100,
        66.67,
    ]


def test_ingestion_reports_status_and_counts_per_file(spark, tmp_path):
    later_records = [
        RECORDS[0],
        ("5100001", "Alfa", VALUE, "2020", "Soja", "..."),
        ("4300001", None, TONNES, "2021", "Soja", "1"),
    ]
    files = {
        "a.json": make_extract(RECORDS),
        "b.json": make_extract(later_records),
        "header.json": make_extract([]),
        "note.txt": SINGLE_RECORD_EXTRACT,
    }
    ingest.ingest_extracts(spark, write_files(tmp_path / "inbox", files), str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{ingest.FILE_REPORT}").drop("missing_roles")
    ) == [
        (
            "a.json",
            "ok",
            11,
            2,
            1,
            2,
            6,
            3,
            sorted(MEASURES),
            ["Milho", "Soja", "Trigo"],
        ),
        (
            "b.json",
            "ok",
            3,
            0,
            1,
            1,
            1,
            1,
            ["quantidade_t", "valor_producao_mil_reais"],
            ["Soja"],
        ),
        ("header.json", "empty", 0, 0, 0, 0, 0, 0, [], []),
        ("note.txt", "ignored", 0, 0, 0, 0, 0, 0, [], []),
    ]


def test_every_rejected_record_has_a_reason(spark):
    assert collect_sorted_rows(
        rejected_records(make_records_df(spark, RECORDS)), "src_pos", "reason"
    ) == [
        (4, "duplicate"),
        (5, "unknown_variable"),
        (8, "empty_cell"),
        (9, "unknown_state"),
        (10, "bad_key"),
    ]


def test_build_cells_ignores_row_order_and_exact_or_later_duplicates(spark):
    records_df = make_records_df(spark, RECORDS)
    revised_df = records_df.withColumns({"src_file": lit("b.json"), "v": lit("999")})
    assert collect_sorted_rows(
        build_cells(revised_df.union(records_df).union(records_df).repartition(5))
    ) == collect_sorted_rows(build_cells(records_df))


def test_cleaning_does_not_depend_on_ansi_mode(spark):
    expected = collect_sorted_rows(build_cells(make_records_df(spark, RECORDS)))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert (
            collect_sorted_rows(build_cells(make_records_df(spark, RECORDS)))
            == expected
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "rows, message",
    [
        ([], "No record"),
        (RECORDS[4:5], "No record"),
        (RECORDS[7:9], "None of the 2 clean"),
    ],
)
def test_ingestion_fails_before_writing_if_no_data_remains(
    spark, tmp_path, rows, message
):
    with pytest.raises(NoDataError, match=message):
        ingest.ingest_records(make_records_df(spark, rows), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_cleaning_fails_if_no_record_is_valid(spark):
    with pytest.raises(NoDataError):
        clean_and_validate_records(make_records_df(spark, RECORDS[9:10]))


def test_crop_dimension_fails_without_crops(spark):
    with pytest.raises(NoDataError, match="No crop"):
        build_validated_crop_dimension(
            build_cells(make_records_df(spark, RECORDS[7:9]))
        )


def test_ingestion_fails_before_writing_if_foreign_keys_are_unresolved(
    spark, tmp_path, monkeypatch
):
    original_crop_dimension = ingest.crop_dimension
    monkeypatch.setattr(
        ingest,
        "crop_dimension",
        lambda cells_df: original_crop_dimension(cells_df).filter("produto = 'Milho'"),
    )
    with pytest.raises(IntegrityError, match="2 facts"):
        ingest.ingest_records(make_records_df(spark, RECORDS), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_json_keys_are_resolved_by_header_label_per_file(spark, tmp_path):
    files = {
        "a b+c%20.json": SINGLE_RECORD_EXTRACT,
        "renumbered.json": make_extract(
            RECORDS[:1], ("D4C", "D4N", "D1N", "D2C", "D3N", "V")
        ),
        "capitals.json": SINGLE_RECORD_EXTRACT.replace("Município", "MUNIC\\u00cdPIO"),
        "states.json": SINGLE_RECORD_EXTRACT.replace(
            "Município", "Unidade da Federação"
        ),
    }
    records_df = read_extract_folder(
        spark, write_files(tmp_path / "in box", files), strict=True
    ).records
    assert collect_sorted_rows(records_df) == [
        (name, 1, *RECORDS[0]) for name in sorted(files)
    ]


def test_file_is_malformed_unless_single_json_array_of_objects(spark):
    bodies = [
        "",
        "[]",
        "{}",
        "null",
        "<v/>",
        SINGLE_RECORD_EXTRACT[:-1],
        SINGLE_RECORD_EXTRACT + "x",
        SINGLE_RECORD_EXTRACT + "]",
        f"{SINGLE_RECORD_EXTRACT},{SINGLE_RECORD_EXTRACT}",
        "\ufeff" + SINGLE_RECORD_EXTRACT,
    ]
    bodies += [
        SINGLE_RECORD_EXTRACT[:-1] + suffix
        for suffix in (
            ",]",
            ",5]",
            ',""]',
            ",[]]",
            ',{"V":NaN}]',
            ",{'V':1}]",
            ',{"V":01}]',
        )
    ]
    bodies += [
        SINGLE_RECORD_EXTRACT + suffix
        for suffix in (
            '],"x":[1',
            '],"notes":[',
            f'],"documents":[{SINGLE_RECORD_EXTRACT},{SINGLE_RECORD_EXTRACT}',
            f",{SINGLE_RECORD_EXTRACT}]}}",
        )
    ]
    files_df = make_df(
        spark,
        "src_file string, body string",
        [(f"{n}.json", body) for n, body in enumerate(bodies)],
    )
    assert set(collect_sorted_rows(audit_files(files_df), "status", "records")) == {
        ("malformed", None)
    }


def test_bad_files_are_logged_and_valid_files_are_read(spark, tmp_path, caplog):
    files = {
        "good.json": SINGLE_RECORD_EXTRACT,
        "header.json": make_extract([]),
        "zero.json": "",
        "note.txt": "?",
    }
    folder = write_files(
        tmp_path,
        files | {"crop.json": SINGLE_RECORD_EXTRACT.replace("Produto", "Cultura")},
    )
    (tmp_path / "latin.json").write_bytes(SINGLE_RECORD_EXTRACT.encode("latin-1"))
    with caplog.at_level(logging.WARNING, "cropstar"):
        extracts = read_extract_folder(spark, folder)
    assert collect_sorted_rows(extracts.records, "src_file") == [("good.json",)]
    assert sorted(caplog.messages) == [
        "Skipping crop.json, which has no label for produto.",
        "Skipping header.json, which has a header but no records.",
        "Skipping latin.json, which is not one JSON array of objects.",
        "Skipping zero.json, which is not one JSON array of objects.",
    ]


def test_bad_file_warnings_are_capped_and_total_is_logged(spark, tmp_path, caplog):
    folder = write_files(
        tmp_path,
        {"good.json": SINGLE_RECORD_EXTRACT} | {f"{n}.json": "[" for n in range(50)},
    )
    with caplog.at_level(logging.WARNING, "cropstar"):
        assert read_extract_folder(spark, folder).audit.count() == 51
    assert (
        len(caplog.messages) == 21
        and caplog.messages[-1] == "In all, 50 files cannot be read."
    )


def test_strict_mode_fails_on_bad_file(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "good.json": SINGLE_RECORD_EXTRACT,
            "header.json": make_extract([]),
            "zero.json": "",
        },
    )
    with pytest.raises(BadExtractError, match="zero.json"):
        read_extract_folder(spark, folder, strict=True)


@pytest.mark.parametrize(
    "files", [{}, {"header.json": make_extract([]), "other.txt": SINGLE_RECORD_EXTRACT}]
)
def test_reading_folder_without_records_fails(spark, tmp_path, files):
    with pytest.raises(NoDataError):
        read_extract_folder(spark, write_files(tmp_path, files))


def test_files_with_arbitrary_names_round_trip_through_restored_folder(spark, tmp_path):
    files = sorted(
        (
            FILES
            | {
                "../up.json": "1",
                "escaped~x": "2",
                "a.gz": "3",
                "ã" * 300 + ".json": "4",
            }
        ).items()
    )
    inbox = RestoredFolder(
        str(tmp_path), make_df(spark, "src_file string, body string", files)
    ).restore()
    assert (
        collect_sorted_rows(Listing.of(list_files(spark, inbox)).read(inbox)) == files
    )


def test_batch_incremental_and_streaming_loads_preserve_source_file_names(
    spark, tmp_path
):
    names = sorted(
        [
            "_a.json",
            ".b.json",
            "escaped~c.json",
            "soja 2025-03-01T10:00.json",
            "[x]*{y}%41.json",
        ]
    )
    files = {
        name: make_extract([(f"510000{n}", *RECORDS[0][1:])])
        for n, name in enumerate(names)
    }
    inbox = write_files(tmp_path / "inbox", files)
    expected = [(name, 5100000 + n) for n, name in enumerate(names)]
    original_conf = spark.conf.getAll
    load_new_extracts(spark, inbox, f"{tmp_path}/incremental")
    assert start_cell_stream(
        spark, inbox, f"{tmp_path}/stream"
    ).finish().count() == len(names)
    batch_df = clean_and_validate_records(
        read_extract_folder(spark, inbox, strict=True).records
    )
    for records_df in (
        batch_df,
        *(
            RecordStore(spark, f"{tmp_path}/{job}").records.read()
            for job in ("incremental", "stream")
        ),
    ):
        assert collect_sorted_rows(records_df, "src_file", "cod_local") == expected
    assert spark.conf.getAll == original_conf
