"""Helpers for building small test inputs and comparing results."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import approx

from cropstar.functions.geography import REGIONS, STATES
from cropstar.operators.star import Star
from cropstar.schema import DIM_CROP, FACT_PRODUCTION, DIM_PLACE, DIM_YEAR

RECORDS_DDL = (
    "src_file string, src_pos bigint, cod_local string, nome_local string, variavel string, ano string, "
    "produto string, v string"
)
COLUMN_LABELS = (
    "Município (Código)",
    "Município",
    "Variável",
    "Ano (Código)",
    "Produto",
    "Valor",
)


class Stop(Exception):
    """Raised by a test to interrupt a running job."""


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from literal rows. Decimal columns accept plain numbers."""
    schema, rows = to_arrow_schema(StructType.fromDDL(ddl)), list(rows)

    def build_column(index: int, field: pa.Field) -> pa.Array:
        values = [row[index] for row in rows]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, field.type)

    return spark.createDataFrame(
        pa.table([build_column(*entry) for entry in enumerate(schema)], schema=schema)
    )


def make_records_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build long-format records for one source file from (code, name, variable, year, crop, value) rows."""
    return make_df(
        spark,
        RECORDS_DDL,
        (("a.json", position, *row) for position, row in enumerate(rows, start=1)),
    )


def make_extract(
    rows: Iterable[Sequence],
    keys: Sequence[str] = ("D1C", "D1N", "D2N", "D3C", "D4N", "V"),
) -> str:
    """Serialize (code, name, variable, year, crop, value) rows as a JSON extract with the given keys."""
    return json.dumps(
        [dict(zip(keys, row)) for row in (COLUMN_LABELS, *rows)], ensure_ascii=False
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("utf-8"))
    return str(folder)


def make_star(spark: SparkSession, harvests: Sequence[Sequence]) -> Star:
    """Build a star schema from (code, name, crop, year, planted, harvested, tonnes, value) rows."""
    place_keys, crop_keys, year_keys = {}, {}, {}
    fact_rows = [
        (
            place_keys.setdefault((code, name), len(place_keys) + 1),
            crop_keys.setdefault(crop, len(crop_keys) + 1),
            year_keys.setdefault(year, len(year_keys) + 1),
            *measures,
            None,
            None,
        )
        for code, name, crop, year, *measures in harvests
    ]
    states = {code: STATES[code // 100_000] for code, _ in place_keys}
    place_rows = [
        (key, code, name, states[code], REGIONS[states[code]])
        for (code, name), key in place_keys.items()
    ]
    return Star(
        make_df(spark, DIM_PLACE.ddl, place_rows),
        make_df(
            spark,
            DIM_CROP.ddl,
            [(key, crop, "Grãos") for crop, key in crop_keys.items()],
        ),
        make_df(
            spark,
            DIM_YEAR.ddl,
            [(key, year, year // 10 * 10, None) for year, key in year_keys.items()],
        ),
        make_df(spark, FACT_PRODUCTION.ddl, fact_rows),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the number of rows each stage in the block read from files."""
    sc, counts = spark.sparkContext._jsc.sc(), []

    def get_input_rows_by_stage() -> dict[int, int]:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_input_rows_by_stage(), default=-1)
    yield counts
    counts += [
        row_count
        for stage_id, row_count in get_input_rows_by_stage().items()
        if stage_id > last_stage_id
    ]


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, ignoring row order: floats within a tolerance, all other types exactly."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        [expected[field.name].cast(field.type) for field in actual.schema],
        names=actual.column_names,
    )
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the sorted rows equal ``expected``, comparing floats within a tolerance."""
    approx_rows = [
        tuple(
            approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
    assert collect_sorted_rows(df) == approx_rows


def make_harvest_row(
    code: int,
    year: int = 2020,
    crop: str = "Soja",
    name: str = "P",
    **measures: float | None,
) -> tuple:
    """Build a ``make_star`` row. The measures ``planted``, ``ha`` (harvested), ``t`` and ``value`` default to null."""
    return (code, name, crop, year, *map(measures.get, ("planted", "ha", "t", "value")))


def with_orphan_facts(star: Star, *keys_and_tonnes: tuple) -> Star:
    """Return a copy of the star schema with extra facts, each given as (place key, crop key, year key, tonnes)."""
    orphan_rows = [
        (*keys, None, None, tonnes, None, None, None)
        for *keys, tonnes in keys_and_tonnes
    ]
    return replace(
        star,
        facts=star.facts.union(make_df(star.spark, FACT_PRODUCTION.ddl, orphan_rows)),
    )
