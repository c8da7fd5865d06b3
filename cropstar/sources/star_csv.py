"""Read and write the star schema in its delivery format, UTF-8 CSV.

Each table is stored at ``<folder>/<table>.csv``, as a single file or a folder of Spark part files. Files have
a header, use RFC 4180 quoting, and encode nulls as empty fields and booleans as ``True`` or ``False``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, initcap, lit, nullif
from pyspark.sql.types import StructType

from cropstar.errors import RaggedCsvError
from cropstar.operators.star import Star
from cropstar.schema import DIMENSIONS, FACT_PRODUCTION, STAR_TABLES
from cropstar.session import run_in_parallel
from cropstar.sources.csv_records import get_field, parse_tables, with_fields_array
from cropstar.storage import materialize_measured

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_PRESERVE_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write one table as CSV, overwriting any existing output."""
    bool_cols = {
        column: initcap(col(column).cast("string"))
        for column, dtype in rows.dtypes
        if dtype == "boolean"
    }
    rows.withColumns(bool_cols).write.csv(
        f"{folder}/{name}.csv",
        mode="overwrite",
        **_CSV_OPTIONS,
        **_PRESERVE_TEXT_OPTIONS,
    )


def write_star_csv(star: Star, folder: str) -> None:
    """Write the four tables of a typed or staged star schema as CSV, overwriting any existing output."""
    run_in_parallel(
        star.spark,
        (partial(write_csv, star[table], folder, table.name) for table in STAR_TABLES),
    )


@dataclass(frozen=True)
class StagedCsv:
    """Materialized CSV ``records`` (see ``parse_tables``), with ragged record counts per (table, status)."""

    records: DataFrame
    ragged_counts: dict[tuple[str, str], int]

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, column_counts: Mapping[str, int]
    ) -> "StagedCsv":
        ragged_keys = [
            (name, status) for name in column_counts for status in ("short", "long")
        ]
        metrics = (
            count_if((col("status") == status) & (col("tabela") == name))
            for name, status in ragged_keys
        )
        records_df, counts = materialize_measured(
            parse_tables(spark, folder, column_counts), "csv", *metrics
        )
        return cls(
            records_df, {key: count for key, count in zip(ragged_keys, counts) if count}
        )

    @property
    def ragged(self) -> DataFrame:
        """The records with too few or too many fields, whose values could end up in the wrong columns."""
        return with_fields_array(self.records.filter(col("status") != "ok"))

    @property
    def star(self) -> Star:
        """The well-formed records as star schema tables with string columns."""
        return Star.of(lambda table: self.table(table.name, table.text_ddl))

    def table(self, name: str, schema: str) -> DataFrame:
        """Return one table's well-formed records, cast to ``schema`` by position. Empty fields become null."""
        columns = (
            nullif(get_field(position), lit("")).cast(field.dataType).alias(field.name)
            for position, field in enumerate(StructType.fromDDL(schema))
        )
        return self.records.filter(
            (col("tabela") == name) & (col("status") == "ok")
        ).select(*columns)

    def checked(self) -> "StagedCsv":
        """Raise ``RaggedCsvError`` if any record has the wrong number of fields; otherwise return ``self``."""
        for (name, status), count in self.ragged_counts.items():
            raise RaggedCsvError(f"{count} records of {name}.csv are too {status}.")
        return self


def stage_delivery(spark: SparkSession, folder: str) -> StagedCsv:
    """Stage the four tables of an unvalidated delivery, parsing them only once."""
    return StagedCsv.read(
        spark, folder, {table.name: len(table.fields) for table in STAR_TABLES}
    )


def read_csv(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read one well-formed CSV table, mapping columns by position. Empty fields become null."""
    return (
        StagedCsv.read(spark, folder, {name: len(StructType.fromDDL(schema))})
        .checked()
        .table(name, schema)
    )


def read_facts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table, failing on malformed rows. It has no text columns, so Spark's reader can split by line."""
    return spark.read.csv(
        f"{folder}/{FACT_PRODUCTION.name}.csv",
        FACT_PRODUCTION.ddl,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_star_csv(spark: SparkSession, folder: str) -> Star:
    """Read a typed star schema from well-formed CSV files."""
    staged = StagedCsv.read(
        spark, folder, {table.name: len(table.fields) for table in DIMENSIONS}
    ).checked()
    return Star(
        *(staged.table(table.name, table.ddl) for table in DIMENSIONS),
        read_facts_csv(spark, folder),
    )


def read_flat_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read and denormalize a valid star schema. Names are never null, so empty name fields become empty strings."""
    return (
        read_star_csv(spark, folder).flat().fillna("", ["municipio", "uf", "produto"])
    )
