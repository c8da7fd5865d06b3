"""Cast staging tables, whose columns are all strings, to the warehouse schema.

Staging as strings makes type conversion explicit: an empty field becomes null rather than zero, and a malformed
value becomes null rather than failing the load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif

from cropstar.functions.parsing import (
    staged_amount,
    staged_date,
    staged_flag,
    staged_integer,
)
from cropstar.operators.star import Star
from cropstar.schema import AMOUNT_TYPE, Field, Table

_SMALLINT_COLUMNS = ("ano", "decada")
_NULL_IF_EMPTY = ("uf", "regiao")
_PARSERS = {
    "bigint": staged_integer,
    AMOUNT_TYPE: staged_amount,
    "boolean": staged_flag,
    "date": staged_date,
}


def _cast_field(field: Field) -> Column:
    text = col(field.name)
    if field.name in _SMALLINT_COLUMNS:
        return staged_integer(text, "smallint").cast(field.type)
    if field.name in _NULL_IF_EMPTY:
        return nullif(text, lit(""))
    return text if field.type == "string" else _PARSERS[field.type](text)


def build_cast_columns(table: Table) -> list[Column]:
    """Build the expressions that cast a table's staged string columns to their target types."""
    return [_cast_field(field).alias(field.name) for field in table.fields]


def cast_staging(staged_df: DataFrame, table: Table) -> DataFrame:
    """Cast a staging table to its target schema, without dropping rows or recomputing values."""
    return staged_df.select(*build_cast_columns(table))


def cast_delivery(staged: Star) -> Star:
    """Cast all four staging tables."""
    return Star.of(lambda table: cast_staging(staged[table], table))
