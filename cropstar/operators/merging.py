"""Change detection for upserting newly downloaded cells into a star schema. Existing keys never change."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftright, struct, when

from cropstar.errors import IntegrityError
from cropstar.operators.modelling import (
    build_facts,
    describe_crops,
    describe_places,
    describe_years,
)
from cropstar.operators.ordering import add_row_number
from cropstar.operators.star import Star
from cropstar.schema import (
    DIM_CROP,
    DIMENSIONS,
    FACT_KEY,
    FACT_PRODUCTION,
    MEASURES,
    DIM_PLACE,
    DIM_YEAR,
    Table,
)
from cropstar.session import run_in_parallel
from cropstar.storage import materialize

_NATURAL_KEYS = {DIM_PLACE: "cod_municipio", DIM_CROP: "produto", DIM_YEAR: "ano"}
_DIMENSION_ATTRIBUTE_BUILDERS = {
    DIM_PLACE: describe_places,
    DIM_CROP: describe_crops,
    DIM_YEAR: describe_years,
}
_BLOCK_BITS = 48
_NEW_KEY_RANGE_SIZE = 2**40


def find_unused_key_range(*tables: DataFrame) -> range:
    """Find a large range of positive surrogate keys unused by any of the tables, normally just above the maximum.

    Include the fact table so that new keys cannot match orphan facts. Keys are aggregated into a bounded number of
    blocks and the first large enough gap is used, so an outlier key near the bigint limit is harmless.
    """
    key_dfs = (
        df.select(explode(array(*(set(FACT_KEY) & set(df.columns)))).alias("key"))
        for df in tables
    )
    blocks = (
        reduce(DataFrame.union, key_dfs)
        .filter("key > 0")
        .groupBy(shiftright("key", _BLOCK_BITS))
    )
    bounds = [
        bound
        for _, *min_max in sorted(blocks.agg(F.min("key"), F.max("key")).collect())
        for bound in min_max
    ]
    for last_used, next_used in zip([0, *bounds[1::2]], [*bounds[::2], 2**63]):
        if next_used - last_used > _NEW_KEY_RANGE_SIZE:
            return range(last_used + 1, last_used + 1 + _NEW_KEY_RANGE_SIZE)
    raise IntegrityError(
        "The surrogate keys are spread so evenly that no run of them is free."
    )


def collect_year_keys(df: DataFrame) -> list[int]:
    """Collect the few distinct ``sk_tempo`` values, for use as literals in fact table partition pruning."""
    return [row.sk_tempo for row in df.select("sk_tempo").distinct().collect()]


def _get_current_rows(dimension: DataFrame, table: Table) -> DataFrame:
    """Return the row with the highest surrogate key for each natural key. New data references this row."""
    latest_df = dimension.groupBy(_NATURAL_KEYS[table]).agg(
        F.max(struct(*table.columns)).alias("row")
    )
    return latest_df.select("row.*")


def detect_place_changes(
    existing_df: DataFrame, incoming_df: DataFrame, new_keys: range
) -> DataFrame:
    """Return the incoming places with their ``sk_municipio`` and ``action``: inserted, updated or unchanged.

    New place codes are assigned surrogate keys from the start of ``new_keys``.
    """
    attributes = struct("municipio", "uf", "regiao")
    current_df = _get_current_rows(existing_df, DIM_PLACE).select(
        "cod_municipio", "sk_municipio", attributes.alias("was")
    )
    joined_df = materialize(
        incoming_df.join(current_df, "cod_municipio", "left"), "matched-places"
    )
    is_new = col("sk_municipio").isNull()
    new_df = add_row_number(
        joined_df.filter(is_new).drop("sk_municipio"),
        "cod_municipio",
        "sk_municipio",
        new_keys[0] - 1,
    )
    action = (
        when(col("was").isNull(), "inserted")
        .when(attributes == col("was"), "unchanged")
        .otherwise("updated")
    )
    return (
        joined_df.filter(~is_new)
        .unionByName(new_df)
        .select(*DIM_PLACE.columns, action.alias("action"))
    )


def extend_dimensions(star: Star, cells: DataFrame, new_keys: range) -> Star:
    """Append dimension rows for new places, crops and years in ``cells``, keyed from the start of ``new_keys``."""

    def append_new_rows(table: Table) -> DataFrame:
        new_df = _DIMENSION_ATTRIBUTE_BUILDERS[table](cells).join(
            star[table], _NATURAL_KEYS[table], "left_anti"
        )
        keyed_df = add_row_number(
            new_df, _NATURAL_KEYS[table], table.key[0], new_keys[0] - 1
        )
        return star[table].unionByName(materialize(keyed_df, table.name))

    places, crops, years = run_in_parallel(
        star.spark, (partial(append_new_rows, table) for table in DIMENSIONS)
    )
    return replace(star, places=places, crops=crops, years=years)


def lookup_surrogate_keys(star: Star, cells: DataFrame) -> DataFrame:
    """Convert cells to facts using the current surrogate keys. An unmatched place, crop or year gets a null key."""
    return build_facts(
        cells, *(_get_current_rows(star[table], table) for table in DIMENSIONS)
    )


def detect_fact_changes(star: Star, cells: DataFrame) -> DataFrame:
    """Convert cells to facts, each with an ``action``. ``star`` must already contain their places, crops and years.

    A fact is inserted if it is new, updated if any of its four measures differs, and unchanged otherwise.
    """
    incoming_df = lookup_surrogate_keys(star, cells)
    existing_df = star.facts.select(*FACT_KEY, struct(*MEASURES).alias("was"))
    action = (
        when(col("was").isNull(), "inserted")
        .when(struct(*MEASURES) == col("was"), "unchanged")
        .otherwise("updated")
    )
    return incoming_df.join(existing_df, list(FACT_KEY), "left").select(
        *FACT_PRODUCTION.columns, action.alias("action")
    )
