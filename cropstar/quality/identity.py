"""Entity resolution for municipalities across name and code changes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from cropstar.functions.geography import CODES_PER_STATE, derive_state, state_code
from cropstar.functions.text import comparable_name
from cropstar.operators.cleaning import usable_records
from cropstar.operators.skew import salted_join
from cropstar.quality.succession import match_successors_by_planted_area
from cropstar.schema import PLANTED_AREA
from cropstar.storage import materialize

_BLOCKING_KEY = ["block", "name_key"]
_ALIAS_KEY = ["cod_municipio", "name_key"]


def build_name_history(cells: DataFrame) -> DataFrame:
    """Build a versioned name history per code, with the first and last year each version was observed."""
    code_window = Window.partitionBy("cod_local")
    ordered_window = code_window.orderBy("ano")
    name_changed = ~col("municipio").eqNullSafe(lag("municipio").over(ordered_window))
    return (
        cells.groupBy("cod_local", "ano")
        .agg(F.max("municipio").alias("municipio"))
        .withColumn("renamed", name_changed)
        .withColumn("version", count_if("renamed").over(ordered_window).cast("int"))
        .groupBy("cod_local", "version", "municipio")
        .agg(F.min("ano").alias("from_year"), F.max("ano").alias("to_year"))
        .withColumn("is_current", col("version") == F.max("version").over(code_window))
    )


def _is_municipality_code() -> Column:
    return derive_state(col("cod_municipio")).isNotNull()


def _build_alias_periods(records: DataFrame | None, harvests: DataFrame) -> DataFrame:
    """Return the year range and row count of each (code, name) pair across both sources."""
    observations = harvests.select(
        "cod_municipio", "municipio", "ano", _is_municipality_code().alias("stored")
    )
    if records is not None:
        observations = observations.union(
            usable_records(records).select("cod_local", "municipio", "ano", lit(False))
        )
    return (
        observations.filter(col("municipio").isNotNull())
        .groupBy("cod_municipio", "municipio")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            count("*").alias("n_rows"),
            F.max("stored").alias("stored"),
        )
        .withColumn("name_key", comparable_name(col("municipio")))
    )


def _year_range_aggs() -> list[Column]:
    """Return aggregate expressions for the overall year range of a group of periods."""
    return [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]


def _with_blocking_keys(aliases: DataFrame) -> DataFrame:
    """Explode each named code into two blocking keys for matching: its state and its last five digits."""
    code = col("cod_municipio")
    # Encode the state as its lowest code, so it cannot collide with a five-digit suffix.
    blocking_keys = array(state_code(code) * CODES_PER_STATE, code % CODES_PER_STATE)
    return aliases.filter(
        (col("name_key") != "") & (code >= CODES_PER_STATE)
    ).withColumn("block", explode(blocking_keys))


def _resolve_unambiguous_links(
    links: DataFrame, key_columns: list[str], output_column: str
) -> DataFrame:
    """Return the keys that have exactly one distinct ``target``, with that target as ``output_column``."""
    targets = links.groupBy(*key_columns).agg(
        F.min("target").alias(output_column), F.max("target").alias("other")
    )
    return targets.filter(col(output_column) == col("other")).drop("other")


def _resolve_mistyped_codes(periods: DataFrame, min_row_share: float) -> DataFrame:
    """Map each alias whose code has no harvests to the dominant stored code of the same name (``meant``), if any."""
    aliases = periods.groupBy(*_ALIAS_KEY).agg(
        *_year_range_aggs(),
        F.sum("n_rows").alias("n_rows"),
        F.max("stored").alias("stored")
    )
    candidates = materialize(_with_blocking_keys(aliases), "blocks")
    dominant = col("leader")
    dominant_aliases = (
        candidates.groupBy(*_BLOCKING_KEY)
        .agg(
            F.max(
                struct("n_rows", "cod_municipio", "first_year", "last_year", "stored")
            ).alias("leader"),
            F.sum("n_rows").alias("block_rows"),
        )
        .filter(
            dominant.stored & (dominant.n_rows >= col("block_rows") * min_row_share)
        )
    )
    unknown_aliases = candidates.join(
        periods.filter("stored"), "cod_municipio", "left_anti"
    )
    mistyped_aliases = salted_join(
        unknown_aliases, dominant_aliases, _BLOCKING_KEY, ["cod_municipio"]
    ).filter(
        (col("first_year") >= dominant.first_year)
        & (col("last_year") <= dominant.last_year)
    )
    return _resolve_unambiguous_links(
        mistyped_aliases.withColumn("target", dominant.cod_municipio),
        _ALIAS_KEY,
        "meant",
    )


def _match_successors_by_name(candidates: DataFrame) -> DataFrame:
    """Within each block, link a code that ends to the ``successor`` that starts next, if both are unambiguous."""
    end_event = struct(col("last_year").alias("year"), lit(True).alias("ends"))
    start_event = struct(col("first_year").alias("year"), lit(False).alias("ends"))
    unique_code = when(
        F.min("cod_municipio") == F.max("cod_municipio"), F.min("cod_municipio")
    )
    events = candidates.select(
        *_BLOCKING_KEY, "cod_municipio", inline(array(start_event, end_event))
    )
    events = events.groupBy(*_BLOCKING_KEY, "year", "ends").agg(
        unique_code.alias("cod_municipio")
    )
    event_window = Window.partitionBy(*_BLOCKING_KEY).orderBy("year", "ends")
    transitions = events.withColumn(
        "target", lead(when(~col("ends"), col("cod_municipio"))).over(event_window)
    )
    return _resolve_unambiguous_links(
        transitions.filter("ends").dropna(), ["cod_municipio"], "successor"
    )


def _resolve_final_successors(links: DataFrame) -> DataFrame:
    """Resolve each code to its final successor by pointer jumping, doubling the hops covered per iteration.

    A successor always starts after its predecessor ends, so the chains are acyclic.
    """
    while True:
        links = materialize(links, "successors")
        next_links = links.select(
            col("cod_municipio").alias("successor"), col("successor").alias("onward")
        )
        hops = links.join(next_links, "successor", "left")
        if hops.filter(col("onward").isNotNull()).isEmpty():
            return links
        links = hops.select(
            "cod_municipio", coalesce("onward", "successor").alias("successor")
        )


def link_municipalities(
    records: DataFrame | None, *harvests: DataFrame, min_row_share: float = 0.9
) -> DataFrame:
    """Map each code and name in the downloaded ``records`` and typed ``harvests`` to its current municipality.

    Join on ``cod_municipio`` and ``municipio``, then group by ``place_code``, to get a continuous history per
    municipality. The ``link`` column holds the match type:

    - ``current``: the municipality's current code and name.
    - ``renamed``: another name for the current code.
    - ``recoded``: the code was retired, and its successor matches by name or by planted area.
    - ``mistyped``: the code has no harvests, and a same-name code that does has at least ``min_row_share`` of their rows.
    - ``unresolved``: the code belongs to no state and has no such match, so ``place_code`` is null.

    Names match only within a state, or across states if the codes share their last five digits. Same-name
    municipalities with overlapping years are not linked, and neither are ambiguous matches.
    """
    columns = ("cod_municipio", "municipio", "produto", "ano", PLANTED_AREA)
    harvests = reduce(DataFrame.union, (df.select(*columns) for df in harvests))
    periods = materialize(_build_alias_periods(records, harvests), "spells")
    periods = materialize(
        periods.join(
            _resolve_mistyped_codes(periods, min_row_share), _ALIAS_KEY, "left"
        ),
        "judged-spells",
    )
    valid_periods = periods.filter(col("meant").isNull() & _is_municipality_code())
    latest_name = F.max(struct("last_year", "n_rows", "municipio")).municipio
    code_periods = materialize(
        valid_periods.groupBy("cod_municipio").agg(
            *_year_range_aggs(), latest_name.alias("place_name")
        ),
        "lives",
    )
    aliases = valid_periods.select(*_ALIAS_KEY).join(code_periods, "cod_municipio")
    name_matches = materialize(
        _match_successors_by_name(_with_blocking_keys(aliases)), "successors"
    )
    successors = _resolve_final_successors(
        name_matches.union(
            match_successors_by_planted_area(harvests, code_periods, name_matches)
        )
    )
    link_type = (
        when(col("meant").isNotNull(), "mistyped")
        .when(~_is_municipality_code(), "unresolved")
        .when(col("successor").isNotNull(), "recoded")
        .when(col("municipio") == col("place_name"), "current")
        .otherwise("renamed")
    )
    return (
        periods.withColumn(
            "true_code",
            coalesce("meant", when(_is_municipality_code(), col("cod_municipio"))),
        )
        .join(
            successors.withColumnRenamed("cod_municipio", "true_code"),
            "true_code",
            "left",
        )
        .withColumn("place_code", coalesce("successor", "true_code"))
        .join(
            code_periods.select(col("cod_municipio").alias("place_code"), "place_name"),
            "place_code",
            "left",
        )
        .withColumn("link", link_type)
        .select(
            "cod_municipio",
            "municipio",
            "first_year",
            "last_year",
            "n_rows",
            "place_code",
            "place_name",
            "link",
        )
    )
