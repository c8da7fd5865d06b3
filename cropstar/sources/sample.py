"""Generate synthetic long-format panel data for trying out and load testing the jobs without real downloads.

Every random value is a hash of the row key and a seed, so rows are generated in parallel and are
deterministic regardless of partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    get,
    lit,
    map_from_arrays,
    posexplode,
    rint,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cropstar.functions.geography import CODES_PER_STATE, derive_state
from cropstar.operators.cleaning import VARIABLES
from cropstar.schema import (
    HARVEST_KEY,
    HARVESTED_AREA,
    PLANTED_AREA,
    RECORD_KEY,
    TONNES,
    PRODUCTION_VALUE,
)

# The sample's states (MT, PR, RS, GO, MS, BA), crops, years and missing-value markers.
SAMPLE_STATES = [51, 41, 43, 52, 50, 29]
SAMPLE_CROPS = ["Soja (em grão)", "Milho (em grão)", "Trigo (em grão)"]
SAMPLE_YEARS = range(2018, 2024)
SAMPLE_MARKERS = ["-", "..", "..."]

# The fraction of harvests to omit, and the sampling ranges for the rest.
FALLOW_FRACTION = 0.25
PLANTED_HECTARES_RANGE = (500, 90_000)
HARVESTED_FRACTION_RANGE = (0.88, 1.0)
TONNES_PER_HECTARE_RANGE = (2.2, 4.0)
VALUE_PER_TONNE_RANGE = (1.1, 2.4)


def _uniform(
    key_cols: Sequence[str], seed: int, salt: str, low: float = 0.0, high: float = 1.0
) -> Column:
    top_53_bits = shiftrightunsigned(xxhash64(lit(seed), lit(salt), *key_cols), 11)
    return top_53_bits / 2.0**53 * (high - low) + low


def generate_sample_places(spark: SparkSession, n_places: int = 60) -> DataFrame:
    """Generate synthetic municipalities (``cod_municipio``, ``municipio``), assigned round-robin to six states."""
    n_states = len(SAMPLE_STATES)
    if n_places > n_states * (CODES_PER_STATE - 1):
        raise ValueError(
            f"{n_states} states have no codes for {n_places} municipalities."
        )
    index = col("id")
    state = get(lit(SAMPLE_STATES), (index % n_states).cast("int"))
    return spark.range(n_places).select(
        (state * CODES_PER_STATE + floor(index / n_states) + 1).alias("cod_municipio"),
        format_string("Município %02d", index + 1).alias("municipio"),
    )


def generate_sample_records(
    places_df: DataFrame, years: Sequence[int] = SAMPLE_YEARS, seed: int = 42
) -> DataFrame:
    """Generate realistic records with four correlated measures per place, crop and year.

    Place codes must be unique. Each place and year gets its own source file name.
    """

    def draw_uniform(salt: str, *bounds: float) -> Column:
        return _uniform(HARVEST_KEY, seed, salt, *bounds)

    amounts = {
        PLANTED_AREA: floor(draw_uniform(PLANTED_AREA, *PLANTED_HECTARES_RANGE)).cast(
            "double"
        )
    }
    amounts[HARVESTED_AREA] = amounts[PLANTED_AREA] * draw_uniform(
        HARVESTED_AREA, *HARVESTED_FRACTION_RANGE
    )
    amounts[TONNES] = amounts[HARVESTED_AREA] * draw_uniform(
        TONNES, *TONNES_PER_HECTARE_RANGE
    )
    amounts[PRODUCTION_VALUE] = amounts[TONNES] * draw_uniform(
        PRODUCTION_VALUE, *VALUE_PER_TONNE_RANGE
    )
    amounts_by_variable = map_from_arrays(
        lit(list(VARIABLES)), array(*(amounts[m] for m in VARIABLES.values()))
    )
    place_code = col("cod_municipio")
    return (
        places_df.withColumn("ano", explode(lit(list(years))))
        .select("*", posexplode(lit(SAMPLE_CROPS)).alias("crop_index", "produto"))
        .filter(draw_uniform("fallow") >= FALLOW_FRACTION)
        .select(
            "*",
            posexplode(amounts_by_variable).alias("figure_index", "variavel", "amount"),
        )
        .select(
            concat(
                concat_ws("_", lit("sample"), place_code, "ano"), lit(".json")
            ).alias("src_file"),
            (col("crop_index") * len(VARIABLES) + col("figure_index") + 1)
            .cast("bigint")
            .alias("src_pos"),
            place_code.cast("string").alias("cod_local"),
            concat_ws(" - ", "municipio", derive_state(place_code)).alias("nome_local"),
            "variavel",
            col("ano").cast("string"),
            "produto",
            rint("amount").cast("bigint").cast("string").alias("v"),
        )
    )


def inject_markers_and_duplicates(
    df: DataFrame,
    marker_rate: float = 0.03,
    duplicate_rate: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Replace a fraction of the values with missing-value markers, and duplicate a fraction of the records."""
    marker_index = _uniform(RECORD_KEY, seed, "choice", 0, len(SAMPLE_MARKERS)).cast(
        "int"
    )
    marker = when(
        _uniform(RECORD_KEY, seed, "marker") < marker_rate,
        get(lit(SAMPLE_MARKERS), marker_index),
    )
    n_copies = when(_uniform(RECORD_KEY, seed, "repeat") < duplicate_rate, 2).otherwise(
        1
    )
    marked_df = df.withColumn("v", coalesce(marker, "v"))
    return marked_df.withColumn("_copy", explode(sequence(lit(1), n_copies))).drop(
        "_copy"
    )
