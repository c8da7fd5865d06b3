"""Record linkage by planted area for recoded municipalities whose name also changed or is ambiguous.

Planted areas vary far less from year to year within a municipality than they do between municipalities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    levenshtein,
    log1p,
    min_by,
    sequence,
    struct,
)

from cropstar.functions.geography import state_code
from cropstar.functions.text import comparable_name
from cropstar.schema import PLANTED_AREA

# Number of years searched at either end of a code's lifespan, and the maximum gap in years between two codes.
_EDGE_YEARS, _SKIPPED_YEARS = 3, 1
# Typical year-over-year change in log area, and the width of the log-area buckets used for blocking.
_DRIFT, _BAND = 0.2, 0.5
# Match weights (same area, discontinued crop, similar name) and the match threshold, all in log odds.
_SAME_AREA = 1.6
_CROP_GIVEN_UP = -1.5
_SIMILAR_NAME = 6.0
_CONVINCING = 2.0


def _get_boundary_log_areas(
    harvests: DataFrame, codes: DataFrame, boundary_col: str
) -> DataFrame:
    """Return the log planted ``area`` per code and crop for the year closest to ``boundary_col``."""
    distance = F.abs(col("ano").cast("bigint") - col(boundary_col))
    near_boundary = (
        harvests.filter(col(PLANTED_AREA) > 0)
        .join(codes, "cod_municipio")
        .filter(distance < _EDGE_YEARS)
    )
    name = comparable_name(col("place_name")).alias("name")
    log_areas = near_boundary.groupBy(
        "cod_municipio", "state", col(boundary_col).alias("year"), name, "produto"
    ).agg(log1p(min_by(PLANTED_AREA, struct(distance, PLANTED_AREA))).alias("area"))
    return log_areas.withColumn("band", floor(col("area") / _BAND))


def match_successors_by_planted_area(
    harvests: DataFrame, lifespans: DataFrame, links: DataFrame
) -> DataFrame:
    """Find additional (cod_municipio, successor) pairs among the codes in ``lifespans`` not resolved by ``links``.

    Only states with a known code change are searched, and candidates must have a similar planted area for some crop
    in nearby years. A pair is linked if its score meets the threshold and each code is the other's unique best match.
    """
    state = state_code(col("cod_municipio")).alias("state")
    lifespans = lifespans.select("*", state).join(
        links.select(state).distinct(), "state", "left_semi"
    )
    old_areas = _get_boundary_log_areas(
        harvests, lifespans.join(links, "cod_municipio", "left_anti"), "last_year"
    )
    successors = links.select(col("successor").alias("cod_municipio"))
    new_areas = _get_boundary_log_areas(
        harvests, lifespans.join(successors, "cod_municipio", "left_anti"), "first_year"
    )

    old_areas = old_areas.withColumn(
        "crops", count("*").over(Window.partitionBy("cod_municipio"))
    )
    old_areas = old_areas.withColumn(
        "year", explode(sequence(col("year") + 1, col("year") + 1 + _SKIPPED_YEARS))
    )
    old_areas = old_areas.withColumn(
        "band", explode(sequence(col("band") - 1, col("band") + 1))
    )
    new_areas = new_areas.withColumnsRenamed(
        {"cod_municipio": "successor", "name": "new_name", "area": "new_area"}
    )

    name, new_name = col("name"), col("new_name")
    is_similar_name = (
        (levenshtein(name, new_name, 2) >= 0)
        | name.startswith(new_name)
        | new_name.startswith(name)
    )
    log_odds = F.sum(_SAME_AREA - ((col("area") - col("new_area")) / _DRIFT) ** 2 / 2)
    log_odds += _CROP_GIVEN_UP * (
        col("crops") - count("*")
    ) + _SIMILAR_NAME * is_similar_name.cast("int")
    pairs = old_areas.join(new_areas, ["state", "year", "produto", "band"])
    pairs = pairs.groupBy("cod_municipio", "successor", name, new_name, "crops").agg(
        F.round(log_odds, 6).alias("odds")
    )
    ranks = [
        count("*").over(Window.partitionBy(side).orderBy(desc("odds")))
        for side in links.columns
    ]
    ranked_pairs = pairs.filter(col("odds") >= _CONVINCING).withColumn(
        "as_good", greatest(*ranks)
    )
    return ranked_pairs.filter("as_good = 1").select(*links.columns)
