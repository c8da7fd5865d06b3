"""Build dimension and fact tables from cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    make_date,
    pmod,
    row_number,
    struct,
    try_subtract,
    when,
)

from cropstar.errors import NoDataError
from cropstar.functions.geography import derive_region
from cropstar.operators.ordering import add_row_number, global_window
from cropstar.schema import FACT_KEY, FACT_PRODUCTION
from cropstar.storage import materialize

CROP_GROUP = "Grãos"


def describe_places(cells: DataFrame) -> DataFrame:
    """Return one row per place code, using the name from its latest year so renamed places are not duplicated."""
    return (
        cells.groupBy(col("cod_local").alias("cod_municipio"), "uf")
        .agg(F.max(struct("ano", "municipio")).municipio.alias("municipio"))
        .select(
            "cod_municipio", "municipio", "uf", derive_region(col("uf")).alias("regiao")
        )
    )


def describe_crops(cells: DataFrame, group: str = CROP_GROUP) -> DataFrame:
    """Return one row per crop. Names are matched exactly."""
    return cells.select("produto").distinct().withColumn("grupo", lit(group))


def describe_years(cells: DataFrame) -> DataFrame:
    """Return one row per observed year, with its decade and year-end date."""
    year = col("ano")
    years = cells.select("ano").distinct()
    return years.select(
        "ano",
        try_subtract(year, pmod(year, lit(10))).alias("decada"),
        when(year.between(1, 9999), make_date(year, lit(12), lit(31))).alias(
            "data_referencia"
        ),
    )


def _add_row_number_small_table(
    df: DataFrame, order: str, output_col: str
) -> DataFrame:
    return df.select(
        row_number()
        .over(global_window().orderBy(order))
        .cast("bigint")
        .alias(output_col),
        "*",
    )


def place_dimension(cells: DataFrame) -> DataFrame:
    """Build ``dim_municipio``, with surrogate keys 1 to n ordered by place code."""
    return add_row_number(describe_places(cells), "cod_municipio", "sk_municipio")


def crop_dimension(cells: DataFrame, group: str = CROP_GROUP) -> DataFrame:
    """Build ``dim_produto``, with surrogate keys 1 to n in code-point order of the crop name."""
    return _add_row_number_small_table(
        describe_crops(cells, group), "produto", "sk_produto"
    )


def build_validated_crop_dimension(
    cells: DataFrame, group: str = CROP_GROUP
) -> DataFrame:
    """Build and materialize ``crop_dimension``. Raise ``NoDataError`` if it is empty."""
    crops = materialize(crop_dimension(cells, group), "crops")
    if crops.isEmpty():
        raise NoDataError("No crop has a cell with a known measure.")
    return crops


def year_dimension(cells: DataFrame) -> DataFrame:
    """Build ``dim_tempo``, with surrogate keys 1 to n ordered by year."""
    return _add_row_number_small_table(describe_years(cells), "ano", "sk_tempo")


def build_facts(
    cells: DataFrame, places: DataFrame, crops: DataFrame, years: DataFrame
) -> DataFrame:
    """Build one fact row per cell. Dimensions must be unique by natural key; failed lookups give null keys."""
    return (
        cells.join(years.select("sk_tempo", "ano"), "ano", "left")
        .join(crops.select("sk_produto", "produto"), "produto", "left")
        .join(
            places.select("sk_municipio", col("cod_municipio").alias("cod_local")),
            "cod_local",
            "left",
        )
        .select(*FACT_PRODUCTION.columns)
    )


def unresolved_keys(facts: DataFrame) -> DataFrame:
    """Return a single row with the count ``n`` of facts where any of the three surrogate keys is null."""
    missing_place, missing_crop, missing_year = (col(key).isNull() for key in FACT_KEY)
    return facts.agg(count_if(missing_place | missing_crop | missing_year).alias("n"))
