"""Harvest history partitioned by crop and year, where re-downloaded partitions are overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5

from cropstar.schema import AMOUNT_TYPE, AREA_FLAG, FACT_VALUES, LOST_AREA, MEASURES

_COLUMNS = ("cod_municipio", "uf", "produto", "ano", *FACT_VALUES)
_DDL = (
    "cod_municipio bigint, uf string, produto string, "
    + "".join(f"{name} {AMOUNT_TYPE}, " for name in (*MEASURES, LOST_AREA))
    + f"{AREA_FLAG} boolean, origin string, crop_key string, ano int"
)


def replace_slices(harvests: DataFrame, folder: str, origin: str) -> None:
    """Overwrite the crop and year partitions present in ``harvests``, leaving all others untouched.

    The write is idempotent because it doesn't depend on existing data, so an interrupted call is safe to retry.
    """
    # Partition by hash, since a crop name may be empty, too long for a folder or differ from another only in case.
    df = harvests.select(
        *_COLUMNS, lit(origin).alias("origin"), md5("produto").alias("crop_key")
    )
    (
        df.hint("rebalance", "crop_key", "ano")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(folder, mode="overwrite", partitionBy=["crop_key", "ano"])
    )


def read_history(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    """Read the stored harvests with their ``origin``. If ``product`` is given, only its partitions are scanned."""
    history = spark.read.schema(_DDL).parquet(folder)
    if product is not None:
        history = history.filter(col("crop_key") == md5(lit(product)))
    return history.select(*_COLUMNS, "origin")
