"""Corpus tables, each stored in a data directory as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and select the columns listed for it in ``COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        *COLUMNS[table_name]
    )
