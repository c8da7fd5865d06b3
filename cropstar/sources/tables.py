"""Read and write a folder of Parquet tables, each a file or folder named ``<table>.parquet``.

Schemas are declared explicitly, so opening a table does not trigger a Spark job for schema inference.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cropstar.operators.star import Star
from cropstar.schema import AMOUNT_TYPE, MEASURES, STAR_TABLES
from cropstar.session import run_in_parallel
from cropstar.sources.downloads import RestoredFolder
from cropstar.storage import create_scratch_folder

SCHEMAS = {
    "raw_extracts": "src_file string, fetched_at timestamp, body string",
    "observations": (
        "src_file string, src_pos bigint, cod_local string, nome_local string, variavel string, "
        "ano string, produto string, v string, fetched_at timestamp"
    ),
    "control_totals": "cod_municipio bigint, ano int, publicado_t decimal(18,2), publicado_em date",
    "access_grants": "usuario string, uf string",
    "early_harvests": (
        "row_id bigint, cod_municipio bigint, municipio string, produto string, ano int, "
        + ", ".join(f"{measure} {AMOUNT_TYPE}" for measure in MEASURES)
    ),
    **{table.name: table.ddl for table in STAR_TABLES},
    **{f"stg_{table.name}": table.text_ddl for table in STAR_TABLES},
}
# By default a stream ignores files a week older than its newest file, but late-arriving files must be processed.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the tables declared in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet table as a stream that picks up every new file, regardless of its age."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the untyped long-format records with their fetch timestamps."""
    return read_table(spark, folder, "observations")


def stream_observations(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the long-format records as a stream."""
    # A glob pattern lets the path match either a single file or a folder.
    return stream_parquet(
        spark,
        f"{folder}/{{observations.parquet}}",
        SCHEMAS["observations"],
        files_per_batch,
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the download archive: one row per file, with its name, fetch timestamp and contents."""
    return read_table(spark, folder, "raw_extracts")


def restore_downloads(spark: SparkSession, folder: str) -> RestoredFolder:
    """Restore the archived downloads into a new scratch folder."""
    return RestoredFolder(
        create_scratch_folder(spark, "downloads"), read_archive(spark, folder)
    ).restore()


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the typed star schema tables."""
    return Star.of(lambda table: read_table(spark, folder, table.name))


def read_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts inner-joined to all three dimensions, with the columns of all four tables."""
    return read_star(spark, folder).flat()


def read_staged_star(spark: SparkSession, folder: str) -> Star:
    """Read the staged delivery: the four star schema tables with string columns."""
    return Star.of(lambda table: read_table(spark, folder, f"stg_{table.name}"))


def write_star(star: Star, folder: str) -> None:
    """Overwrite the four star schema tables, using the layout that ``read_star`` expects."""
    writes = (
        partial(
            star[table].write.parquet,
            f"{folder}/{table.name}.parquet",
            mode="overwrite",
        )
        for table in STAR_TABLES
    )
    run_in_parallel(star.spark, writes)
