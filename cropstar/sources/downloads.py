"""Read a folder of downloaded files into (``src_file``, ``body``) rows, and write such rows back to files.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and fail on names with a
colon. Tasks therefore list and read files through Arrow's file systems, and the listing is an ordinary DataFrame.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from cropstar.session import register_module_by_value
from cropstar.storage import qualify_path, make_folder, materialize_measured

register_module_by_value(__name__)

LISTING_DDL = "stored_name string, size bigint, src_file string"

_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_BATCH = 4 * 1024 * 1024
_NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class RestoredFolder:
    """A folder into which files from an ``archive`` (src_file, body) are restored.

    Archived file names are arbitrary, so each file is stored under the hash of its name. The original names are
    looked up in the archive.
    """

    path: str
    archive: DataFrame

    def __str__(self) -> str:
        return self.path

    @property
    def names(self) -> DataFrame:
        return self.archive.select(_stored_name(), "src_file")

    def restore(self, condition: Column | str = "true") -> "RestoredFolder":
        """Write the files matching ``condition``. Task retries are idempotent; read only after this returns."""
        spark = self.archive.sparkSession
        uri = to_arrow_uri(spark, make_folder(spark, self.path))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(uri)
            for batch in batches:
                for name, body in zip(batch["stored_name"], batch["body"]):
                    with file_system.open_output_stream(
                        f"{path}/{name.as_py()}"
                    ) as file:
                        file.write(body.as_buffer())
                yield batch.select(["stored_name"])

        selected_df = self.archive.filter(condition).select(_stored_name(), "body")
        selected_df.mapInArrow(write_files, "stored_name string").write.format(
            "noop"
        ).mode("append").save()
        return self


Inbox = str | RestoredFolder


def _stored_name() -> Column:
    return sha2("src_file", 224).alias("stored_name")


def to_arrow_uri(spark: SparkSession, folder: Inbox) -> str:
    """Convert a Spark folder path to an Arrow file system URI."""
    return quote(qualify_path(spark, str(folder)), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def iter_files(file_system: FileSystem, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file in a folder, non-recursively. Local folders are listed lazily."""
    if isinstance(file_system, LocalFileSystem):
        return (
            (entry.name, entry.stat().st_size)
            for entry in os.scandir(folder)
            if entry.is_file()
        )
    return (
        (info.base_name, info.size)
        for info in file_system.get_file_info(FileSelector(folder))
        if info.is_file
    )


def list_files(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Return one ``LISTING_DDL`` row per file, regardless of name or size. Every action re-lists the folder."""
    uri = to_arrow_uri(spark, inbox)

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_files(*FileSystem.from_uri(uri))
        while batch := list(islice(entries, _NAMES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), names=["stored_name", "size"])

    listing_df = spark.range(0, 1, numPartitions=1).mapInArrow(
        scan_folder, "stored_name string, size bigint"
    )
    if isinstance(inbox, RestoredFolder):
        return listing_df.hint("shuffle_hash").join(inbox.names, "stored_name")
    return listing_df.withColumn("src_file", col("stored_name"))


@dataclass(frozen=True)
class Listing:
    """The materialized output of ``list_files``, with its file count and total size in bytes."""

    rows: DataFrame
    n_files: int
    n_bytes: int

    @classmethod
    def of(cls, listing_df: DataFrame) -> "Listing":
        materialized_df, (n_files, n_bytes) = materialize_measured(
            listing_df, "listing", count("*"), F.sum("size")
        )
        return cls(materialized_df, n_files, n_bytes or 0)

    def read(self, inbox: Inbox, suffix: str = "") -> DataFrame:
        """Read the files, scaling the partition count with total size. Files without ``suffix`` get a null body."""
        spark = self.rows.sparkSession
        uri = to_arrow_uri(spark, inbox)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(uri)
            schema = pa.schema({"src_file": pa.string(), "body": pa.binary()})
            buffer = []
            buffered_bytes = 0
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                if entry["src_file"].endswith(suffix):
                    with file_system.open_input_file(
                        f"{path}/{entry['stored_name']}"
                    ) as file:
                        entry["body"] = file.read()
                buffer.append(entry)
                buffered_bytes += entry["size"]
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or len(buffer) == _NAMES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

        n_partitions = (
            spark.sparkContext.defaultParallelism + self.n_bytes // _BYTES_PER_TASK
        )
        df = self.rows.repartition(n_partitions, "src_file").mapInArrow(
            read_files, "src_file string, body binary"
        )
        return df.withColumn("body", col("body").cast("string"))
