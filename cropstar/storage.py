"""Scratch tables in the cluster's shared folder, and small-file I/O on any Hadoop file system."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from cropstar.errors import CropstarError

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode. It is deleted when the interpreter exits."""
    return tempfile.TemporaryDirectory(prefix="cropstar-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise CropstarError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{_get_local_scratch_root().name}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends or, outside one, until the application does.
    """
    folder = f"{_get_scratch_root(spark).rstrip('/')}/cropstar-{label}-{uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in a long-running stream."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            delete_owned_folder(spark, folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and supports column pruning. It also gives the
    planner accurate size statistics, so the result is broadcast in joins exactly when it is small.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_measured(
    df: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and return it with the values of ``aggregates`` over its rows."""
    materialized_df = materialize(df, label)
    return materialized_df, list(materialized_df.agg(*aggregates).collect()[0])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def list_committed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    )


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
