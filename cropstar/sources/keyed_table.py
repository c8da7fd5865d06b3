"""A merge-on-read Parquet table whose upsert cost is proportional to the number of changed rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cropstar.operators.spreading import (
    Spread,
    range_partition,
    estimate_num_partitions,
)
from cropstar.sources.key_ranges import build_key_range_filter
from cropstar.storage import (
    list_committed_outputs,
    materialize,
    delete_owned_folder,
    scratch_scope,
)

# Parquet skips data at page granularity, so a single-key lookup reads at least one page.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "parquet.page.row.count.limit": 500,
}


class _VersionFolder(NamedTuple):
    """A subfolder holding either a version's ``changes`` or a full ``snapshot`` of the table as of that version."""

    version: int
    kind: str = "changes"


class KeyedTable:
    """A table where each upsert writes a versioned subfolder and reads return the latest row for each key.

    A version becomes visible once its write commits, and rewriting it overwrites it. Using the micro-batch id
    as the version therefore ensures that a batch replayed after a restart is neither lost nor duplicated.

    ``clustered_by`` lists key columns, lowest cardinality first. Files are sorted by them, so looking up
    a batch's keys reads only the pages around those keys.

    A full snapshot is written every ``snapshot_every`` versions, which bounds read amplification and
    lets ``expire`` delete superseded versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str,
        clustered_by: Sequence[str] = (),
        snapshot_every: int = 24,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.clustered_by = list(clustered_by)
        self.snapshot_every = snapshot_every
        self._own_parts: set[_VersionFolder] = set()

    def next_version(self) -> int:
        """Return the version number that follows the latest committed version."""
        return max((part.version for part in self._live_parts()), default=-1) + 1

    def upsert(
        self, version: int, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_where`` delete their key instead."""
        self._write(
            _VersionFolder(version),
            rows,
            lit(False) if delete_where is None else delete_where,
        )
        prior_parts = self._live_parts(before=version)
        if len(prior_parts) >= self.snapshot_every:
            self._write(
                _VersionFolder(version, "snapshot"),
                self._merge([*prior_parts, _VersionFolder(version)]),
                lit(False),
            )

    def expire(self) -> list[str]:
        """Delete superseded subfolders written by this instance, and return the paths of those left by earlier runs.

        A subfolder is superseded once two newer snapshots exist, so no in-flight read or replay needs it.
        """
        parts = self._parts()
        snapshot_versions = [part.version for part in parts if part.kind == "snapshot"]
        superseded = {
            part
            for part in parts
            if len(snapshot_versions) > 1 and part.version < snapshot_versions[-2]
        }
        for part in superseded & self._own_parts:
            delete_owned_folder(self.spark, self._path(part))
        return sorted(map(self._path, superseded - self._own_parts))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        ``matching`` holds a subset of the key columns, including all of ``clustered_by``. Rows are filtered to its
        values before versions are merged.
        """
        return self._merge(self._live_parts(before), matching)

    def changes(self, *versions: int) -> DataFrame:
        """Return the rows inserted or updated by the given versions."""
        return self._visible(
            self._scan([_VersionFolder(version) for version in versions])
        )

    def _path(self, part: _VersionFolder) -> str:
        return f"{self.folder}/{part.version:010d}-{part.kind}"

    def _parts(self) -> list[_VersionFolder]:
        split_names = (
            name.split("-") for name in list_committed_outputs(self.spark, self.folder)
        )
        return [_VersionFolder(int(version), kind) for version, kind in split_names]

    def _live_parts(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the subfolders of the latest snapshot and all subsequent changes."""
        parts = [
            part for part in self._parts() if before is None or part.version < before
        ]
        return parts[
            max(
                (index for index, part in enumerate(parts) if part.kind == "snapshot"),
                default=0,
            ) :
        ]

    def _write(self, part: _VersionFolder, rows: DataFrame, is_deleted: Column) -> None:
        metadata_cols = (
            lit(part.version).cast("bigint").alias("_version"),
            is_deleted.alias("_deleted"),
        )
        df = rows.select(*self.schema.names, *metadata_cols)
        with scratch_scope(self.spark):
            if self.clustered_by:
                # Materialize first, because computing the range boundaries reads the rows a second time.
                unsorted_df = materialize(df, "unsorted")
                sort_cols = list(dict.fromkeys([*self.clustered_by, *self.key]))
                df = range_partition(
                    unsorted_df, sort_cols, estimate_num_partitions(unsorted_df)
                ).sortWithinPartitions(*sort_cols)
            df.write.options(**_WRITE_OPTIONS).parquet(
                self._path(part), mode="overwrite"
            )
        self._own_parts.add(part)

    def _scan(self, parts: list[_VersionFolder]) -> DataFrame:
        metadata_fields = [
            StructField("_version", LongType()),
            StructField("_deleted", BooleanType()),
        ]
        schema = StructType([*self.schema, *metadata_fields])
        if not parts:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self._path, parts))

    def _restrict(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        if self.clustered_by:
            rows = rows.filter(
                build_key_range_filter(matching.select(*self.clustered_by))
            )
        if estimate_num_partitions(matching):
            partitioner = Spread.of(
                matching.union(rows.select(*matching.columns)), matching.columns
            )
            # Force a sort-merge join: keys compress so well that millions would look small enough to broadcast.
            # Leave skewed keys to AQE, which only splits shuffles that it has sized itself.
            matching = (
                matching if partitioner.hot else partitioner.deal(matching)
            ).hint("merge")
        return rows.join(matching, matching.columns, "left_semi")

    def _merge(
        self, parts: list[_VersionFolder], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(parts)
        if parts and matching is not None:
            df = self._restrict(df, matching)
        elif len(parts) > 1 and self.clustered_by:
            df = Spread(self.key, estimate_num_partitions(df)).deal(df)
        if len(parts) > 1:
            values = struct(*(name for name in df.columns if name not in self.key))
            latest_df = df.groupBy(*self.key).agg(
                max_by(values, "_version").alias("_latest")
            )
            df = latest_df.select(*self.key, "_latest.*")
        return self._visible(df)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col("_deleted")).select(*self.schema.names)
