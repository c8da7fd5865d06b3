"""The warehouse: the typed star schema, stored in a Spark catalog namespace.

Overwriting four Parquet tables in sequence is not atomic. Instead, a load writes its rows as new partitions of
the ``<table>_by_load`` tables and commits by appending a single manifest row to the ``loads`` table. The star
schema tables are views that resolve the latest manifest, so all four change atomically. Earlier loads are
retained for in-flight readers. Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, desc, lit, try_element_at

from cropstar.errors import NoDataError
from cropstar.operators.star import Star
from cropstar.schema import FACT_PRODUCTION, STAR_TABLES, Table
from cropstar.session import run_in_parallel
from cropstar.storage import make_folder, read_text, create_scratch_folder, write_text

_LOADS_DDL = (
    "sequence bigint, dimensions string, facts string, revised_years map<bigint,string>"
)


@dataclass(frozen=True)
class _LoadManifest:
    """A row of ``loads``: the load ids for the dimensions, the facts, and the facts of each revised year."""

    sequence: int = 0
    dimensions: str = ""
    facts: str = ""
    revised_years: dict[int, str] = field(default_factory=dict)

    def revisions(self) -> Column:
        literals = (lit(item) for entry in self.revised_years.items() for item in entry)
        return create_map(*literals).cast("map<bigint,string>")


class Warehouse:
    """A star schema that is replaced or revised atomically and exposed to SQL users as ``<namespace>.<table>``."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        buckets: int = 0,
    ):
        """Open a warehouse, creating its namespace and empty typed tables if they don't exist.

        Without a persistent metastore, pass the same ``location`` again to recover loads from earlier sessions.

        With ``buckets``, a new warehouse buckets places and facts by ``sk_municipio``, so reports avoid shuffling
        the facts once the place dimension is too large to broadcast. An existing warehouse keeps its layout.
        """
        if not namespace.isidentifier():
            raise ValueError(f"{namespace!r} is not a valid namespace.")
        self.spark = spark
        self.namespace = namespace
        self._loads = f"{namespace}.loads"
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} {self._location_clause(location)}"
        )
        self.location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        self.buckets = self._settle_buckets(buckets)
        self._create_table("loads", _LOADS_DDL)
        for table in STAR_TABLES:
            self._create_star_table(table)

    @classmethod
    def existing(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> "Warehouse":
        """Open a warehouse registered in the catalog or stored at ``location``. Raise if it doesn't exist."""
        is_registered = namespace.isidentifier() and spark.catalog.tableExists(
            f"{namespace}.loads"
        )
        if not (is_registered or location and read_text(spark, f"{location}/buckets")):
            raise NoDataError(
                f"There is no warehouse {namespace}. If the catalog is new, give its location."
            )
        return cls(spark, namespace, location)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield an empty warehouse in scratch space for a dry-run load. Drop it and its namespace on exit."""
        namespace = f"cropstar_{uuid4().hex}"
        try:
            yield cls(spark, namespace, create_scratch_folder(spark, "warehouse"))
        finally:
            spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")

    def star(self) -> Star:
        """Return a snapshot of the current tables. Later loads don't affect the returned DataFrames."""
        manifest = self._current_load()

        def read_snapshot(table: Table) -> DataFrame:
            load_id = lit(manifest.dimensions)
            if table == FACT_PRODUCTION:
                load_id = coalesce(
                    try_element_at(manifest.revisions(), col("sk_tempo")),
                    lit(manifest.facts),
                )
            return (
                self.spark.table(self._stored(table))
                .filter(col("load_id") == load_id)
                .select(*table.columns)
            )

        return Star.of(read_snapshot)

    def replace(self, star: Star) -> None:
        """Atomically replace all four tables."""
        load_id = self._write(star)
        self._commit(_LoadManifest(self._current_load().sequence + 1, load_id, load_id))

    def clear(self) -> None:
        """Empty all four tables."""
        self._commit(_LoadManifest(self._current_load().sequence + 1))

    def revise(self, star: Star, year_keys: Collection[int]) -> None:
        """Replace the dimensions and the facts whose ``sk_tempo`` is in ``year_keys``. Other years aren't rewritten."""
        load_id = self._write(
            replace(
                star, facts=star.facts.filter(col("sk_tempo").isin(list(year_keys)))
            )
        )
        previous = self._current_load()
        revised_years = previous.revised_years | dict.fromkeys(year_keys, load_id)
        self._commit(
            _LoadManifest(previous.sequence + 1, load_id, previous.facts, revised_years)
        )

    def _stored(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}_by_load"

    def _settle_buckets(self, requested_buckets: int) -> int:
        """Return the persisted bucket count, initializing it to ``requested_buckets`` if there is none.

        The count is stored alongside the data because a new catalog must declare the same value.
        """
        path = f"{self.location}/buckets"
        if not read_text(self.spark, path):
            write_text(self.spark, path, str(requested_buckets))
        return int(read_text(self.spark, path))

    def _is_bucketed(self, table: Table) -> bool:
        return self.buckets > 0 and "sk_municipio" in table.columns

    def _location_clause(self, folder: str | None) -> str:
        if folder is None:
            return ""
        escaped_path = (
            make_folder(self.spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"

    def _create_table(self, name: str, ddl: str, layout: str = "") -> None:
        location = self._location_clause(f"{self.location}/{name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.namespace}.{name} ({ddl}) USING parquet {layout} {location}"
        )

    def _create_star_table(self, table: Table) -> None:
        view = f"{self.namespace}.{table.name}"
        if self.spark.catalog.tableExists(view):
            return

        def select_latest(column: str) -> str:
            return f"(SELECT max_by({column}, sequence) FROM {self._loads})"

        partition_cols = "load_id"
        load_id_sql = select_latest("dimensions")
        if table == FACT_PRODUCTION:
            partition_cols = "load_id, sk_tempo"
            load_id_sql = f"coalesce(try_element_at({select_latest('revised_years')}, sk_tempo), {select_latest('facts')})"
        layout = f"PARTITIONED BY ({partition_cols})"
        if self._is_bucketed(table):
            layout += f" CLUSTERED BY (sk_municipio) INTO {self.buckets} BUCKETS"
        self._create_table(
            f"{table.name}_by_load", f"{table.ddl}, load_id string", layout
        )
        self.spark.catalog.recoverPartitions(self._stored(table))
        columns = ", ".join(table.columns)
        self.spark.sql(
            f"CREATE VIEW {view} AS SELECT {columns} FROM {self._stored(table)} WHERE load_id = {load_id_sql}"
        )

    def _current_load(self) -> _LoadManifest:
        self.spark.catalog.refreshTable(self._loads)
        latest_row = self.spark.table(self._loads).orderBy(desc("sequence")).first()
        return _LoadManifest(**latest_row.asDict()) if latest_row else _LoadManifest()

    def _write(self, star: Star) -> str:
        """Write the tables as a new, uncommitted load and return its id."""
        load_id = f"load-{uuid4().hex}"

        def insert_rows(table: Table) -> None:
            df = star[table]
            if self._is_bucketed(table):
                df = df.repartition(self.buckets, "sk_municipio")
            elif table == FACT_PRODUCTION:
                # Rebalancing splits a large year across many tasks and coalesces a small one into a single file.
                df = df.hint("rebalance", "sk_tempo")
            target_cols = self.spark.table(self._stored(table)).columns
            df.withColumn("load_id", lit(load_id)).select(
                *target_cols
            ).write.insertInto(self._stored(table))

        run_in_parallel(
            self.spark, (partial(insert_rows, table) for table in STAR_TABLES)
        )
        return load_id

    def _commit(self, manifest: _LoadManifest) -> None:
        values = (
            lit(manifest.sequence),
            lit(manifest.dimensions),
            lit(manifest.facts),
            manifest.revisions(),
        )
        self.spark.range(0, 1, numPartitions=1).select(*values).write.insertInto(
            self._loads
        )
