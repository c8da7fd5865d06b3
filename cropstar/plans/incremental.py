"""Incremental load that keeps a table of cleaned records up to date, reading each extract only once."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cropstar.operators.cleaning import clean_records
from cropstar.schema import AMOUNT_TYPE, CELL_ORDER, MEASUREMENT_KEY, RECORD_KEY
from cropstar.session import run_in_parallel
from cropstar.sources.downloads import Inbox, Listing, list_files
from cropstar.sources.extracts import SUFFIX, parse_extracts, report_files
from cropstar.sources.keyed_table import KeyedTable
from cropstar.storage import materialize, scratch_scope

_LEDGER_DDL = "src_file string, status string, records bigint, missing_roles string"
_RECORDS_DDL = (
    f"cod_local bigint, ano int, produto string, campo string, valor {AMOUNT_TYPE}, uf string, municipio string, "
    "src_file string, src_pos bigint, displaced boolean"
)
_RUNS_DDL = "run int, new_files bigint, new_records bigint, inserted bigint, displaced bigint, stored_rows bigint"


class RecordStore:
    """Stores the cleaned ``records`` of all processed files, and an audit ``ledger`` of those files.

    As in batch ingestion, deduplication keeps the record whose file name sorts first, even if that file
    arrives late. A record that replaces an existing one has its ``displaced`` flag set.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = KeyedTable(spark, f"{folder}/ledger", ["src_file"], _LEDGER_DDL)
        self.records = KeyedTable(
            spark, f"{folder}/records", MEASUREMENT_KEY, _RECORDS_DDL, CELL_ORDER
        )

    def unseen(self, version: int, files: DataFrame) -> DataFrame:
        """Return the files that were not processed before ``version``."""
        return files.join(self.ledger.read(before=version), "src_file", "left_anti")

    def add(self, version: int, listing: Listing, inbox: Inbox) -> None:
        """Load the listed files as a single version, warning about any that yield no records."""
        extracts = parse_extracts(listing.read(inbox, SUFFIX))
        tasks = [
            partial(self._upsert_winners, version, extracts.records),
            partial(self.ledger.upsert, version, extracts.audit),
            partial(report_files, extracts.audit),
        ]
        run_in_parallel(listing.rows.sparkSession, tasks)

    def _upsert_winners(self, version: int, records: DataFrame) -> None:
        incoming = materialize(clean_records(records), "incoming-records")
        existing = self.records.read(
            before=version, matching=incoming.select(*MEASUREMENT_KEY)
        )
        record_key = struct(*RECORD_KEY)
        existing_key = col("rival")
        joined = incoming.join(
            existing.select(*MEASUREMENT_KEY, record_key.alias("rival")),
            list(MEASUREMENT_KEY),
            "left",
        )
        upserts = joined.filter(existing_key.isNull() | (record_key < existing_key))
        self.records.upsert(
            version, upserts.withColumn("displaced", existing_key.isNotNull())
        )


def _count_changes(
    store: RecordStore, versions: list[int], previous_runs: DataFrame
) -> DataFrame:
    """Return one row with the change counts for ``versions`` and the table's resulting row count."""
    parsed_count = when(col("status") == "ok", col("records"))
    insert_flag = (~col("displaced")).cast("int")
    partial_counts = (
        store.ledger.changes(*versions).select(
            lit(1).alias("new_files"), parsed_count.alias("new_records")
        ),
        store.records.changes(*versions).select(
            insert_flag.alias("inserted"),
            col("displaced").cast("int"),
            insert_flag.alias("stored_rows"),
        ),
        previous_runs.select(col("inserted").alias("stored_rows")),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return combined.agg(*(F.sum(name).alias(name) for name in combined.columns)).fillna(
        0
    )


def load_new_extracts(spark: SparkSession, inbox: Inbox, folder: str) -> DataFrame:
    """Load the ``inbox`` files that are not yet in the ledger into the ``RecordStore`` in ``folder``.

    Returns one row of counts, which is also saved to the ``runs`` table. That row is written last as the commit
    marker, so an interrupted run is reprocessed in full. Nothing is written if there are no new files.
    """
    store = RecordStore(spark, folder)
    runs = KeyedTable(spark, f"{folder}/runs", ["run"], _RUNS_DDL)
    version = runs.next_version()
    with scratch_scope(spark):
        new_files = Listing.of(store.unseen(version, list_files(spark, inbox)))
        if not new_files.n_files:
            return _count_changes(store, [], runs.read())
        store.add(version, new_files, inbox)
    runs.upsert(
        version,
        _count_changes(store, [version], runs.read()).withColumn("run", lit(version)),
    )
    return runs.changes(version).drop("run")
