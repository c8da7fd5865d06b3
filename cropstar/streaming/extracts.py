"""Streaming ingestion from a download folder into the cell table.

Spark's file source would skip some file names (see ``downloads``), so new files are first registered in an
``arrivals`` table, which the stream reads. Each micro-batch then reads only its own files, without listing others.
"""

from pyspark.sql import DataFrame, SparkSession

from cropstar.operators.cells import draft_cells, is_valid_cell, pivot_measures
from cropstar.plans.incremental import RecordStore
from cropstar.schema import CELL_KEY
from cropstar.sources.downloads import LISTING_DDL, Inbox, Listing, list_files
from cropstar.sources.keyed_table import KeyedTable
from cropstar.sources.tables import stream_parquet
from cropstar.storage import make_folder, scratch_scope
from cropstar.streaming.live_table import LiveTable, start

_ARRIVALS_POLL_INTERVAL = "1 second"


def _register_new_files(spark: SparkSession, inbox: Inbox, arrivals_path: str) -> None:
    registered_files = spark.read.schema(LISTING_DDL).parquet(arrivals_path)
    with scratch_scope(spark):
        new_files = Listing.of(
            list_files(spark, inbox).join(registered_files, "stored_name", "left_anti")
        )
        if new_files.n_files:
            new_files.rows.write.parquet(arrivals_path, mode="append")


def start_cell_stream(
    spark: SparkSession, inbox: Inbox, folder: str, every: str | None = None
) -> LiveTable:
    """Stream the extracts in ``inbox`` into a cell table. Files must be fully written before being named ``.json``.

    Only cells with a changed record are recomputed. Bad files are logged and recorded in the
    ledger, and don't stop the stream.
    """
    store = RecordStore(spark, folder)
    arrivals_path = make_folder(spark, f"{folder}/arrivals")
    table = KeyedTable(
        spark,
        f"{folder}/table",
        CELL_KEY,
        pivot_measures(store.records.changes()).schema,
    )

    def process_batch(version: int, new_files: DataFrame) -> None:
        store.add(version, Listing.of(new_files), inbox)
        changed_keys = store.records.changes(version).select(*CELL_KEY)
        table.upsert(
            version,
            draft_cells(store.records.read(matching=changed_keys)),
            delete_where=~is_valid_cell(),
        )

    _register_new_files(spark, inbox, arrivals_path)
    stream_df = stream_parquet(spark, arrivals_path, LISTING_DDL)
    query = start(
        stream_df,
        folder,
        process_batch,
        every and _ARRIVALS_POLL_INTERVAL,
        store.ledger,
        store.records,
        table,
    )
    if not every:
        return LiveTable(query, table)
    rate_stream = spark.readStream.format("rate").load()
    watcher = start(
        rate_stream,
        f"{folder}/watcher",
        lambda *_: _register_new_files(spark, inbox, arrivals_path),
        every,
    )
    return LiveTable(query, table, watcher)
