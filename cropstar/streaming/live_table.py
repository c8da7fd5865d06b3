"""Helpers for writing a stream to a keyed table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropstar.sources.keyed_table import KeyedTable
from cropstar.storage import scratch_scope

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query, its target table, and an optional upstream query that feeds it."""

    query: StreamingQuery
    table: KeyedTable
    feeder: StreamingQuery | None = None

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch, excluding internal columns."""
        df = self.table.read()
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def stop(self) -> None:
        """Stop the queries. They resume from their checkpoints on restart."""
        for query in filter(None, (self.feeder, self.query)):
            query.stop()

    def finish(self) -> DataFrame:
        """Wait for the stream to terminate, then read the table. Errors from either query are propagated."""
        try:
            while not any(
                query.awaitTermination(1)
                for query in filter(None, (self.query, self.feeder))
            ):
                continue
        finally:
            self.stop()
        return self.read()


@contextmanager
def state_partitions(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Set a minimum state partition count for streams first started in the block. Their count is fixed from then on."""
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    if min_partitions <= int(original_partitions):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, min_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[int, DataFrame], None],
    every: str | None,
    *tables: KeyedTable,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(version, batch_df)``. An incomplete batch is replayed on restart.

    If ``every`` is a trigger interval, such as ``"10 minutes"``, the query runs until stopped. Otherwise it ends once
    caught up, which suits a scheduled job. Superseded versions of ``tables`` are expired after each batch.
    """

    def on_batch(batch_df: DataFrame, version: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(version, batch_df)
        for table in tables:
            table.expire()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(on_batch).trigger(**trigger).start()


def start_upsert_stream(
    aggregated_df: DataFrame, key_cols: Sequence[str], folder: str, every: str | None
) -> LiveTable:
    """Write a streaming aggregate to a keyed table by upserting each micro-batch's changed rows."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", key_cols, aggregated_df.schema
    )
    return LiveTable(start(aggregated_df, folder, table.upsert, every, table), table)
