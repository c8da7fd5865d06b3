"""Incremental sums over an update-mode streaming aggregate, where Spark does not support chained aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cropstar.sources.keyed_table import KeyedTable
from cropstar.streaming.live_table import LiveTable, start

ROW_COUNT = "_rows"


@dataclass(frozen=True)
class RetractableSums:
    """Per-group sums of the ``amounts`` columns, with support for retracting rows.

    Each sum is stored with its non-null count, so it becomes null when the last value is retracted.
    Rows whose amounts are all null are ignored. ``derived`` columns are computed from the sums.
    """

    by: Sequence[str]
    amounts: Sequence[str]
    derived: dict[str, Column] = field(default_factory=dict)

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` into per-group sums and counts."""
        counts = {f"_known_{name}": count(name) for name in self.amounts} | {
            ROW_COUNT: count("*")
        }
        aggregates = {name: F.sum(name) for name in self.amounts} | counts
        non_null_df = df.dropna("all", subset=list(self.amounts))
        return non_null_df.groupBy(*self.by).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def updated(
        self, totals: DataFrame, added: DataFrame, retracted: DataFrame
    ) -> DataFrame:
        """Return ``totals`` with the added and retracted rows applied."""
        added_deltas = self.of(added)
        additive_dtypes = {
            name: dtype for name, dtype in added_deltas.dtypes if name not in self.by
        }
        retracted_deltas = self.of(retracted).withColumns(
            {name: -col(name) for name in additive_dtypes}
        )
        return (
            totals.select(*added_deltas.columns)
            .union(added_deltas)
            .union(retracted_deltas)
            .groupBy(*self.by)
            .agg(
                *(
                    F.sum(name).cast(dtype).alias(name)
                    for name, dtype in additive_dtypes.items()
                )
            )
            .withColumns(
                {
                    name: when(col(f"_known_{name}") > 0, col(name))
                    for name in self.amounts
                }
            )
            .withColumns(self.derived)
        )


def start_totals_stream(
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    clustered_by: Sequence[str],
    sums: RetractableSums,
    folder: str,
    every: str | None,
) -> LiveTable:
    """Maintain ``sums`` incrementally: each micro-batch adds its changed rows and retracts their previous versions."""
    spark = aggregated_df.sparkSession
    stream_df = aggregated_df.select(
        *(
            name
            for name in aggregated_df.columns
            if name in (*key_cols, *sums.by, *sums.amounts)
        )
    )
    details = KeyedTable(
        spark, f"{folder}/details", key_cols, stream_df.schema, clustered_by
    )
    totals = KeyedTable(
        spark,
        f"{folder}/table",
        sums.by,
        sums.of(stream_df).withColumns(sums.derived).schema,
    )

    def process_batch(version: int, batch_df: DataFrame) -> None:
        details.upsert(version, batch_df)
        added = details.changes(version)
        retracted = details.read(before=version, matching=added.select(*key_cols))
        updated_totals = sums.updated(totals.read(before=version), added, retracted)
        totals.upsert(version, updated_totals, delete_where=col(ROW_COUNT) == 0)

    return LiveTable(
        start(stream_df, folder, process_batch, every, details, totals), totals
    )
