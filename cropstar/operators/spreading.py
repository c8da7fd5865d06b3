"""Size partitions by row count for sorts and aggregations.

Spark sizes tasks by compressed bytes. A record takes a few bytes in Parquet but about thirty times as much in a sort,
so a task that sorts its entire input can need gigabytes of memory. Rows are therefore counted and repartitioned first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from cropstar.operators.skew import SALT

ROWS_PER_TASK = "spark.cropstar.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
# Above this partition count a shuffle buffers rows in memory, so partitions may first grow to several times
# their target size.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_TASK_SIZE_FACTOR = 4
_SAMPLE_ROWS_PER_TASK = 200
_HOT_KEY_TASK_FRACTION = 0.25


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions from the row count. Return 0 if all rows fit in a single task."""
    spark = df.sparkSession
    target_partitions = ceil(df.count() / _get_rows_per_task(spark))
    if target_partitions < 2:
        return 0
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(ceil(target_partitions / cores) * cores, _BYPASS_MERGE_THRESHOLD),
        ceil(target_partitions / _MAX_TASK_SIZE_FACTOR),
    )


def sample_for_skew_detection(df: DataFrame) -> DataFrame:
    """Return a small random sample, sized relative to the rows per task, that is sufficient to detect hot keys."""
    return df.sample(
        fraction=min(1.0, _SAMPLE_ROWS_PER_TASK / _get_rows_per_task(df.sparkSession)),
        seed=0,
    )


def range_partition(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Range-partition ``df`` by ``order``. If ``num_partitions`` is 0, Spark chooses the partition count."""
    return (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )


@dataclass(frozen=True)
class Spread:
    """Skew-aware partitioner that splits rows into ``tasks`` partitions by ``key``. ``hot`` holds hot key hashes."""

    key: Sequence[str]
    tasks: int = 0
    hot: Sequence[int] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Spread":
        """Build a partitioner from the row count, sampling large inputs for hot keys. ``df`` should be materialized.

        ``prepare`` derives the key columns if ``df`` does not have them yet, and is applied only to the sample.
        """
        num_partitions = estimate_num_partitions(df)
        if not num_partitions:
            return cls(key)
        sample_df = prepare(sample_for_skew_detection(df))
        hot_keys = (
            sample_df.groupBy(xxhash64(*key))
            .count()
            .filter(col("count") > _SAMPLE_ROWS_PER_TASK * _HOT_KEY_TASK_FRACTION)
        )
        return cls(
            key, num_partitions, sorted(key_hash for key_hash, _ in hot_keys.collect())
        )

    def is_hot(self) -> Column:
        """Return whether a row has one of the hot keys."""
        return xxhash64(*self.key).isin(list(self.hot))

    def deal(
        self, df: DataFrame, spread_by: Sequence[str] = (), open_ended: bool = False
    ) -> DataFrame:
        """Repartition ``df`` so that grouping by the key, or a superset of it, needs no further shuffle.

        Hot keys are salted by ``spread_by`` and the source partition ID. A downstream aggregation then partially
        aggregates them in each task and merges the results in a second shuffle. Set ``open_ended`` if any key may
        become hot later; all keys are then salted by source partition ID.

        Hashing cannot separate exact duplicates, so they may be dropped. Downstream steps must not count them.
        """
        if not (self.tasks and self.key):
            return df
        if not (self.hot or open_ended):
            return df.repartition(self.tasks, *self.key)
        partition_id = spark_partition_id()
        salt = when(self.is_hot(), xxhash64(*spread_by, partition_id)).otherwise(
            partition_id if open_ended else None
        )
        salted_df = df.withColumn(SALT, salt).repartition(self.tasks, *self.key, SALT)
        return (salted_df if df.isStreaming else salted_df.distinct()).drop(SALT)
