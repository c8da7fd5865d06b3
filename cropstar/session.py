"""Utilities for building a Spark session and running independent actions concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Records are costly to parse and compress well, so even files of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The streaming queries never drop late rows, so the state store must support state larger than the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid recompilation: a job or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("cropstar").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def once_per_application(factory: Callable[[], T]) -> Callable[[], T]:
    """Cache the result of ``factory`` per SparkContext.

    This avoids rebuilding large column expressions for every batch, which takes about a thousand JVM calls.
    """
    cached_factory = lru_cache(maxsize=1)(lambda context: factory())
    return wraps(factory)(lambda: cached_factory(SparkContext.getOrCreate()))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so jobs on small tables don't wait for large ones.

    Returns the results in input order. If an action fails, its exception is raised after all actions finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
