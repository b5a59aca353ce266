"""Helpers for partition sizing, concurrent job submission and task serialization."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")

# Sorting or grouping this many narrow rows takes a few hundred megabytes at most.
ROWS_PER_TASK = 1_000_000
# A scan task that only writes shuffle output can handle more rows.
ROWS_PER_SCAN = 2_000_000

MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_scan_lock = Lock()


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count from a row count. Spark uses compressed size, a poor proxy for task memory."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))


def configure_scan_partitions(spark: SparkSession, rows: int) -> None:
    """Set the session's minimum number of file scan partitions to suit the given row count.

    A task buffers all the rows it writes to a shuffle of over 200 partitions, and a default split of
    well-compressed files has tens of millions. The setting is only ever increased and does not affect results.
    """
    min_partitions = ceil(rows / ROWS_PER_SCAN)
    with _scan_lock:
        if min_partitions > int(
            spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None)
            or spark.sparkContext.defaultParallelism
        ):
            spark.conf.set(MIN_SCAN_PARTITIONS_CONF, min_partitions)


def repartition_across_cores(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, since Spark would otherwise coalesce it."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
