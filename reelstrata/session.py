"""Helpers to create and configure a Spark session and run independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh or loop generates more classes than the default cache holds (100) before any reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_PARTITION = 500_000
_SMALL_TASK_ROWS = 250_000
_SMALL_TASK_BYTES = 8 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def session_builder(app_name: str = "reelstrata") -> SparkSession.Builder:
    """Return a builder with the recommended config. The deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def partitions_for(rows: DataFrame) -> int:
    """Return the shuffle partition count, reduced to as few as one per core for small inputs.

    Intended for bucketing and streaming state, where Spark cannot coalesce small partitions.
    """
    spark = rows.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cores = spark.sparkContext.defaultParallelism
    if max_partitions <= n_cores:
        return max_partitions
    return min(max_partitions, max(n_cores, rows.count() // _ROWS_PER_PARTITION))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the tasks needed to sort `rows` in bounded memory, with at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // _SMALL_TASK_ROWS,
    )


class _SmallTaskContexts:
    """Reference count and cleanup stack for active `small_tasks` contexts across all threads."""

    lock = Lock()
    count = 0
    undo = ExitStack()


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int = 0) -> Iterator[None]:
    """Temporarily use small partitions so that per-task memory stays bounded as the input grows.

    Spark sizes tasks and splits skewed partitions by compressed bytes. Rows of flags and sums need
    over ten times that much memory to sort and aggregate, which is gigabytes at default sizes.
    `n_rows` is the approximate row count of the largest shuffle, used to give it enough initial
    partitions.

    Threads share the session config, so when contexts overlap, the last one to exit restores it.
    """
    with _SmallTaskContexts.lock:
        _SmallTaskContexts.undo.enter_context(
            configured(spark, _small_task_settings(spark, n_rows))
        )
        _SmallTaskContexts.count += 1
    try:
        yield
    finally:
        with _SmallTaskContexts.lock:
            _SmallTaskContexts.count -= 1
            if not _SmallTaskContexts.count:
                _SmallTaskContexts.undo.close()


def _small_task_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    overrides = {
        _INITIAL_PARTITIONS_KEY: max(
            int(current_partitions), n_rows // _SMALL_TASK_ROWS
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": _SMALL_TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.files.maxPartitionBytes": _SMALL_TASK_BYTES,
        # A scan cannot split a row group, so limit the rows per file at write time.
        "spark.sql.files.maxRecordsPerFile": _SMALL_TASK_ROWS,
    }
    return {name: str(value) for name, value in overrides.items()}


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions before returning or raising. Results are in the same order as `actions`.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
