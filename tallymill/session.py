"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
RUNTIME_SETTINGS = {
    # Omit codegen stage IDs from class names so identical loop iterations reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Limit Arrow batches so Python workers receive long texts a few megabytes at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
SETTINGS = {
    **RUNTIME_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Reduce overhead for iterative jobs, which repeatedly build and compile the same expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming jobs never evict keys, so keep state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ROWS_PER_TASK = 500_000
_FEWEST_ROWS_PER_TASK = 50_000


def build_session(
    name: str = "tallymill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def adopt_session(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` to an existing session without overriding values already set."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int | None = None) -> int:
    """Return a task count that bounds the rows per task and uses all cores if ``rows`` is large enough."""
    cores = min(spark.sparkContext.defaultParallelism, rows // _FEWEST_ROWS_PER_TASK)
    return max(cores, 1 + rows // (rows_per_task or ROWS_PER_TASK))


def map_concurrently(spark: SparkSession, work: Callable, inputs: Iterable) -> list:
    """Apply ``work`` to a small number of inputs in a thread pool so their Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in inputs
        ]
    return [future.result() for future in futures]
