"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Writing a result as Parquet truncates its lineage, protects it from executor loss, and gives the
optimizer accurate size statistics and column pruning for downstream reads.
"""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallymill.functions.sizes import estimate_row_bytes
from tallymill.sources.files import ManagedFolder


@dataclass(frozen=True)
class _ScratchTable:
    folder: ManagedFolder
    measures: Observation


_lock = threading.Lock()
_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_tables: WeakKeyDictionary[DataFrame, _ScratchTable] = WeakKeyDictionary()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    if _scope.get():
        return ManagedFolder(spark, str(_scope.get()), f"{label}-")
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        run_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if run_key not in _run_folders:
            _run_folders[run_key] = ManagedFolder(spark, checkpoint_dir, "tallymill-")
        return ManagedFolder(spark, str(_run_folders[run_key]), f"{label}-")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return str(_new_folder(spark, label))


def _store(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    metrics = Observation()
    observed = rows.observe(
        metrics,
        expr("count(1) AS rows"),
        F.sum(estimate_row_bytes(rows.schema)).alias("bytes"),
    )
    observed.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(folder))
    table = rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
    _tables[table] = _ScratchTable(folder, metrics)
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back; a materialized table is returned as is."""
    return (
        rows
        if rows in _tables
        else _store(rows, _new_folder(rows.sparkSession, "table"))
    )


def materialize_with_cleanup(
    transform: Callable[..., DataFrame], rows: DataFrame, *args
) -> DataFrame:
    """Materialize ``transform(rows, *args)`` and delete the intermediate tables it created."""
    folder = _new_folder(rows.sparkSession, "table")
    with short_lived(rows.sparkSession):
        return _store(transform(rows, *args), folder)


def row_count(table: DataFrame) -> int:
    """Return a materialized table's row count, as recorded at write time."""
    return _tables[table].measures.get["rows"]


def memory_bytes(table: DataFrame) -> int:
    """Return a materialized table's uncompressed size, as estimated at write time."""
    return _tables[table].measures.get["bytes"] or 0


def stored_bytes(table: DataFrame) -> int:
    """Return a materialized table's size on disk."""
    return _tables[table].folder.size()


def release(*tables: DataFrame) -> None:
    """Delete materialized tables. They must not be read afterwards."""
    for table in tables:
        _tables.pop(table).folder.remove()


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that this thread materialized inside the block."""
    folder = _new_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def release_all(spark: SparkSession) -> None:
    """Delete all of this application's scratch data. Call only after its results are saved."""
    with _lock:
        for run_key in [
            run_key
            for run_key in _run_folders
            if run_key[0] == spark.sparkContext.applicationId
        ]:
            _run_folders.pop(run_key).remove()
