"""A Parquet table that applies each batch exactly once, keyed by batch ID."""

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymill.session import tasks_for
from tallymill.sources.files import Location, ManagedFolder
from tallymill.sources.tables import SCHEMAS

# A folder is compacted with newer ones once their total size reaches this multiple of its own. Upserts
# compact early because every read must merge the remaining folders; appends only to limit small folders.
_UPSERT_GROWTH = 0.5
_APPEND_GROWTH = 8
_FULL_FOLDER_BYTES = 1 << 30
# Manifests record sizes in bytes; row counts are estimated by assuming this small row size.
_BYTES_PER_ROW = 4

FolderSizes = dict[str, int]

log = logging.getLogger(__name__)


class _Manifest(NamedTuple):
    """A table version, the batch that created it, and its folder sizes, oldest first."""

    version: int
    batch: str | None
    folders: FolderSizes


class BatchTable:
    """A table of immutable Parquet folders, with one manifest per batch listing the active folders.

    A batch is committed only once its manifest exists in ``receipts``. A job that fails before then
    leaves the table unchanged, and an already committed batch is skipped with a warning. Jobs that
    share a table must therefore use distinct batch IDs. Only one job may write at a time. Manifests
    are looked up by version and applied batches by marker file, which avoids directory listings.

    Without ``combine``, batches are appended. With it they are upserted: ``combine`` merges rows
    that share a key into the current ones, and must give the same result however they are batched.
    A current row that fails the SQL predicate ``live`` is a tombstone and is treated as deleted.

    Each batch is stored alongside earlier ones and merged on read. Folders of similar size are
    compacted, so their number stays low and a small change rarely rewrites a large table. With
    ``sort_by``, each file holds one sorted range of that column, which enables data skipping for
    selective reads. With ``spread_by``, a subset of the key columns, rows are merged and sorted
    across enough partitions to bound the rows per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        live: str = "true",
        partition_by: str | None = None,
        sort_by: str | None = None,
        spread_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._data = Location(spark, path) / "data"
        self._receipts = Location(spark, path) / "receipts"
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._live = live
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._spread_by = spread_by
        self._known_version = 0
        self._written: dict[str, ManagedFolder] = {}

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has been applied."""
        return self._current().batch == str(batch_id) or self._mark(batch_id).exists()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` runs before merging and may only drop entire keys."""
        folders = self._current().folders
        df = self._scan(folders)
        if key_filter:
            df = key_filter(df)
        if self._combine and len(folders) > 1:
            df = self._combined(df, self._tasks(sum(folders.values())))
        return self._conform(df).filter(self._live)

    def add(self, batch_id: str | int, df: DataFrame, estimated_rows: int = 0) -> bool:
        """Append or upsert ``df``, using ``estimated_rows`` to size tasks. Return False if already applied."""
        if self._skips(batch_id):
            return False
        version, _, folders = self._current()
        retained = self._not_due_for_folding(folders)
        df = self._conform(df)
        if retained != folders:
            df = self._scan(folders.keys() - retained.keys()).unionByName(df)
        num_tasks = self._tasks(
            sum(folders.values()) - sum(retained.values()), estimated_rows
        )
        if self._combine:
            df = self._combined(df, num_tasks)
        # Keep tombstones for as long as an older folder may contain their keys.
        self._commit(
            batch_id,
            df if retained else df.filter(self._live),
            version + 1,
            retained,
            num_tasks,
        )
        return True

    def publish(self, batch_id: str | int, df: DataFrame) -> bool:
        """Overwrite the table with ``df``. Return False if the batch was already applied."""
        if self._skips(batch_id):
            return False
        self._commit(batch_id, df, self._current().version + 1, {})
        return True

    def outdated_folders(self) -> list[str]:
        """List data folders not in the current manifest. Delete them only while no job is writing."""
        folders = self._current().folders
        return [
            str(folder)
            for folder in self._data.matches("load=*")
            if folder.name not in folders
        ]

    def remove_own_outdated_folders(self) -> None:
        """Delete folders written by this instance that are not in the current manifest."""
        self._remove_own_except(self._current().folders)

    def _remove_own_except(self, folders: FolderSizes) -> None:
        for name in self._written.keys() - folders.keys():
            self._written.pop(name).remove()

    def _skips(self, batch_id: str | int) -> bool:
        if applied := self.has(batch_id):
            log.warning(
                "skipped batch '%s': it was applied to %s before", batch_id, self._data
            )
        return applied

    def _receipt(self, version: int) -> Location:
        return self._receipts / f"{version:012d}.json"

    def _mark(self, batch_id: str | int) -> Location:
        return (
            self._receipts
            / f"applied/{hashlib.sha256(str(batch_id).encode()).hexdigest()}"
        )

    def _current(self) -> _Manifest:
        """Find the latest manifest by exponential search from the last known version."""
        version, step = self._known_version, 1
        while step:
            found = self._receipt(version + step).exists()
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        self._known_version = version
        if version:
            return _Manifest(**json.loads(self._receipt(version).read_text()))
        if any(self._receipts.matches("[0-9]*-*.json")):
            raise ValueError(
                f"{self._receipts} was written by version 0.1; load its input into a new store"
            )
        return _Manifest(0, None, {})

    def _tasks(self, stored_bytes: int, new_rows: int = 0) -> int | None:
        return (
            tasks_for(self._spark, stored_bytes // _BYTES_PER_ROW + new_rows)
            if self._spread_by
            else None
        )

    def _combined(self, df: DataFrame, num_tasks: int | None) -> DataFrame:
        return self._combine(
            df.repartition(num_tasks, *self._spread_by) if num_tasks else df
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = {name: lit(None) for name in self._schema.names}
            return self._conform(self._spark.range(0).withColumns(null_columns)).limit(
                0
            )
        reader = self._spark.read.schema(self._schema).option(
            "basePath", str(self._data)
        )
        paths = (f"{self._data}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(*self._schema.names)

    def _not_due_for_folding(self, folders: FolderSizes) -> FolderSizes:
        size_ratio = _UPSERT_GROWTH if self._combine else _APPEND_GROWTH
        to_compact = [
            name
            for name, size in folders.items()
            if self._combine or size < _FULL_FOLDER_BYTES
        ]
        while (
            to_compact
            and sum(folders[name] for name in to_compact[1:])
            < size_ratio * folders[to_compact[0]]
        ):
            to_compact.pop(0)
        return {name: size for name, size in folders.items() if name not in to_compact}

    def _commit(
        self,
        batch_id: str | int,
        df: DataFrame,
        version: int,
        retained: FolderSizes,
        num_tasks: int | None = None,
    ) -> None:
        folder = ManagedFolder(self._spark, str(self._data), f"load=v{version}-")
        df = self._conform(df)
        if self._partition_by:
            df = df.hint("rebalance", self._partition_by)
        if self._sort_by:
            partitioned = (
                df.repartitionByRange(num_tasks, self._sort_by)
                if num_tasks
                else df.repartitionByRange(self._sort_by)
            )
            df = partitioned.sortWithinPartitions(self._sort_by)
        df.write.parquet(str(folder), partitionBy=self._partition_by)
        previous = self._current()
        if previous.version != version - 1:
            raise RuntimeError(
                f"another job wrote to {self._data} meanwhile; apply {batch_id} again"
            )
        # The latest batch is tracked by its manifest; earlier batches are tracked by marker files.
        if previous.version:
            self._mark(previous.batch).touch()
        manifest = _Manifest(
            version, str(batch_id), {**retained, folder.name: folder.size()}
        )
        self._receipt(version).create_text(json.dumps(manifest._asdict()))
        # Readers may still be using the previous version, so delete only this run's older folders.
        self._remove_own_except(previous.folders)
        self._written[folder.name] = folder


def quarantine(spark: SparkSession, store: str, source: str) -> BatchTable:
    """Return the quarantine table in ``store`` for invalid ``source`` rows, each with its ``reason``."""
    return BatchTable(
        spark, f"{store}/quarantine/{source}", f"{SCHEMAS[source]}, reason string"
    )
