"""Shared utilities for iterative graph algorithms: a pre-partitioned link index and two convergence loops."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import Salting, broadcast_if_small
from tallymill.session import shuffle_partitions
from tallymill.sources.scratch import (
    materialize,
    release,
    row_count,
    stored_bytes,
    materialize_with_cleanup,
)

Step = Callable[[DataFrame], DataFrame]
Update = Callable[[DataFrame, DataFrame], DataFrame]

# Below this threshold, rewriting the idle pages is cheaper than running an extra Spark job.
MIN_IDLE_PAGES = 5_000
_IDLE_PER_ACTIVE_PAGE = 16
_BYTES_PER_TASK = 8 << 20


class LinkIndex:
    """``src, dst`` rows, partitioned and sorted by source once to avoid reshuffling them on each step.

    Skewed sources are salted across all partitions. The cache is backed by a materialized table, from
    which Spark recomputes partitions if an executor is lost. Use as a context manager.
    """

    def __init__(self, links: DataFrame):
        materialized = materialize(links)
        self._own_tables = [] if materialized is links else [materialized]
        self._salting = Salting.measure(materialized, ["src"])
        spark = links.sparkSession
        join_keys = self._salting.keys
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            stored_bytes(materialized) // _BYTES_PER_TASK,
        )
        self._tasks = min(target_partitions, shuffle_partitions(spark))
        partitioned = self._salting.scatter(materialized).repartition(
            self._tasks, *join_keys
        )
        self._links = partitioned.sortWithinPartitions(*join_keys).persist()
        # Populate the cache now: later query plans cannot rely on its partitioning and ordering until then.
        self._links.write.format("noop").mode("append").save()

    def __enter__(self) -> "LinkIndex":
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()
        release(*self._own_tables)

    def follow(self, pages: DataFrame) -> DataFrame:
        """Join each row to the out-links of its ``page``, replacing ``page`` with the link target."""
        sources = self._salting.replicate(pages.withColumnRenamed("page", "src"))
        join_keys = self._salting.keys
        joined = self._links.join(
            sources.repartition(self._tasks, *join_keys).hint("merge"), join_keys
        )
        return joined.drop(*join_keys).withColumnRenamed("dst", "page")


def iterate_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no row is ``active``, materializing the state after each iteration."""
    state = materialize(state)
    while not state.filter("active").isEmpty():
        previous = state
        state = materialize_with_cleanup(step, state)
        release(previous)
    return state


def propagate_changes(state: DataFrame, send: Step, update: Update) -> DataFrame:
    """Apply ``update(state, send(active rows))`` until no ``page`` is ``active``.

    When few pages are active, each step shuffles and writes only the pages the frontier has visited,
    instead of rewriting the full state.
    """
    state = materialize(state)
    while num_active := state.filter("active").count():
        if row_count(state) - num_active >= max(
            MIN_IDLE_PAGES, _IDLE_PER_ACTIVE_PAGE * num_active
        ):
            next_state = _advance_frontier(state, send, update)
        else:
            next_state = materialize(update(state, send(state.filter("active"))))
        release(state)
        state = next_state
    return state


def _advance_frontier(state: DataFrame, send: Step, update: Update) -> DataFrame:
    """Iterate on the visited pages only, until they converge or the cost matches one step on the full state."""
    frontier = materialize(state.filter("active"))
    rows_written = 0
    while rows_written < row_count(state) and not frontier.filter("active").isEmpty():
        messages = send(frontier.filter("active"))
        new_pages = materialize(
            messages.select("page").distinct().join(frontier, "page", "left_anti")
        )
        new_page_state = state.join(broadcast_if_small(new_pages), "page", "left_semi")
        previous = frontier
        frontier = materialize(update(frontier.unionByName(new_page_state), messages))
        release(previous, new_pages)
        rows_written += row_count(frontier)
    merged = materialize(
        state.join(broadcast_if_small(frontier), "page", "left_anti").unionByName(
            frontier
        )
    )
    release(frontier)
    return merged
