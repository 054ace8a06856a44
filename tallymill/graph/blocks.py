"""Block-partitioned link graph for iterative message-passing algorithms.

Pages are hash-partitioned into blocks, and each block stores its pages' outgoing links. Routing tables
of the pages shared between blocks are computed once. Blocks then exchange only compressed value vectors
in routing order, so a step shuffles no links or ids, just one value per block and target page.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, pmod, xxhash64

from tallymill.functions.arrays import (
    Values,
    pack,
    positions,
    run_starts,
    sorted_keys,
    sums,
    unpack,
)
from tallymill.links.adjacency import page_occurrences
from tallymill.session import tasks_for
from tallymill.sources.scratch import materialize, release

LINKS_PER_BLOCK = 2_000_000
PASSES_PER_CHECKPOINT = 10
_MAIL = "block int, sender int, topic string, body binary"
_MAIL_TYPES = {
    "block": pa.int32(),
    "sender": pa.int32(),
    "topic": pa.string(),
    "body": pa.binary(),
}

Inbox = dict[str, Values]
Messages = Iterable[tuple[int, str, Values]]


class Block:
    """Task-local view of one graph block.

    Link ``i`` goes from ``pages[source[i]]`` to the block's distinct target at index ``slot[i]``.
    ``ends`` holds the targets this block owns, and equals ``pages`` unless the graph is bipartite.
    ``route`` holds the indices into ``ends`` of the targets each block links to, ordered by block.
    """

    def __init__(self, block_id: int, layout: Inbox):
        self.number, self._layout = block_id, layout
        self.degree, self.slot, self.route = (
            layout[name].astype(np.intp) for name in ("degree", "slot", "route")
        )
        self.size = len(self.degree)
        self.slots = layout["slot_cuts"][-1]
        self.count = len(layout["slot_cuts"]) - 1
        self.source = np.repeat(np.arange(self.size), self.degree)
        self.pages = layout["pages"]["key"]
        self.ends = layout.get("ends", layout["pages"])["key"]

    def keep(self, **state: Values) -> Messages:
        """Carry state over to this block's next step."""
        return [(self.number, topic, values) for topic, values in state.items()]

    def announce(self, topic: str, values: Values) -> Messages:
        """Broadcast a small set of values to every block."""
        return [(block_id, topic, values) for block_id in range(self.count)]

    def to_targets(self, topic: str, slot_values: Values) -> Messages:
        """Send one value to each distinct target. Values are received in ``route`` order."""
        return self.to_homes(topic, lambda span: slot_values[span])

    def to_homes(self, topic: str, get_values: Callable[[slice], Values]) -> Messages:
        """Send each block the result of ``get_values`` for the range of slots it owns."""
        return _split_by_block(
            self.number, topic, self._layout["slot_cuts"], get_values
        )

    def to_sources(self, topic: str, target_values: Values) -> Messages:
        """Send each target's value to the blocks that link to it. Each receives one value per slot."""
        return _split_by_block(
            self.number,
            topic,
            self._layout["route_cuts"],
            lambda span: target_values.take(self.route[span]),
        )

    def sum_by_slot(self, page_values: np.ndarray) -> np.ndarray:
        """Sum the source pages' values over the links to each distinct target."""
        return sums(self.slot, page_values[self.source], self.slots)

    def votes_for_hubs(self, page_values: np.ndarray) -> pa.Table:
        """Count each hub's neighbours in this block by value, returning ``home, hub, value, cnt``."""
        links = self._layout["hub_links"]
        votes = links.append_column(
            "value", pa.array(page_values[self.source[links["link"].to_numpy()]])
        )
        vote_counts = votes.group_by(
            ["home", "hub", "value"], use_threads=False
        ).aggregate([("link", "count")])
        return vote_counts.rename_columns({"link_count": "cnt"})

    def deal(self, topic: str, rows: pa.Table, block_ids: np.ndarray) -> Messages:
        """Send each row to the corresponding block in ``block_ids``."""
        order = np.argsort(block_ids, kind="stable")
        offsets = np.searchsorted(block_ids[order], np.arange(self.count + 1))
        return _split_by_block(
            self.number, topic, offsets, lambda span: rows.take(order[span])
        )


BlockFunction = Callable[[Block, Inbox], Messages]


class LinkBlocks:
    """An edge list of about ``size`` ``src, dst`` rows, partitioned into blocks. Use as a context manager.

    A null ``dst`` declares a page without adding a link. Unless ``bipartite``, every target is also a page.
    The cached blocks are backed by a materialized table, so Spark can rebuild them after executor loss. All
    per-step data is passed as messages: a DataFrame of serialized values keyed by block and topic.
    """

    def __init__(
        self,
        links: DataFrame,
        size: int,
        bipartite: bool = False,
        distinct: bool = False,
        hubs: Iterable[int] = (),
    ):
        num_blocks = self._count = tasks_for(links.sparkSession, size, LINKS_PER_BLOCK)
        hubs = self.hubs = list(hubs)

        def assign_slots(key, rows):
            return _serialize_messages(
                key[0].as_py(),
                _assign_target_slots(key[0].as_py(), num_blocks, rows, distinct, hubs),
            )

        def build_layout(key, messages):
            return _serialize_messages(
                key[0].as_py(),
                _build_block_layout(
                    key[0].as_py(), num_blocks, _inbox_from_table(messages), bipartite
                ),
            )

        assigned_df = links.withColumn("block", self._home("src"))
        if num_blocks > 1:
            # Add a placeholder row per block so blocks that own targets but no sources still get a layout.
            placeholders_df = links.sparkSession.range(0, num_blocks, 1, 1).selectExpr(
                "int(id) AS block"
            )
            assigned_df = assigned_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
        partitioned_df = self._dealt(assigned_df).withColumn("home", self._home("dst"))
        slots_df = partitioned_df.groupBy("block").applyInArrow(assign_slots, _MAIL)
        self._stored = materialize(
            self._dealt(slots_df).groupBy("block").applyInArrow(build_layout, _MAIL)
        )
        self._blocks = self._dealt(self._stored).sortWithinPartitions("block").persist()
        # Populate the cache eagerly; later query plans can only rely on its partitioning once it is filled.
        self._blocks.write.format("noop").mode("append").save()

    @classmethod
    def directed(cls, adjacency: DataFrame, distinct: bool = False) -> "LinkBlocks":
        """Build a directed graph from all pages and links in an adjacency table."""
        adjacency = materialize(adjacency.select("src", "targets"))
        links = adjacency.select("src", explode_outer("targets").alias("dst"))
        blocks = cls(links, _count_page_occurrences(adjacency), distinct=distinct)
        release(adjacency)
        return blocks

    @classmethod
    def undirected(cls, adjacency: DataFrame, to_self: bool = False) -> "LinkBlocks":
        """Build an undirected graph with one link from each page to each neighbour, plus self-loops if ``to_self``.

        A hub (a page with enough links to fill a block) stores only its links to hubs. It receives its
        neighbours' values through :meth:`Block.votes_for_hubs`.
        """
        adjacency = materialize(adjacency.select("src", "targets"))
        occurrences_df = page_occurrences(adjacency, "src")
        hubs_df = (
            occurrences_df.groupBy("page")
            .count()
            .filter(col("count") > LINKS_PER_BLOCK)
        )
        hubs = [row.page for row in hubs_df.collect()]
        links = occurrences_df.selectExpr(
            "stack(2, src, page, page, src) AS (src, dst)"
        )
        links = links.filter(~col("src").isin(hubs) | col("dst").isin(hubs))
        self_loop_df = occurrences_df.select("page").distinct() if to_self else hubs_df
        if to_self or hubs:
            links = links.union(self_loop_df.select("page", "page"))
        if not to_self:
            links = links.selectExpr("src", "nullif(dst, src) AS dst")
        blocks = cls(
            links, 2 * _count_page_occurrences(adjacency), distinct=True, hubs=hubs
        )
        release(adjacency)
        return blocks

    def __enter__(self) -> "LinkBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        release(self._stored)

    def run(self, messages: DataFrame | None, *steps: BlockFunction) -> DataFrame:
        """Apply each step to all blocks in sequence and return the final messages."""
        for step in steps:
            messages = self._apply(
                messages,
                lambda block, inbox, step=step: _serialize_messages(
                    block.number, step(block, inbox)
                ),
                _MAIL,
            )
        return messages

    def advance(self, state: DataFrame, *steps: BlockFunction) -> DataFrame:
        """Call :meth:`run` on the materialized ``state``, materialize the result and release the old state."""
        next_state = materialize(self.run(state, *steps))
        release(state)
        return next_state

    def hold(self, state: DataFrame) -> "HeldState":
        """Cache messages as iteration state, co-partitioned with the blocks."""
        return HeldState(self._stored, state, self._count)

    def rows(
        self,
        messages: DataFrame,
        columns: Callable[[Block, Inbox], Iterable],
        schema: str,
    ) -> DataFrame:
        """Build and materialize a DataFrame by applying ``columns`` to each block and its inbox."""
        col_names = [column.split()[0] for column in schema.split(",")]
        return materialize(
            self._apply(
                messages,
                lambda block, inbox: pa.table(list(columns(block, inbox)), col_names),
                schema,
            )
        )

    def mail(self, pages: DataFrame, topic: str) -> DataFrame:
        """Convert rows to messages addressed to the block that owns each row's ``page``."""

        def serialize_rows(key, rows):
            return _serialize_messages(key[0].as_py(), [(key[0].as_py(), topic, rows)])

        return (
            self._dealt(pages.withColumn("block", self._home("page")))
            .groupBy("block")
            .applyInArrow(serialize_rows, _MAIL)
        )

    def _home(self, col_name: str) -> Column:
        return pmod(xxhash64(col_name), lit(self._count)).cast("int")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # Use at least two partitions, because Spark reshuffles a single partition before a cogroup.
        return rows.repartitionById(max(self._count, 2), "block")

    def _apply(
        self,
        messages: DataFrame | None,
        block_fn: Callable[[Block, Inbox], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_block(key, layout, block_messages):
            return block_fn(
                Block(key[0].as_py(), _inbox_from_table(layout)),
                _inbox_from_table(block_messages),
            )

        messages = (
            self._stored.filter("topic = 'slot_cuts'") if messages is None else messages
        )
        grouped_messages = self._dealt(messages.toDF(*messages.columns)).groupBy(
            "block"
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(process_block, schema)
        )


class HeldState:
    """Cached iteration state, co-partitioned with the blocks. Use as a context manager.

    Unlike a DataFrame, a pair RDD preserves its partitioning through a Python step, so a pass shuffles
    only the messages between blocks. The state is checkpointed every few passes to bound
    recomputation after executor loss.
    """

    def __init__(self, layout: DataFrame, state: DataFrame, num_blocks: int):
        self._spark = layout.sparkSession
        self._count = num_blocks
        self._passes = 0
        self._stored = []
        self._layout, self._state = _cache_rdd(
            self._keyed(layout, "layout")
        ), _cache_rdd(self._keyed(state, "inbox"))

    def __enter__(self) -> "HeldState":
        return self

    def __exit__(self, *_) -> None:
        self._layout.unpersist()
        self._state.unpersist()
        release(*self._stored)

    def advance(self, *steps: BlockFunction) -> None:
        """Run the steps in order, each with the state in its inbox. The last step's output becomes the new state."""
        self._passes += 1
        if self._passes % PASSES_PER_CHECKPOINT:
            next_state = self._run(steps, stays=True)
        else:
            old_checkpoints, self._stored = self._stored, [
                materialize(self.mail(*steps))
            ]
            release(*old_checkpoints)
            next_state = self._keyed(self._stored[0], "inbox")
        previous_state, self._state = self._state, _cache_rdd(next_state)
        previous_state.unpersist()

    def mail(self, *steps: BlockFunction) -> DataFrame:
        """Return the messages from running ``steps`` on the state, or the state itself if there are no steps."""
        return self._spark.createDataFrame(
            self._run(steps).map(lambda row: row[1][1]), _MAIL
        )

    def total(self, topic: str) -> float:
        """Sum the per-block scalars stored in the state under ``topic``."""
        messages = (
            self._state.map(lambda row: row[1][1])
            .filter(lambda message: message["topic"] == topic)
            .collect()
        )
        return _build_inbox(messages)[topic].sum().item() if messages else 0

    def _keyed(self, messages: DataFrame, kind: str) -> RDD:
        return messages.rdd.map(
            lambda message: (message.block, (kind, message.asDict()))
        ).partitionBy(self._count)

    def _run(self, steps: tuple[BlockFunction, ...], stays: bool = False) -> RDD:
        layout_and_state = self._layout.union(self._state)
        messages = self._state
        for step_number, step in enumerate(steps, 1):
            rows = (
                layout_and_state
                if step_number == 1
                else layout_and_state.union(messages.partitionBy(self._count))
            )
            # A union of co-partitioned RDDs needs no additional shuffle.
            messages = rows.partitionBy(self._count).mapPartitions(
                partial(_run_partition_step, step), stays and step_number == len(steps)
            )
        return messages


def filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter messages to the given topics."""
    return messages.filter(col("topic").isin(*topics))


def collect_scalars(messages: DataFrame, topic: str) -> np.ndarray:
    """Collect the scalar that each block emitted under ``topic``."""
    payloads = [
        bytes(row.body) for row in sorted(filter_by_topics(messages, topic).collect())
    ]
    return unpack(payloads) if payloads else np.zeros(0, np.int64)


def total(messages: DataFrame, topic: str) -> float:
    """Sum the per-block scalars under ``topic`` in the materialized ``messages``."""
    return collect_scalars(messages, topic).sum().item()


def _count_page_occurrences(adjacency: DataFrame) -> int:
    return adjacency.select(F.sum(1 + F.size("targets"))).first()[0] or 0


def _serialize_messages(sender: int, messages: Messages) -> pa.Table:
    rows = [
        dict(zip(_MAIL_TYPES, (block_id, sender, topic, pack(values))))
        for block_id, topic, values in messages
    ]
    return pa.Table.from_pylist(rows, pa.schema(_MAIL_TYPES))


def _cache_rdd(rows: RDD) -> RDD:
    rows.persist(StorageLevel.MEMORY_AND_DISK).count()
    return rows


def _run_partition_step(step: BlockFunction, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Run ``step`` on a partition's ``block, (kind, message)`` rows, which all belong to one block."""
    messages_by_kind = defaultdict(list)
    for _, (kind, message) in rows:
        messages_by_kind[kind].append(message)
    if messages_by_kind:
        block = Block(
            messages_by_kind["layout"][0]["block"],
            _build_inbox(messages_by_kind["layout"]),
        )
        for message in _serialize_messages(
            block.number, step(block, _build_inbox(messages_by_kind["inbox"]))
        ).to_pylist():
            yield message["block"], ("inbox", message)


def _inbox_from_table(messages: pa.Table) -> Inbox:
    return _build_inbox(messages.to_pylist())


def _build_inbox(messages: list[dict]) -> Inbox:
    """Group message payloads by topic and deserialize them in sender order."""
    payloads_by_topic = defaultdict(list)
    for message in sorted(messages, key=lambda message: message["sender"]):
        payloads_by_topic[message["topic"]].append(message["body"])
    return {topic: unpack(payloads) for topic, payloads in payloads_by_topic.items()}


def _split_by_block(
    sender: int, topic: str, offsets: np.ndarray, get_values: Callable[[slice], Values]
) -> Iterator:
    """Yield a message per block with a non-empty slice. The sender always gets one, so every inbox has the topic."""
    for block_id, (start, end) in enumerate(
        zip(offsets.tolist(), offsets[1:].tolist())
    ):
        if start < end or block_id == sender:
            yield block_id, topic, get_values(slice(start, end))


def _assign_target_slots(
    block_id: int, num_blocks: int, rows: pa.Table, distinct: bool, hubs: list[int]
) -> Messages:
    """Assign a slot to each distinct target and notify the block that owns the target."""
    sources = sorted_keys(rows["src"])
    targets = sorted_keys(rows["dst"])
    links = rows.drop_null()
    target_idx = positions(links["dst"], targets)
    owners = np.zeros(len(targets), np.int32)
    owners[target_idx] = links["home"].to_numpy()
    order = np.argsort(owners, kind="stable")
    targets = targets.take(order)
    owners = owners[order]
    link_keys = np.sort(
        positions(links["src"], sources) * len(targets) + np.argsort(order)[target_idx]
    )
    source_idx, slots = np.divmod(
        link_keys[run_starts(link_keys)] if distinct else link_keys, len(targets)
    )
    offsets = np.searchsorted(owners, np.arange(num_blocks + 1))
    requests = pa.table(
        {"key": targets, "by": np.full(len(targets), block_id, np.int32)}
    )
    yield from _split_by_block(block_id, "asked", offsets, lambda span: requests[span])
    hub_link_idx = np.flatnonzero(
        positions(targets, pa.array(hubs, targets.type))[slots] >= 0
    )
    yield block_id, "hub_links", pa.table(
        {
            "link": hub_link_idx,
            "hub": targets.take(slots[hub_link_idx]),
            "home": owners[slots[hub_link_idx]],
        }
    )
    yield block_id, "sources", pa.table(
        {"key": sources, "degree": np.bincount(source_idx, minlength=len(sources))}
    )
    yield block_id, "slot", slots.astype(np.int32)
    yield block_id, "slot_cuts", offsets


def _build_block_layout(
    block_id: int, num_blocks: int, inbox: Inbox, bipartite: bool
) -> Messages:
    """Index the pages this block owns and build the routing table of pages each block requested."""
    requests = inbox.pop("asked")
    sources = inbox.pop("sources")
    if bipartite:
        pages = sorted_keys(sources["key"])
        owned_targets = sorted_keys(requests["key"])
        inbox["ends"] = pa.table({"key": owned_targets})
    else:
        pages = owned_targets = sorted_keys(
            pa.concat_tables([sources.select(["key"]), requests.select(["key"])])["key"]
        )
    inbox["pages"], inbox["degree"] = pa.table({"key": pages}), np.zeros(
        len(pages), np.int32
    )
    inbox["degree"][positions(sources["key"], pages)] = sources["degree"].to_numpy()
    inbox["route"] = positions(requests["key"], owned_targets).astype(np.int32)
    inbox["route_cuts"] = np.searchsorted(
        requests["by"].to_numpy(), np.arange(num_blocks + 1)
    )
    return [(block_id, topic, values) for topic, values in inbox.items()]
