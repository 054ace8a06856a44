"""Weakly connected components, strongly connected components and communities of the link graph."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.arrays import run_starts
from tallymill.graph.blocks import Block, Inbox, Messages, LinkBlocks
from tallymill.graph.paths import look_upstream
from tallymill.graph.pivots import contract_pivot_components
from tallymill.links.adjacency import (
    all_pages,
    symmetrize_links,
    link_edges,
    reverse_links,
    undirected_links,
)
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.session import map_concurrently
from tallymill.sources.scratch import (
    materialize,
    release,
    row_count,
    materialize_with_cleanup,
)

_PASSES_PER_CHECKPOINT = 5


def join_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join materialized links to ``page, label`` rows on both endpoints, adding ``src_label, dst_label``."""
    labels, labelled = materialize(labels), links
    for endpoint in ("src", "dst"):
        join_keys = links.select(col(endpoint).alias("page"))
        joined = join_lookup(
            labelled.withColumn("page", col(endpoint)),
            labels,
            "page",
            keys_from=join_keys,
        )
        labelled = joined.select(
            *labelled.columns, col("label").alias(f"{endpoint}_label")
        )
    return labelled


def label_connected_components(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``label`` column to ``pages`` holding a representative page of each weakly connected component.

    Each iteration merges every page into a nearby page with a low hash, then repeats on the contracted
    graph with a new hash seed. This takes a logarithmic number of iterations even on a chain (Bögeholz,
    Brand and Todor, ICDE 2020).
    """
    links = materialize(undirected_links(links))
    merges = []
    while row_count(links):
        merges.append(
            materialize_with_cleanup(_choose_merge_targets, links, len(merges))
        )
        previous = links
        links = materialize_with_cleanup(_contract_links, links, merges[-1])
        release(previous)
    release(links)
    if not merges:
        return pages.withColumn("label", col("page"))
    labels = merges.pop()
    for earlier in reversed(merges):
        later = labels
        labels = materialize_with_cleanup(_compose_labels, earlier, labels)
        release(earlier, later)
    return pages.join(labels, "page", "left").withColumn(
        "label", coalesce("label", "page")
    )


def _contract_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    return undirected_links(
        join_endpoint_labels(links, labels).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
    )


def _compose_labels(earlier: DataFrame, later: DataFrame) -> DataFrame:
    mapping = earlier.toDF("start", "page")
    joined = join_lookup(mapping, later, "page", "left", keys_from=mapping)
    return joined.select("start", coalesce("label", "page")).toDF("page", "label")


def _choose_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    """Return ``page, label``: the lowest-hash page within one hop of each page's lowest-hash neighbour.

    Looking two hops ahead merges a hub with all of its leaves in a single iteration.
    """
    src_hash, dst_hash = (xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst"))
    min_neighbours = materialize(
        symmetrize_links(links).groupBy("src").agg(min_by("dst", dst_hash).alias("dst"))
    )
    one_hop = min_neighbours.toDF("page", "src")
    two_hop = join_lookup(one_hop, min_neighbours, "src", keys_from=one_hop)
    return two_hop.select(
        "page",
        when(src_hash < dst_hash, col("src")).otherwise(col("dst")).alias("label"),
    )


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    """Return ``label, component, component_size``, using the smallest page id as the component id."""
    return labels.groupBy("label").agg(
        F.min("page").alias("component"), count("*").alias("component_size")
    )


def link_components(adjacency: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``page, component, component_size``."""
    adjacency = materialize(adjacency.select("src", "targets"))
    labels = materialize(
        label_connected_components(all_pages(adjacency), link_edges(adjacency))
    )
    return join_lookup(labels, _assign_component_ids(labels), "label").drop("label")


def strong_components(adjacency: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``page, component, component_size, no_exit``.

    ``no_exit`` marks sink components, which have no links to any other component.
    """
    members, links = contract_pivot_components(adjacency)
    head_labels = materialize(
        _label_strong_components(
            materialize(members.selectExpr("head AS page").distinct()), links
        )
    )
    exit_links = join_endpoint_labels(links, head_labels).filter(
        "src_label != dst_label"
    )
    labels_with_exit = exit_links.selectExpr(
        "src_label AS label", "true AS has_exit"
    ).distinct()
    labels = materialize(
        join_lookup(members, head_labels.toDF("head", "label"), "head").drop("head")
    )
    components = _assign_component_ids(labels).join(labels_with_exit, "label", "left")
    return join_lookup(labels, components, "label").select(
        "page", "component", "component_size", isnull("has_exit").alias("no_exit")
    )


def _label_strong_components(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``page, label`` with one label per strongly connected component.

    Each iteration finds the minimum hash upstream and downstream of every page. If the two match, the
    page is in the component of the page with that hash. A page with no cycle on one side is a singleton.
    The remaining pages can share a component only if they have the same pair of hashes, so the graph is
    split by that pair and the process repeats. Hashing a 64-bit id is one-to-one, so labels cannot collide.
    """
    page_hash = xxhash64("page")
    results = [pages.select("page", page_hash.alias("label")).limit(0)]
    while not pages.isEmpty():
        search = partial(look_upstream, pages, mark=page_hash)
        upstream, downstream = map_concurrently(
            pages.sparkSession, search, (links, reverse_links(links))
        )
        label = (
            when(isnotnull("depth") | isnotnull("height"), page_hash)
            .when(col("lowest") == col("lowest_below"), col("lowest"))
            .alias("label")
        )
        joined = upstream.join(
            downstream.toDF("page", "height", "lowest_below"), "page"
        )
        labelled = materialize(joined.select("page", label, "lowest", "lowest_below"))
        results.append(labelled.filter("label IS NOT NULL").select("page", "label"))
        unresolved = labelled.filter("label IS NULL").withColumn(
            "label", struct("lowest", "lowest_below")
        )
        pages = unresolved.select("page")
        internal_links = join_endpoint_labels(
            links, unresolved.select("page", "label")
        ).filter("src_label = dst_label")
        links = materialize(internal_links.select("src", "dst"))
    return reduce(DataFrame.union, results)


def link_communities(adjacency: DataFrame, passes: int = 10) -> DataFrame:
    """Return ``page, community, community_size`` after a fixed number of label propagation passes.

    In each pass, all pages synchronously adopt the most frequent label among their own and their
    neighbours'; ties go to the larger label. Each task counts the votes for one block of bounded size.
    """
    with LinkBlocks.undirected(adjacency, to_self=True) as blocks:
        pass_steps = (
            [_shuffle_hub_votes, _send_labels, _update_labels]
            if blocks.hubs
            else [_send_labels, _update_labels]
        )
        state = materialize(
            blocks.run(None, lambda block, _: block.keep(label=block.pages.to_numpy()))
        )
        for completed in range(0, passes, _PASSES_PER_CHECKPOINT):
            state = blocks.advance(
                state, *pass_steps * min(_PASSES_PER_CHECKPOINT, passes - completed)
            )
        labels = blocks.rows(
            state,
            lambda block, inbox: (block.pages, inbox["label"]),
            "page bigint, community bigint",
        )
    release(state)
    sizes = count_by(labels, "community", name="community_size")
    return join_lookup(labels, sizes, "community").select(
        "page", "community", "community_size"
    )


def _shuffle_hub_votes(block: Block, inbox: Inbox) -> Messages:
    """Hash-partition hub votes by label so that no single task receives all of them."""
    votes = block.votes_for_hubs(inbox["label"])
    hashes = votes["value"].to_numpy().view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) >> np.uint64(32)
    return [
        *block.keep(label=inbox["label"]),
        *block.deal("hub_votes", votes, hashes.astype(int) % block.count),
    ]


def _send_labels(block: Block, inbox: Inbox) -> Messages:
    yield from block.to_sources("shown", inbox["label"])
    if "hub_votes" in inbox:
        votes = (
            inbox["hub_votes"]
            .group_by(["home", "hub", "value"], use_threads=False)
            .aggregate([("cnt", "sum")])
        )
        top_votes = _top_vote_per_hub(votes)
        yield from block.deal("hub_votes", top_votes, top_votes["home"].to_numpy())


def _top_vote_per_hub(votes: pa.Table) -> pa.Table:
    votes = votes.sort_by(
        [(column, "descending") for column in ("hub", "cnt_sum", "value")]
    )
    return votes.take(run_starts(votes["hub"].to_numpy()))


def _update_labels(block: Block, inbox: Inbox) -> Messages:
    labels, slot_label_idx = np.unique(inbox["shown"], return_inverse=True)
    vote_keys, counts = np.unique(
        block.source * len(labels) + slot_label_idx[block.slot], return_counts=True
    )
    page_idx, label_idx = np.divmod(vote_keys, len(labels))
    new_labels = labels[
        np.maximum.reduceat(counts * len(labels) + label_idx, run_starts(page_idx))
        % len(labels)
    ]
    if "hub_votes" in inbox:
        top_votes = _top_vote_per_hub(inbox["hub_votes"])
        new_labels[
            np.searchsorted(block.pages.to_numpy(), top_votes["hub"].to_numpy())
        ] = top_votes["value"].to_numpy()
    return block.keep(label=new_labels)
