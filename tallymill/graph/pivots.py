"""Graph contraction that merges pages found to be strongly connected to a pivot page.

Most links in a web graph lie within a few giant strongly connected components. A forward-backward search from
high-degree pivots finds them at a byte or less per link (Slota, Rajamanickam and Madduri, IPDPS 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.functions.arrays import positions, sums
from tallymill.graph.blocks import Block, Inbox, Messages, LinkBlocks, total
from tallymill.operators.ranking import top_k
from tallymill.sources.scratch import materialize, release

# Pivot labels fit in one byte, with 0 reserved for "no pivot".
_PIVOTS = 255
_STEPS_PER_STAGE = 8
_STAGES = 4


def contract_pivot_components(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``page, head`` for all pages, and the distinct ``src, dst`` links between different heads.

    ``head`` is the page's representative: a pivot found to be mutually reachable with it, or else the page
    itself. A page is therefore strongly connected to its head even if the search stops before converging.
    """
    with LinkBlocks.directed(adjacency, distinct=True) as blocks:
        candidates = blocks.rows(
            blocks.run(None, _count_in_links),
            _select_pivot_candidates,
            "page bigint, ways double",
        )
        pivots = np.array(
            [
                row.page
                for row in reversed(
                    top_k(candidates, _PIVOTS, "ways", "page").collect()
                )
            ],
            np.int64,
        )

        def init_labels(block: Block, _: Inbox) -> Messages:
            labels = (positions(block.pages, pa.array(pivots)) + 1).astype(np.uint8)
            return block.keep(above=labels, below=labels)

        def assign_heads(block: Block, inbox: Inbox) -> np.ndarray:
            labels = inbox["above"].astype(np.intp)
            return np.where(
                (labels > 0) & (labels == inbox["below"]),
                pivots[labels - 1],
                block.pages.to_numpy(),
            )

        def send_heads(block: Block, inbox: Inbox) -> Messages:
            head = assign_heads(block, inbox)
            return [*block.keep(head=head), *block.to_sources("shown", head)]

        state = materialize(blocks.run(None, init_labels))
        for _ in range(_STAGES):
            state = blocks.advance(
                state,
                _send_pivot_labels,
                *[_merge_and_send_labels] * (_STEPS_PER_STAGE - 1),
                _merge_labels_and_count_changes
            )
            if not total(state, "changes"):
                break
        members = blocks.rows(
            state,
            lambda block, inbox: (block.pages, assign_heads(block, inbox)),
            "page bigint, head bigint",
        )
        head_links = blocks.rows(
            blocks.run(state, send_heads),
            _links_between_heads,
            "src bigint, dst bigint",
        )
    links = materialize(head_links.distinct())
    release(candidates, state, head_links)
    return members, links


def _count_in_links(block: Block, _: Inbox) -> Messages:
    return block.to_targets("links", np.bincount(block.slot, minlength=block.slots))


def _select_pivot_candidates(block: Block, inbox: Inbox) -> tuple:
    degree_product = block.degree * sums(block.route, inbox["links"], block.size)
    top_idx = np.argsort(degree_product, kind="stable")[-_PIVOTS:]
    return block.pages.take(top_idx), degree_product[top_idx]


def _send_pivot_labels(block: Block, marks: Inbox) -> Messages:
    forward_labels = np.zeros(block.slots, np.uint8)
    np.maximum.at(forward_labels, block.slot, marks["above"][block.source])
    yield from block.to_targets("from_above", forward_labels)
    yield from block.to_sources("from_below", marks["below"])
    yield from block.keep(above=marks["above"], below=marks["below"])


def _merge_pivot_labels(block: Block, inbox: Inbox) -> Inbox:
    """Return the highest pivot label seen so far upstream (``above``) and downstream (``below``) of each page."""
    upstream = inbox["above"].copy()
    downstream = inbox["below"].copy()
    np.maximum.at(upstream, block.route, inbox["from_above"])
    np.maximum.at(downstream, block.source, inbox["from_below"][block.slot])
    return {"above": upstream, "below": downstream}


def _merge_and_send_labels(block: Block, inbox: Inbox) -> Messages:
    return _send_pivot_labels(block, _merge_pivot_labels(block, inbox))


def _merge_labels_and_count_changes(block: Block, inbox: Inbox) -> Messages:
    labels = _merge_pivot_labels(block, inbox)
    return block.keep(
        **labels,
        changes=np.array(
            [sum(np.sum(labels[direction] != inbox[direction]) for direction in labels)]
        )
    )


def _links_between_heads(block: Block, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    src = inbox["head"][block.source]
    dst = inbox["shown"][block.slot]
    return src[src != dst], dst[src != dst]
