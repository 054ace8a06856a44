"""K-core decomposition of the link graph. Link direction, duplicate links and self-links are ignored."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from tallymill.functions.arrays import run_starts, sums
from tallymill.graph.blocks import Block, Inbox, Messages, LinkBlocks, total
from tallymill.graph.components import label_connected_components
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize, release, materialize_with_cleanup

_STEPS_PER_STAGE = 11
_STAGES_BEFORE_CASCADE = 4


def link_core(adjacency: DataFrame) -> DataFrame:
    """Return ``page, core``: the largest k for which the page is in a subgraph of minimum degree k.

    Each page's upper bound starts at its degree and is repeatedly lowered to the largest k for which k
    neighbours have a bound of at least k (Montresor, De Pellegrini and Miorandi, TPDS 2013).
    Links are partitioned once, and each step shuffles only the bounds, at a few bits each.
    """
    with LinkBlocks.undirected(adjacency) as blocks:
        state = materialize(blocks.run(None, _init_bounds))
        for stage in count():
            if stage >= _STAGES_BEFORE_CASCADE:
                previous, state = state, materialize_with_cleanup(
                    _cascade_decrements, state, blocks
                )
                release(previous)
            state = blocks.advance(
                state,
                _send_bounds,
                *[_update_and_send_bounds] * (_STEPS_PER_STAGE - 1),
                _update_bounds_and_count_changes,
            )
            if not total(state, "falls"):
                break
        cores = blocks.rows(
            state,
            lambda block, inbox: (block.pages, inbox["bound"]),
            "page bigint, core int",
        )
    release(state)
    return cores


def _init_bounds(block: Block, _: Inbox) -> Messages:
    return block.keep(bound=np.full(block.size, np.iinfo(np.int32).max, np.int32))


def _send_bounds(block: Block, inbox: Inbox) -> Messages:
    bound = inbox["bound"]
    votes = block.votes_for_hubs(bound)
    yield from block.keep(bound=bound)
    yield from block.to_sources("heard", bound)
    yield from block.deal("hub_votes", votes, votes["home"].to_numpy())


def _update_and_send_bounds(block: Block, inbox: Inbox) -> Messages:
    return _send_bounds(block, {"bound": _compute_bounds(block, inbox)})


def _update_bounds_and_count_changes(block: Block, inbox: Inbox) -> Messages:
    bound = _compute_bounds(block, inbox)
    return block.keep(bound=bound, falls=np.array([np.sum(bound < inbox["bound"])]))


def _neighbour_bounds(
    block: Block, inbox: Inbox
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds of each page's neighbours as parallel arrays of page index, bound and count."""
    votes = block.source, inbox["heard"][block.slot], np.ones(len(block.slot), np.int8)
    if not len(hub_votes := inbox["hub_votes"]):
        return votes
    hub_idx = np.searchsorted(block.pages.to_numpy(), hub_votes["hub"].to_numpy())
    non_hub = ~np.isin(block.source, hub_idx)
    hub_columns = (hub_idx, hub_votes["value"].to_numpy(), hub_votes["cnt"].to_numpy())
    return tuple(
        np.append(column[non_hub], hub_column)
        for column, hub_column in zip(votes, hub_columns)
    )


def _support_slack(
    bound: np.ndarray,
    page_idx: np.ndarray,
    neighbour_bound: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each page's support (neighbours with an equal or higher bound) minus its own bound."""
    return (
        sums(page_idx, counts * (neighbour_bound >= bound[page_idx]), len(bound))
        - bound
    )


def _compute_bounds(block: Block, inbox: Inbox) -> np.ndarray:
    votes = _neighbour_bounds(block, inbox)
    needs_update = _support_slack(inbox["bound"], *votes) < 0
    vote_idx = np.flatnonzero(needs_update[votes[0]])
    vote_idx = vote_idx[np.argsort((votes[0][vote_idx] << 32) - votes[1][vote_idx])]
    page_idx, neighbour_bound, counts = (column[vote_idx] for column in votes)
    starts = run_starts(page_idx)
    support = np.cumsum(counts, dtype=np.int64)
    support -= np.repeat(
        (support - counts)[starts], np.diff(starts, append=len(page_idx))
    )
    bound = inbox["bound"] * ~needs_update
    bound[page_idx[starts]] = np.maximum.reduceat(
        np.minimum(neighbour_bound, support), starts
    )
    return bound


def _cascade_decrements(state: DataFrame, blocks: LinkBlocks) -> DataFrame:
    """Batch the decrements that would otherwise propagate one hop per step, such as along a long chain.

    A page is tight if its bound has no slack. In a connected group of tight pages with the same
    bound, lowering one bound lowers them all.
    """
    cascade_links = blocks.rows(
        blocks.run(state, _send_bounds, _send_tight_page_ids),
        _find_cascade_links,
        "src bigint, dst bigint",
    )
    pages = cascade_links.selectExpr("explode(array(src, dst)) AS page").distinct()
    labels = materialize(label_connected_components(pages, cascade_links))
    affected_labels = (
        labels.join(cascade_links.filter("src = dst").selectExpr("src AS page"), "page")
        .select("label")
        .distinct()
    )
    affected_pages = join_lookup(labels, affected_labels, "label").select("page")
    return blocks.run(
        state.union(blocks.mail(affected_pages, "fallen")), _decrement_bounds
    )


def _send_tight_page_ids(block: Block, inbox: Inbox) -> Messages:
    bound = inbox["bound"]
    slack = _support_slack(bound, *_neighbour_bounds(block, inbox))
    yield from block.keep(tight=bound * (slack <= 0), pushed=slack < 0)
    yield from block.announce("falling", np.unique(bound[slack < 0]))
    yield from block.to_sources("heard", bound * (slack <= 0))
    yield from block.to_sources("ids", block.pages.to_numpy() * (slack <= 0))


def _find_cascade_links(block: Block, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Return the links between tight pages that share a bound which some page has to lower.

    Pages that have to lower their bound are marked with a self-link.
    """
    ids = block.pages.to_numpy()
    tight_bound = inbox["tight"]
    link_mask = np.isin(tight_bound, inbox["falling"])[block.source] & (
        tight_bound[block.source] == inbox["heard"][block.slot]
    )
    src = ids[block.source[link_mask]]
    dst = inbox["ids"][block.slot[link_mask]]
    seed_ids = ids[inbox["pushed"]]
    return np.append(src, seed_ids), np.append(dst, seed_ids)


def _decrement_bounds(block: Block, inbox: Inbox) -> Messages:
    affected_pages = inbox["fallen"]["page"].to_numpy() if "fallen" in inbox else []
    return block.keep(
        bound=inbox["bound"] - np.isin(block.pages.to_numpy(), affected_pages)
    )
