"""Page importance scores. Duplicate links and self-links are counted."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.arrays import sums
from tallymill.graph.blocks import (
    Block,
    Inbox,
    Messages,
    LinkBlocks,
    filter_by_topics,
    total,
)
from tallymill.graph.reach import estimate_reach
from tallymill.sources.scratch import materialize, release

_STEPS_PER_CHECK = 5
_PASSES_PER_CHECKPOINT = 5
# Contributions are rounded to this fraction of the tolerance, which halves their shuffle size.
_SCORE_RESOLUTION = 1e-9
# Only 36 of a score's 52 mantissa bits are sent, giving a relative error below 1e-11 per step.
_DROPPED_BITS = 16


def _normalize_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return ``page`` and each column divided by its total. The input is materialized because it is read twice."""
    scores = materialize(scores)
    totals = scores.select(*map(F.sum, columns)).first()
    return scores.select(
        "page",
        *(
            (col(name) / (col_sum or 1.0)).alias(name)
            for name, col_sum in zip(columns, totals)
        ),
    )


def _sum_incoming_scores(block: Block, inbox: Inbox) -> np.ndarray:
    return sums(block.route, inbox["passed"], block.size)


def page_rank(
    adjacency: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return PageRank as ``page, score``. Scores sum to 1, each with a relative error within ``tolerance``.

    Scores are proportional to the solution of ``y = 1 + damping * (in-link contributions of y)``,
    which needs no special handling of dangling pages. Starting from 0, ``y`` increases monotonically. Once
    a batch of steps adds at most a fraction ``s`` of what the first batch added to each page, all later
    batches together add at most ``s * y``. This bounds the error of every page, not just the average.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    resolution = 2.0 ** math.floor(math.log2(_SCORE_RESOLUTION * min(tolerance, 1)))

    def send_contributions(
        block: Block, delta: np.ndarray, batch_delta: np.ndarray
    ) -> Messages:
        contributions = block.sum_by_slot(damping * delta / np.maximum(block.degree, 1))
        yield from block.to_targets(
            "passed", np.rint(contributions / resolution) * resolution
        )
        yield from block.keep(added=batch_delta)

    def init_scores(block: Block, _: Inbox) -> Messages:
        return send_contributions(block, np.ones(block.size), np.ones(block.size))

    def start_batch(block: Block, inbox: Inbox) -> Messages:
        return send_contributions(block, inbox["gain"], np.zeros(block.size))

    def propagate(block: Block, inbox: Inbox) -> Messages:
        delta = _sum_incoming_scores(block, inbox)
        return send_contributions(block, delta, inbox["added"] + delta)

    def check_convergence(block: Block, inbox: Inbox) -> Messages:
        delta = _sum_incoming_scores(block, inbox)
        batch_delta = inbox["added"] + delta
        first_batch_delta = inbox.get("first", batch_delta)
        num_active = np.array(
            [np.sum(batch_delta / first_batch_delta > tolerance / (1 + tolerance))]
        )
        return block.keep(
            gain=delta,
            score=inbox.get("score", 0) + batch_delta,
            first=first_batch_delta,
            active=num_active,
        )

    with LinkBlocks.directed(adjacency) as blocks:
        state = materialize(
            blocks.run(
                None,
                init_scores,
                *[propagate] * (_STEPS_PER_CHECK - 2),
                check_convergence,
            )
        )
        while total(state, "active"):
            deltas = blocks.run(
                filter_by_topics(state, "gain"),
                start_batch,
                *[propagate] * (_STEPS_PER_CHECK - 1),
            )
            previous, state = state, materialize(
                blocks.run(
                    deltas.union(filter_by_topics(state, "score", "first")),
                    check_convergence,
                )
            )
            release(previous)
        scores = blocks.rows(
            state,
            lambda block, inbox: (block.pages, inbox["score"]),
            "page bigint, score double",
        )
    release(state)
    return _normalize_scores(scores, "score")


def hubs_and_authorities(adjacency: DataFrame, passes: int = 20) -> DataFrame:
    """Return ``page, hub, authority`` after a fixed number of passes of Kleinberg's HITS algorithm.

    Good authorities are linked from good hubs, and good hubs link to good authorities. Each column sums to 1.
    """
    if passes < 1:
        raise ValueError(f"at least one pass is needed, not {passes}")
    with LinkBlocks.directed(adjacency) as blocks:
        state = materialize(
            blocks.run(None, _send_initial_hub_scores, _store_authority_scores)
        )
        for completed in range(1, passes, _PASSES_PER_CHECKPOINT):
            extra_steps = [_sum_and_send_authority_scores, _send_hub_scores] * (
                min(_PASSES_PER_CHECKPOINT, passes - completed) - 1
            )
            state = blocks.advance(
                state,
                _send_authority_scores,
                _send_hub_scores,
                *extra_steps,
                _store_authority_scores,
            )
        scores = blocks.rows(
            state.union(blocks.run(state, _send_authority_scores)),
            lambda block, inbox: (
                block.pages,
                _compute_hub_scores(block, inbox),
                inbox["authority"],
            ),
            "page bigint, hub double, authority double",
        )
    release(state)
    return _normalize_scores(scores, "hub", "authority")


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    biased_bits = scores.view(np.int64) + (1 << _DROPPED_BITS - 1)
    return (biased_bits >> _DROPPED_BITS << _DROPPED_BITS).view(np.float64)


def _compute_hub_scores(block: Block, inbox: Inbox) -> np.ndarray:
    return sums(block.source, inbox["shown"][block.slot], block.size) / (
        inbox["totals"].sum() or 1
    )


def _send_initial_hub_scores(block: Block, _: Inbox) -> Messages:
    return block.to_targets("passed", block.sum_by_slot(np.ones(block.size)))


def _send_hub_scores(block: Block, inbox: Inbox) -> Messages:
    return block.to_targets(
        "passed", _quantize_scores(block.sum_by_slot(_compute_hub_scores(block, inbox)))
    )


def _store_authority_scores(block: Block, inbox: Inbox) -> Messages:
    return block.keep(authority=_sum_incoming_scores(block, inbox))


def _send_authority_scores(block: Block, inbox: Inbox) -> Messages:
    yield from block.to_sources("shown", _quantize_scores(inbox["authority"]))
    yield from block.announce("totals", inbox["authority"].sum(keepdims=True))


def _sum_and_send_authority_scores(block: Block, inbox: Inbox) -> Messages:
    return _send_authority_scores(
        block, {"authority": _sum_incoming_scores(block, inbox)}
    )


def approx_page_reach(
    adjacency: DataFrame, clicks: int = 3, precision: int = 11
) -> DataFrame:
    """Return ``page, est_reach``: the estimated number of pages that reach a page within ``clicks``, including itself.

    Each page holds a HyperLogLog sketch of ``2 ** precision`` registers and merges in the sketches of
    its in-neighbours once per click (Boldi, Rosa and Vigna, WWW 2011). The default precision gives a
    standard error of 2.3 percent, and a reach of up to 192 is computed by counting distinct hashes.
    """
    if clicks < 1:
        raise ValueError(f"at least one click is needed, not {clicks}")
    if not 4 <= precision <= 21:
        raise ValueError(f"the precision must be from 4 to 21, not {precision}")
    with LinkBlocks.directed(adjacency, distinct=True) as blocks:
        return estimate_reach(blocks, clicks, precision)
