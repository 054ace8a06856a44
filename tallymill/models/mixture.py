"""Cluster sets of items, such as the words of titles, into groups with similar items.

Each set is too small to model as a mix of groups, so it is assumed to come from a single one. The
model is a Dirichlet mixture of item distributions (Yin and Wang, KDD 2014), fitted with soft
assignments. It uses every item of every set, and its cost is linear in their number. The data is
partitioned once into blocks of whole sets. Each iteration shuffles only each block's counts per
distinct item, while group assignments stay local to their blocks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tallymill.functions.arrays import positions, sums
from tallymill.graph.blocks import Block, Inbox, Messages, LinkBlocks
from tallymill.sources.scratch import materialize, release, row_count

_SMOOTHING = 0.3
_STRAY_SHARE = 0.1
_SET_WEIGHT = 3
_PATIENCE = 4
# Small enough that the prior only breaks ties for sets whose items are uninformative.
_PRIOR_WEIGHT = 1e-6
_CHOICES = ("best", "best_share", "second", "second_share")


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture model.

    ``sets`` has ``id, best, best_share, second, second_share``: each set's two most likely groups
    and their probabilities.
    ``items`` has ``group, item, uses, total``: each item's weighted count per group and overall.
    """

    sets: DataFrame
    items: DataFrame


def fit_mixture(
    members: DataFrame, k: int, seed: int, tolerance: float = 0.05
) -> Mixture:
    """Fit ``k`` groups to distinct ``id, item`` rows, initialised from a seeded hash of each item.

    Iteration stops when the fraction of reassigned sets is at most ``tolerance`` or stops decreasing.
    As in L2 normalisation, item weights are inversely proportional to the square root of the set size.
    """
    if k < 2:
        raise ValueError(f"at least two groups are needed, not {k}")
    occurrences = materialize(members.select("id", "item"))
    dtypes = dict(members.dtypes)
    initial_groups = (
        occurrences.select("item")
        .distinct()
        .selectExpr("item AS page", f"pmod(xxhash64({seed}, item), {k}) AS group")
    )
    assign, count, reassign = (
        partial(step, k=k) for step in (_assign_groups, _count_items, _reassign_groups)
    )
    with (
        LinkBlocks(
            occurrences.toDF("src", "dst"), row_count(occurrences), bipartite=True
        ) as blocks,
        blocks.hold(
            blocks.run(
                blocks.mail(initial_groups, "first"), _send_initial_groups, assign
            )
        ) as state,
    ):
        moved = []
        threshold = tolerance * state.total("moved")
        while not _has_settled(moved, threshold):
            state.advance(count, _send_counts, reassign)
            moved.append(state.total("moved"))
        assignments = blocks.rows(
            state.mail(),
            lambda block, inbox: (block.pages, *(inbox[name] for name in _CHOICES)),
            f"id {dtypes['id']}, best int, best_share double, second int, second_share double",
        )
        counts = blocks.rows(
            state.mail(count),
            _item_rows,
            f"item {dtypes['item']}, total double, uses array<float>",
        )
    release(occurrences)
    return Mixture(
        assignments,
        counts.select("item", "total", posexplode("uses").alias("group", "uses")),
    )


def _has_settled(moved: list[int], threshold: float) -> bool:
    earlier = moved[:-_PATIENCE]
    recent = moved[-_PATIENCE:]
    return bool(recent) and (
        recent[-1] <= threshold or min(recent) >= min(earlier, default=float("inf"))
    )


def _weights(block: Block) -> np.ndarray:
    return _SET_WEIGHT / np.sqrt(block.degree)


def _share(block: Block, assignments: Inbox, group: int, k: int) -> np.ndarray:
    """Return each item occurrence's weight in ``group``.

    Probability mass outside a set's top two groups is spread evenly over the other groups.
    """
    residual_share = np.maximum(
        1 - assignments["best_share"] - assignments["second_share"], 0
    ) / max(k - 2, 1)
    masks = [assignments["best"] == group, assignments["second"] == group]
    return (
        _weights(block)
        * np.select(
            masks,
            [assignments["best_share"], assignments["second_share"]],
            residual_share,
        )
    )[block.source]


def _counts_table(totals: np.ndarray, uses: np.ndarray) -> pa.Table:
    """Build a table with each item's counts stored contiguously, so a rare item's repeated values compress well."""
    return pa.table(
        {
            "total": totals,
            "uses": pa.FixedSizeListArray.from_arrays(
                pa.array(uses.ravel()), uses.shape[1]
            ),
        }
    )


def _uses(counts: pa.Table) -> np.ndarray:
    return (
        counts["uses"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, counts["uses"].type.list_size)
    )


def _send_initial_groups(block: Block, inbox: Inbox) -> Messages:
    groups = np.zeros(len(block.ends), np.int32)
    if "first" in inbox:
        groups[positions(inbox["first"]["page"], block.ends)] = inbox["first"][
            "group"
        ].to_numpy()
    return block.to_sources("groups", groups)


def _assign_groups(block: Block, inbox: Inbox, k: int) -> Messages:
    scores = np.bincount(
        block.source * k + inbox["groups"][block.slot], minlength=block.size * k
    )
    return _top_two_groups(block, scores.reshape(-1, k).astype(np.float64), before=-1)


def _count_items(block: Block, inbox: Inbox, k: int) -> Messages:
    weighted_counts = np.empty((block.slots, k))
    for group in range(k):
        weighted_counts[:, group] = sums(
            block.slot, _share(block, inbox, group, k), block.slots
        )
    return block.to_targets(
        "counts", _counts_table(block.sum_by_slot(_weights(block)), weighted_counts)
    )


def _sum_counts(block: Block, counts: pa.Table) -> pa.Table:
    weighted_counts = [
        sums(block.route, group_counts, len(block.ends)).astype(np.float32)
        for group_counts in _uses(counts).T
    ]
    return _counts_table(
        sums(block.route, counts["total"].to_numpy(), len(block.ends)),
        np.column_stack(weighted_counts),
    )


def _send_counts(block: Block, inbox: Inbox) -> Messages:
    counts = _sum_counts(block, inbox["counts"])
    group_totals = _uses(counts).sum(axis=0, dtype=np.float64, keepdims=True)
    yield from block.announce(
        "sizes",
        _counts_table(counts["total"].to_numpy().sum(keepdims=True), group_totals),
    )
    yield from block.to_sources("counts", counts)


def _item_rows(block: Block, inbox: Inbox) -> tuple:
    counts = _sum_counts(block, inbox["counts"])
    return block.ends, counts["total"], counts["uses"].cast(pa.list_(pa.float32()))


def _reassign_groups(block: Block, inbox: Inbox, k: int) -> Messages:
    """Update each set's soft assignment from the leave-one-out likelihood of its items in each group.

    Excluding the set's own items from the counts prevents it from reinforcing its previous assignment.
    """
    group_proportions = (_uses(inbox["sizes"]).sum(axis=0) + 1) / (
        inbox["sizes"]["total"].to_numpy().sum() + k
    )
    other_totals = (
        inbox["counts"]["total"].to_numpy()[block.slot] - _weights(block)[block.source]
    )
    background = _SMOOTHING * k + _STRAY_SHARE * other_totals
    log_scores = np.empty((block.size, k))
    for group, group_counts in enumerate(_uses(inbox["counts"]).T):
        other_counts = group_counts.copy()[block.slot] - _share(
            block, inbox, group, k
        ).astype(np.float32)
        item_log_scores = (
            np.log(
                other_counts.astype(np.float64) / group_proportions[group] + background
            )
            + _PRIOR_WEIGHT * group_proportions[group]
        )
        log_scores[:, group] = sums(block.source, item_log_scores, block.size)
    log_scores -= log_scores.max(axis=1, keepdims=True)
    return _top_two_groups(block, np.exp(log_scores, out=log_scores), inbox["best"])


def _top_two_groups(
    block: Block, scores: np.ndarray, before: np.ndarray | int
) -> Messages:
    """Store each set's top two groups and the reassignment count, ``moved``. Ties go to the higher group index."""
    row_indices = np.arange(block.size)
    score_totals = scores.sum(axis=1)
    assignments = {}
    for name in ("best", "second"):
        group = scores.shape[1] - 1 - scores[:, ::-1].argmax(axis=1)
        assignments |= {
            name: group.astype(np.int32),
            f"{name}_share": scores[row_indices, group] / score_totals,
        }
        scores[row_indices, group] = -1
    return block.keep(
        **assignments, moved=np.array([np.sum(assignments["best"] != before)])
    )
