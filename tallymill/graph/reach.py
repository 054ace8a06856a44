"""Estimate how many pages can reach each page by propagating sketches between link blocks.

HyperLogLog sketches are shuffled in sparse form, at about one byte per non-empty register. Pages with few
non-empty registers are then recounted using hashes long enough to make collisions unlikely.

Registers are independent, so they are split into bands that are propagated sequentially. The number of
bands is chosen to bound the entries per task, regardless of graph density.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallymill.functions.arrays import ranges, sums
from tallymill.graph.blocks import Block, Inbox, Messages, LinkBlocks, collect_scalars
from tallymill.sources.scratch import materialize, release

ENTRIES_PER_TASK = 8_000_000
_LONG_HASH_BITS = 26
_RANK_BITS = 6
_RANK_MASK = (1 << _RANK_BITS) - 1
_SEED = 9001


class _RegisterBand(NamedTuple):
    """A subset of the ``2 ** bits`` registers: every ``count``-th one, starting at ``number``.

    Sketches for multiple rows are packed into one sorted array of entries, ``row * stride + (register, rank)``.
    Each register keeps its maximum rank, or all distinct ranks if ``exact`` is set.
    """

    bits: int
    exact: bool
    number: int
    count: int

    @property
    def stride(self) -> int:
        return len(range(0, 1 << self.bits, self.count)) << _RANK_BITS

    def own(self, block: Block) -> np.ndarray:
        """Build the initial sketches, each containing only its own page."""
        register_hash, rank_hash = _hash_page_ids(block.pages.to_numpy())
        register, band = np.divmod(
            (register_hash % (1 << self.bits)).astype(np.int64), self.count
        )
        # The rank is the number of leading zeros plus one, capped at 63.
        rank = _RANK_MASK - np.searchsorted(
            2 ** np.arange(2, 64, dtype=np.uint64), rank_hash, side="right"
        )
        return (np.arange(block.size) * self.stride + (register << _RANK_BITS) + rank)[
            band == self.number
        ]

    def received(self, block: Block, inbox: Inbox) -> np.ndarray:
        """Merge the incoming sketches into each page's current sketch."""
        incoming = _delta_decode(inbox["sent"])
        incoming += ((block.route - np.arange(len(block.route))) * self.stride)[
            incoming // self.stride
        ]
        return self.merged(np.concatenate([incoming, _delta_decode(inbox["held"])]))

    def merged(self, entries: np.ndarray) -> np.ndarray:
        entries.sort()
        is_last = np.ones(len(entries), bool)
        is_last[:-1] = (entries[:-1] ^ entries[1:]) > (0 if self.exact else _RANK_MASK)
        return entries[is_last]


def estimate_reach(blocks: LinkBlocks, clicks: int, precision: int) -> DataFrame:
    """Return a materialized ``page, est_reach`` table, using sketches of ``2 ** precision`` registers."""
    num_registers = 1 << precision
    exact_threshold = max(7, 3 * num_registers // 32)

    def select_all_pages(block: Block, _: Inbox) -> Messages:
        return _send_distances(block, np.zeros(block.size, np.int32))

    def select_low_reach_pages(block: Block, inbox: Inbox) -> Messages:
        return _send_distances(
            block,
            np.where(inbox["filled"] <= exact_threshold, 0, clicks).astype(np.int32),
        )

    def compute_reach(block: Block, inbox: Inbox) -> tuple:
        estimate = _estimate_cardinality(
            inbox["filled"], inbox["weight"], num_registers
        )
        return block.pages, np.where(
            inbox["filled"] <= exact_threshold, inbox["counted"], estimate
        )

    def propagate_bands(
        distances: DataFrame,
        bits: int,
        exact: bool,
        accumulate: Callable[..., Messages],
    ) -> DataFrame:
        distances = materialize(distances)
        totals = None
        remaining_clicks = range(clicks - 1, -1, -1)
        sizing_steps = (
            partial(
                _estimate_max_entries,
                left=left,
                most=exact_threshold if exact else num_registers,
            )
            for left in remaining_clicks
        )
        num_bands = (
            1
            + int(
                collect_scalars(blocks.run(distances, *sizing_steps), "entries").max(
                    initial=0
                )
            )
            // ENTRIES_PER_TASK
        )
        for band_idx in range(num_bands):
            band = _RegisterBand(bits, exact, band_idx, num_bands)
            messages = blocks.run(
                distances,
                *(
                    partial(_propagate_sketches, band=band, left=left)
                    for left in remaining_clicks
                ),
            )
            new_totals = materialize(
                blocks.run(
                    messages.union(totals) if band_idx else messages,
                    partial(accumulate, band=band),
                )
            )
            if band_idx:
                release(totals)
            totals = new_totals
        release(distances)
        return totals

    sketch_stats = propagate_bands(
        blocks.run(None, select_all_pages), precision, False, _accumulate_registers
    )
    hash_counts = propagate_bands(
        blocks.run(
            sketch_stats, select_low_reach_pages, *[_propagate_distances] * (clicks - 1)
        ),
        _LONG_HASH_BITS,
        True,
        _accumulate_hash_counts,
    )
    estimates = blocks.rows(
        sketch_stats.union(hash_counts), compute_reach, "page bigint, est_reach bigint"
    )
    release(sketch_stats, hash_counts)
    return estimates


def _send_distances(block: Block, distance: np.ndarray) -> Messages:
    """Send each page's ``distance`` to the nearest selected page back along its in-links.

    A page's sketch is needed only while that distance is within the remaining clicks.
    """
    yield from block.to_sources("target_distance", distance)
    yield from block.keep(distance=distance)


def _propagate_distances(block: Block, inbox: Inbox) -> Messages:
    np.minimum.at(
        inbox["distance"], block.source, inbox["target_distance"][block.slot] + 1
    )
    return _send_distances(block, inbox["distance"])


def _retain_distances(block: Block, inbox: Inbox, left: int) -> Messages:
    return (
        block.keep(distance=inbox["distance"], target_distance=inbox["target_distance"])
        if left
        else []
    )


def _estimate_max_entries(block: Block, inbox: Inbox, left: int, most: int) -> Messages:
    """Compute an upper bound on ``entries`` for one click: one per path to a page, capped at ``most`` per sketch."""
    path_counts = (
        inbox["held"] + sums(block.route, inbox["sent"], block.size)
        if "held" in inbox
        else np.ones(block.size)
    )
    local_sizes = np.minimum(path_counts, most) * (inbox["distance"] <= left + 1)
    outgoing_sizes = block.sum_by_slot(local_sizes) * (inbox["target_distance"] <= left)
    yield from block.to_targets(
        "sent", np.minimum(outgoing_sizes, most).astype(np.int32)
    )
    yield from block.keep(
        held=local_sizes.astype(np.int32),
        entries=np.array([local_sizes.sum() + outgoing_sizes.sum()]),
    )
    yield from _retain_distances(block, inbox, left)


def _propagate_sketches(
    block: Block, inbox: Inbox, band: _RegisterBand, left: int
) -> Messages:
    """Send each needed target one merged sketch of the entries its sources in this block gained in the last click."""
    if "held" in inbox:
        entries = band.received(block, inbox)
        new_entries = np.setdiff1d(
            entries, _delta_decode(inbox["held"]), assume_unique=True
        )
    else:
        entries = new_entries = band.own(block)
    stride = band.stride
    needed = inbox["target_distance"][block.slot] <= left
    source = block.source[needed]
    slot = block.slot[needed]
    starts = np.searchsorted(new_entries, np.arange(block.size + 1) * stride)
    sizes = np.diff(starts)[source]
    outgoing = new_entries[ranges(starts[source], sizes)]
    outgoing += np.repeat((slot - source) * stride, sizes)
    outgoing = band.merged(outgoing)
    yield from block.to_homes(
        "sent",
        lambda slots: _delta_encode(
            outgoing, slots.start * stride, slots.stop * stride
        ),
    )
    yield from block.keep(
        held=_delta_encode(
            entries[inbox["distance"][entries // stride] <= left],
            0,
            block.size * stride,
        )
    )
    yield from _retain_distances(block, inbox, left)


def _accumulate_registers(block: Block, inbox: Inbox, band: _RegisterBand) -> Messages:
    entries = band.received(block, inbox)
    page_idx = entries // band.stride
    weights = 0.5 ** np.arange(_RANK_MASK + 1)
    return block.keep(
        filled=inbox.get("filled", 0) + np.bincount(page_idx, minlength=block.size),
        weight=inbox.get("weight", 0)
        + sums(page_idx, weights[entries & _RANK_MASK], block.size),
    )


def _accumulate_hash_counts(
    block: Block, inbox: Inbox, band: _RegisterBand
) -> Messages:
    page_idx = band.received(block, inbox) // band.stride
    return block.keep(
        counted=inbox.get("counted", 0) + np.bincount(page_idx, minlength=block.size)
    )


def _delta_encode(entries: np.ndarray, start: int, end: int) -> np.ndarray:
    """Encode each entry in ``[start, end)`` as its rank and its offset from the previous register.

    A final rank-0 sentinel advances to ``end``, so that deltas from multiple senders can be concatenated.
    """
    padded = np.concatenate(
        [[start], entries[slice(*np.searchsorted(entries, [start, end]))], [end]]
    )
    return padded[1:] - (padded[:-1] & ~_RANK_MASK)


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    ranks = deltas.astype(np.uint8) & _RANK_MASK
    return (np.cumsum(deltas - ranks) + ranks)[ranks > 0]


def _hash_page_ids(pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return both halves of each id's 128-bit MurmurHash3, which maps to the same registers as ``hll_sketch_agg``."""

    def fmix64(bits: np.ndarray) -> np.ndarray:
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            bits = (bits ^ bits >> 33) * np.uint64(factor)
        return bits ^ bits >> 33

    key = pages.astype(np.uint64) * np.uint64(0x87C37B91114253D5)
    initial_hash = np.uint64(_SEED ^ 8)
    key = (
        (key << 31 | key >> 33) * np.uint64(0x4CF5AD432745937F) ^ initial_hash
    ) + initial_hash
    h1, h2 = fmix64(key), fmix64(key + initial_hash)
    return h1 + h2, h1 + h2 + h2


def _estimate_cardinality(
    filled: np.ndarray, weight: np.ndarray, num_registers: int
) -> np.ndarray:
    """Estimate cardinality with Ertl's improved estimator (arXiv:1702.01284).

    ``filled`` is the number of non-empty registers, and ``weight`` is their sum of ``2 ** -rank``.
    """
    power = 1 - filled / num_registers
    sigma, factor = power, 1.0
    while power.any():
        power = power * power
        sigma, factor = sigma + factor * power, 2 * factor
    return np.rint(
        num_registers**2 / (2 * np.log(2)) / (num_registers * sigma + weight)
    ).astype(np.int64)
