"""Exact Hamming-distance join of 64-bit fingerprints using the anchor-points algorithm.

Anchors are the codewords of a covering code. Each fingerprint is assigned a home anchor within the
covering radius and probes every anchor within that radius plus the threshold. Two close fingerprints
therefore probe each other's home anchor, so comparing home rows with probe rows finds all pairs
(Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, ICDE 2012).

A code over all 64 bits would need thousands of probes per fingerprint, so the bits are split into
three segments that are covered independently. Their thresholds sum to the distance minus two, so a
close pair is within the threshold in at least one segment. Distance 4 then takes about 36 probes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, greatest, lit

from tallymill.operators.joins import join_lookup, repartition_by_keys
from tallymill.sources.scratch import materialize, row_count

MAX_DISTANCE = 8
TILE_ROWS = 16_384

# Bit offset and length of each segment.
_SEGMENTS = ((0, 23), (23, 23), (46, 18))
_VALUE_BITS = 23
_ANCHOR_BITS = 25
# The parity-check matrix repeats the columns of the length-15 Hamming code. Every nonzero syndrome
# equals a column, so the covering radius is 1 and 1/16 of all values are anchors.
_CHECKS = 4
_COLUMNS = [bit % 15 + 1 for bit in range(_VALUE_BITS)]
_COVERING_RADIUS = 1
_PAIRS_AT_ONCE = 1 << 19


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Each task reduces its pairs to
    a spanning forest, so a cluster of near-duplicates yields about as many edges as it has probes.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE}, but is {max_distance}"
        )
    cells = _split_skewed_anchors(assign_anchors(fingerprints, max_distance))
    partitioned = repartition_by_keys(cells, "cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "src bigint, dst bigint"
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``anchor, fingerprint, home``, with one row per home anchor and one per probe of each fingerprint."""
    thresholds = [(max_distance - i) // len(_SEGMENTS) for i in range(len(_SEGMENTS))]
    segments = [
        (*segment, threshold)
        for segment, threshold in zip(_SEGMENTS, thresholds)
        if threshold >= 0
    ]
    values = (
        f"shiftrightunsigned(fingerprint, {offset}) & {(1 << length) - 1}"
        for offset, length, _ in segments
    )
    flip_masks = [
        masks
        for _, length, threshold in segments
        for masks in _build_flip_masks(length, threshold)
    ]
    masks_sql = ", ".join(
        f"array({', '.join(map(str, masks))})" for masks in flip_masks
    )
    checks = (
        sum((column >> check & 1) << bit for bit, column in enumerate(_COLUMNS))
        for check in range(_CHECKS)
    )
    syndrome = " + ".join(
        f"shiftleft(bit_count(value & {mask}) & 1, {i})"
        for i, mask in enumerate(checks)
    )
    anchor = f"shiftleft(segment, {_VALUE_BITS}) + (value ^ flips) AS anchor"
    return (
        fingerprints.selectExpr(
            "fingerprint", f"posexplode(array({', '.join(values)})) AS (segment, value)"
        )
        .selectExpr(
            "*",
            f"posexplode(array({masks_sql})[shiftleft(segment, {_CHECKS}) + {syndrome}]) AS (route, flips)",
        )
        .selectExpr(anchor, "fingerprint", "route = 0 AS home")
    )


def _build_flip_masks(length: int, threshold: int) -> list[list[int]]:
    """Return the XOR masks for each syndrome: the home anchor's first, then one per anchor to probe."""
    flip_masks = [[] for _ in range(1 << _CHECKS)]
    for distance in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(length), distance):
            flip_masks[reduce(xor, (_COLUMNS[bit] for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return [[masks[0], *masks] for masks in flip_masks]


def _split_skewed_anchors(visits: DataFrame) -> DataFrame:
    """Return ``cell, fingerprint, home``, where a cell is an anchor or one tile of a skewed anchor's comparisons."""
    grids = visits.groupBy("anchor").agg(
        greatest(ceil(count_if("home") / TILE_ROWS), lit(1)).alias("rows"),
        ceil(count_if(~col("home")) / TILE_ROWS).alias("columns"),
    )
    grids = materialize(grids.filter("columns > 1"))
    if not row_count(grids):
        return visits.withColumnRenamed("anchor", "cell")
    with_grid = join_lookup(visits, grids, "anchor", "left", keys_from=visits).fillna(
        {"rows": 1, "columns": 1}
    )
    replicated = with_grid.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(home, rows, columns)) AS own",
        "explode(sequence(0L, if(home, columns, rows) - 1)) AS other",
    )
    tile = "if(home, own * columns + other, other * columns + own)"
    return replicated.selectExpr(
        f"anchor + shiftleft({tile}, {_ANCHOR_BITS}) AS cell", "fingerprint", "home"
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_cell(batches):
        cells, fingerprints, is_home = (column.to_numpy() for column in table.columns)
        unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        for left, right in _find_close_pairs(
            cells, fingerprints.view(np.uint64), is_home, max_distance
        ):
            _union_roots(roots, nodes[left], nodes[right])
        has_parent = roots != np.arange(len(unique_fingerprints))
        yield pa.record_batch(
            {
                "src": unique_fingerprints[has_parent],
                "dst": unique_fingerprints[roots[has_parent]],
            }
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by cell into tables so that no cell spans two tables."""
    pending = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        if last_cell_start := int(cells.searchsorted(cells[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_cell_start]])
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, home: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of home and probe rows that share a cell and are within ``max_distance`` bits.

    The bits outside the cell's segment are split into ``max_distance + 1`` blocks. A close pair must
    match in at least one block, so only pairs with a matching block are compared.
    """
    segment_ends = np.array([sum(segment) % 64 for segment in _SEGMENTS], np.uint64)[
        cells >> _VALUE_BITS & 3
    ]
    rotated = (
        fingerprints >> segment_ends | fingerprints << (64 - segment_ends) % 64
    ).view(np.int64)
    block_width = (64 - _VALUE_BITS) // (max_distance + 1)
    cell_numbers = np.cumsum(np.diff(cells, prepend=cells[0]) != 0)
    home_rows = np.flatnonzero(home)
    probe_rows = np.flatnonzero(~home)
    for block in range(max_distance + 1):
        keys = cell_numbers << block_width | (rotated >> block * block_width) & (
            (1 << block_width) - 1
        )
        sorted_probes = probe_rows[keys[probe_rows].argsort()]
        starts, ends = (
            keys[sorted_probes].searchsorted(keys[home_rows], side)
            for side in ("left", "right")
        )
        chunk_size = max(1, _PAIRS_AT_ONCE // (ends - starts).max(initial=1))
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(home_rows), chunk_size)
        ):
            counts = ends[chunk] - starts[chunk]
            left = home_rows[chunk].repeat(counts)
            right = sorted_probes[
                (ends[chunk] - counts.cumsum()).repeat(counts) + np.arange(len(left))
            ]
            is_close = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            yield left[is_close], right[is_close]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
