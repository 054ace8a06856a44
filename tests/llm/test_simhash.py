import random
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallymill.llm import anchors, queries
from tallymill.llm.anchors import assign_anchors, hamming_links
from tallymill.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    make_documents_df,
    lower,
    read_parquet_rows,
    with_conflicting_columns,
    make_documents_df_with_ids,
    split_words,
)
from tests.support import assert_rows, rows, make_df


def fingerprint(text):
    words = split_words(lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints, max_distance):
    values = np.array(list(map(signed, fingerprints))).view(np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def expected_rows(texts):
    fingerprints = list(map(fingerprint, texts))
    component_ids = connected_components(
        range(len(texts)), close_pairs(fingerprints, 4)
    )
    return [
        (doc_id, value, component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]


def make_fingerprints_df(spark, fingerprints):
    return make_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )


def flip_bits(value, bits):
    return reduce(xor, (1 << bit for bit in bits), value)


def test_near_duplicate_groups_match_brute_force(spark, medium):
    texts = [
        row["text"]
        for row in sorted(
            read_parquet_rows(medium, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in expected_rows(texts)
    ]
    assert_rows(queries.near_duplicate_groups(spark, medium), expected)


@pytest.mark.parametrize(
    "max_distance, tile_rows",
    [(0, 1000), (1, 1000), (3, 1000), (4, 1000), (4, 9), (6, 1000)],
)
def test_hamming_links_yield_same_components_as_brute_force(
    spark, configure, monkeypatch, max_distance, tile_rows
):
    monkeypatch.setattr(anchors, "TILE_ROWS", tile_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    rng = random.Random(max_distance)
    fingerprints = {flip_bits(2**63 + 5, rng.sample(range(64), 4)) for _ in range(150)}
    for _ in range(1500):
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            flip_bits(
                value, rng.sample(range(64), max_distance + (rng.random() < 0.2))
            ),
        }
    node_ids = {signed(value): i for i, value in enumerate(fingerprints)}
    edges = [
        (node_ids[src], node_ids[dst])
        for src, dst in rows(
            hamming_links(make_fingerprints_df(spark, fingerprints), max_distance)
        )
    ]
    nodes = range(len(fingerprints))
    assert connected_components(nodes, edges) == connected_components(
        nodes, close_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_yields_far_fewer_links_than_pairs(spark):
    cluster_df = make_fingerprints_df(
        spark, [flip_bits(12345, bits) for bits in combinations(range(64), 2)]
    )
    assert (
        hamming_links(cluster_df, 4).count()
        < assign_anchors(cluster_df, 4).count()
        < 50 * cluster_df.count()
    )


def test_deduplication_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    docs = make_documents_df_with_ids(
        spark,
        [
            (2, "a b"),
            (1, "A B"),
            (1, "A B"),
            (None, "a b"),
            (None, "x y"),
            (3, None),
            (4, " "),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs, "fingerprint key copies")
    )
    assert [row[:3] for row in rows(deduplicated_df)] == [
        (*row, "fingerprint") for row in [(None, "x y"), (1, "A B"), (3, None)]
    ]


def test_empty_input(spark):
    assert rows(near_duplicates(make_documents_df(spark, []))) == []
