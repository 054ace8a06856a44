"""Compare the generic DataFrame operators with results computed in plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tallymill.operators import joins, ranking
from tallymill.operators.counting import integer_stats
from tallymill.operators.overlap import Overlaps, find_identical_sets
from tallymill.operators.screening import BloomFilter
from tests.support import assert_rows, physical_plan, rows, make_df


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "counts",
    [
        [4, 3, 1],
        [7],
        [5 * 10**9, 1, 1, 1, 1, 1, 1, 2],
        [10**15, 10**15 + 7, 10**15 + 100],
    ],
)
def test_integer_stats_are_exact(spark, counts):
    mean = sum(counts) // len(counts)
    variance = sum((count - mean) ** 2 for count in counts) // len(counts)
    stats = integer_stats(make_df(spark, zip([*counts, None]), "cnt bigint"), "cnt")
    assert rows(stats) == [
        (len(counts), mean, sum(counts), min(counts), max(counts), variance)
    ]


def test_top_k_returns_all_rows_for_large_k_and_rejects_negative_k(spark):
    counts = make_df(spark, [("a", 1), ("b", 1)], "word string, cnt bigint")
    assert [row.word for row in ranking.top_k(counts, 5, "cnt", "word").collect()] == [
        "b",
        "a",
    ]
    with pytest.raises(ValueError):
        ranking.top_k(counts, -1, "cnt", "word")


def test_number_rows_handles_groups_spanning_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data = [(None if n % 3 else f"g{n % 40}", n * 7919 % 1000) for n in range(1000)]
    numbered = ranking.number_rows(
        make_df(spark, data, "team string, id bigint"), ["id"], ["team"]
    )
    assert_rows(
        numbered, [(t, i, sum(u == t and j <= i for u, j in data)) for t, i in data]
    )
    assert largest_task_share(numbered) < 0.55


def test_lookup_join_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    facts = spark.range(100_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined = joins.join_lookup(facts, spark.range(100_000).toDF("key"), "key")
    assert largest_task_share(joined) < 0.25


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    def is_broadcast() -> bool:
        joined = joins.join_lookup(
            spark.range(10**6), spark.range(50_000), "id", "left"
        )
        return (
            "BroadcastHashJoin"
            in joined._jdf.queryExecution().executedPlan().toString()
        )

    assert is_broadcast()
    configure("spark.sql.autoBroadcastJoinThreshold", "10KB")
    assert not is_broadcast()


@pytest.mark.parametrize(
    "count, payload", [(1_000_000, "0L"), (300, "array_repeat(7L, 10000)")]
)
def test_large_highly_compressed_lookup_is_not_broadcast(spark, count, payload):
    lookup = spark.range(count).selectExpr("0L AS id", f"{payload} AS payload")
    assert "Broadcast" not in physical_plan(
        joins.join_lookup(spark.range(9), lookup, "id", "left")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(200_000).select("id", xxhash64("id").alias("hash"))
    positives = (
        BloomFilter(hashes.filter("id < 50000"), "hash")
        .flag(hashes, "passes")
        .filter("passes")
    )
    assert (
        50_000 == positives.filter("id < 50000").count() <= positives.count() < 50_100
    )


def test_tiled_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    left = spark.range(150).selectExpr("if(id < 140, 0, id) AS key", "id AS a")
    right = spark.range(100, 200).selectExpr("if(id < 145, id, 0) AS key", "id AS b")
    joined = joins.join_tiled(left, right, "key")
    assert rows(joined) == rows(left.join(right, "key"))
    assert largest_task_share(joined) < 0.3


def test_unreferenced_keys_are_deduplicated(spark):
    keys, refs = (
        make_df(spark, zip(ids), "page bigint") for ids in ([1, 1, 2, 3], [2, 2, None])
    )
    assert rows(joins.unreferenced_keys(keys, refs, "page")) == [(1,), (3,)]


def test_group_containing_all_members_is_not_expanded_into_pairs(spark):
    num_members = 100_000
    memberships = spark.range(num_members).selectExpr(
        "id AS member", "explode(array(-1, id div 2)) AS group"
    )
    pairs = Overlaps(memberships, 2).pairs().selectExpr("b - a", "shared").collect()
    assert Counter(map(tuple, pairs)) == {(1, 2): num_members // 2}


def test_identical_sets_map_to_smallest_member_id(spark):
    data = [(1, 7), (1, 8), (2, 8), (2, 7), (3, 7), (4, 7), (4, 9)]
    identical_sets = find_identical_sets(
        make_df(spark, data, "member bigint, group bigint")
    )
    assert rows(identical_sets) == [(1, 2, 1), (2, 2, 1), (3, 1, 3), (4, 2, 4)]
