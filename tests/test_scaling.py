"""Test that expensive jobs limit shuffle volume and task size, and stay exact when partitioned."""

import random
from collections import Counter

import numpy as np
import pytest

from tallymill import session
from tallymill.graph import blocks, components, reach
from tallymill.graph.cores import link_core
from tallymill.graph.scores import approx_page_reach, hubs_and_authorities, page_rank
from tallymill.links.adjacency import link_edges
from tallymill.links.history import LinkHistory
from tallymill.links.recrawl import crawled_rows, fetched_rows
from tallymill.models import mixture
from tallymill.models.identities import person_stats
from tallymill.models.mixture import fit_mixture
from tallymill.models.topics import fit_topics
from tallymill.titles.search import orphan_adopters
from tallymill.visits.names import one_slip_apart
from tests import test_graph as graphs
from tests.costs import measure_job
from tests.support import assert_rows, rows, make_df, make_visit_line


def random_graph(spark, num_pages: int, num_links: int):
    targets_expr = f"transform(sequence(1, {num_links // num_pages}), n -> pmod(xxhash64(id, n), {num_pages})) AS targets"
    return spark.range(num_pages).selectExpr("id AS src", targets_expr)


def test_orphan_link_suggestions_are_exact_without_pairwise_shuffle_on_common_words(
    spark, tmp_path
):
    rng = random.Random(2)
    num_pages = 6_000
    num_orphans = 600
    title_words = [
        rng.sample(range(30), 14 if page % 200 == 0 else rng.randint(1, 4))
        for page in range(num_pages)
    ]
    lines = ["_".join(f"w{word}" for word in title) for title in title_words]
    titles_df = make_df(spark, enumerate(lines), "page_id bigint, line string")
    adjacency_df = spark.range(num_orphans, num_pages).selectExpr(
        f"id % {num_orphans} AS src", "array(id) AS targets"
    )
    metrics = measure_job(
        spark, tmp_path, lambda: orphan_adopters(titles_df, adjacency_df)
    )
    assert metrics.shuffled_bytes < 1_000 * num_pages

    vectors = np.array(
        [[word in title for word in range(30)] for title in title_words], float
    )
    vectors *= np.log(num_pages / vectors.sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for page, similarities in enumerate(
        vectors[:num_orphans] @ vectors[num_orphans:].T
    ):
        top_indices = np.argsort(similarities.round(9), kind="stable")[:-6:-1]
        expected += [
            (page, rank, num_orphans + idx, similarities[idx])
            for rank, idx in enumerate(top_indices, 1)
        ]
    assert_rows(metrics.result, expected)


def test_mixture_shuffles_counts_per_item_not_per_occurrence(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    item_expr = "concat('host', id div 3 % 20, '-', pmod(xxhash64(id), 9)) AS item"
    members_df = (
        spark.range(30_000).selectExpr("string(id div 3) AS id", item_expr).distinct()
    )
    metrics = measure_job(
        spark, tmp_path, lambda: fit_mixture(members_df, 40, seed=1).sets
    )
    assert metrics.result.count() == 10_000 and metrics.shuffled_bytes < 100 * 30_000


@pytest.fixture
def with_hubs(monkeypatch) -> graphs.Graph:
    """Return a multi-block graph with two linked hub pages, each with enough links to fill a block."""
    monkeypatch.setattr(blocks, "LINKS_PER_BLOCK", 150)
    spokes = [
        [page, 7, *[-3] * (page % 9 > 0), *[page + 1] * (page % 5 == 0)]
        for page in range(500, 680)
    ]
    return graphs.Graph([*graphs.build_mixed_graph().lists, *spokes, [7, -3]])


def test_page_rank_limits_shuffle_bytes_per_link(spark, tmp_path):
    metrics = measure_job(
        spark, tmp_path, lambda: page_rank(random_graph(spark, 10_000, 100_000))
    )
    assert metrics.shuffled_bytes < 100 * 100_000


def test_page_rank_meets_tight_tolerance_across_blocks(spark, with_hubs):
    assert_rows(
        page_rank(with_hubs.adjacency(spark), tolerance=1e-3),
        graphs.page_ranks(with_hubs),
        tolerance=1e-3,
    )


def test_k_core_limits_shuffle_bytes_per_link(spark, tmp_path):
    metrics = measure_job(
        spark, tmp_path, lambda: link_core(random_graph(spark, 5_000, 50_000))
    )
    assert metrics.shuffled_bytes < 80 * 50_000


def test_k_core_is_exact_across_blocks_with_hubs(spark, with_hubs):
    graph = graphs.Graph([*with_hubs.lists, [7, 1_000], *graphs.chain_edges(1_000, 70)])
    assert_rows(link_core(graph.adjacency(spark)), graphs.cores(graph))


def test_strong_components_limit_shuffle_bytes_per_link_on_giant_component(
    spark, tmp_path
):
    metrics = measure_job(
        spark,
        tmp_path,
        lambda: components.strong_components(random_graph(spark, 10_000, 100_000)),
    )
    assert metrics.shuffled_bytes < 40 * 100_000


def test_strong_components_are_exact_for_pages_unreachable_from_pivots(
    spark, with_hubs
):
    graph = graphs.Graph(
        [*with_hubs.lists, [7, 500, 501], *graphs.cycle_edges(1_000, 50)]
    )
    assert_rows(
        components.strong_components(graph.adjacency(spark)),
        graphs.strong_components(graph),
    )


def test_topic_model_shuffles_counts_per_word_not_per_occurrence(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    words_expr = "transform(sequence(1, 3), n -> concat('t', id % 20, 'w', pmod(xxhash64(id, n), 12)))"
    titles_df = spark.range(40_000).selectExpr(
        "id AS page_id", f"array_join({words_expr}, '_') AS line"
    )
    metrics = measure_job(spark, tmp_path, lambda: fit_topics(titles_df).pages)
    assert metrics.result.count() == 40_000 and metrics.shuffled_bytes < 300 * 40_000


def test_extra_mixture_iterations_do_not_shuffle_per_set_data(
    spark, monkeypatch, tmp_path_factory
):
    members_df = (
        spark.range(90_000)
        .selectExpr("id div 3 AS id", "pmod(xxhash64(id), 60) AS item")
        .distinct()
    )

    def measure_shuffle_bytes(num_iterations: int) -> int:
        monkeypatch.setattr(
            mixture, "_has_settled", lambda deltas, _: len(deltas) == num_iterations
        )
        return measure_job(
            spark,
            tmp_path_factory.mktemp("log"),
            lambda: fit_mixture(members_df, 5, 1).sets,
        ).shuffled_bytes

    assert measure_shuffle_bytes(3) - measure_shuffle_bytes(1) < 2 * 30_000


def test_cached_state_is_recomputed_after_eviction(
    spark, monkeypatch, with_hubs, stored_tables
):
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 2)

    def send_walk_counts(block, messages):
        return block.to_targets("passed", block.sum_by_slot(messages["walks"]))

    def accumulate_walk_counts(block, messages):
        return block.keep(
            walks=messages["walks"]
            + np.bincount(block.route, messages["passed"], block.size)
        )

    walk_counts = Counter(dict.fromkeys(with_hubs.pages, 1))
    existing_rdd_ids = set(spark._jsc.getPersistentRDDs())
    with (
        blocks.LinkBlocks.directed(with_hubs.adjacency(spark)) as link_blocks,
        link_blocks.hold(
            link_blocks.run(
                None, lambda block, _: block.keep(walks=np.ones(block.size))
            )
        ) as state,
    ):
        for _ in range(5):
            state.advance(send_walk_counts, accumulate_walk_counts)
            previous_counts = walk_counts.copy()
            for source, *targets in with_hubs.lists:
                for target in targets:
                    walk_counts[target] += previous_counts[source]
            for rdd_id, rdd in spark._jsc.getPersistentRDDs().items():
                if rdd_id not in existing_rdd_ids:
                    rdd.unpersist(True)
        assert state.total("walks") == walk_counts.total()
    assert not any(table.folder.exists() for table in stored_tables)


def test_hubs_and_authorities_limit_shuffle_bytes_per_link(spark, tmp_path):
    metrics = measure_job(
        spark,
        tmp_path,
        lambda: hubs_and_authorities(random_graph(spark, 10_000, 100_000)),
    )
    assert metrics.shuffled_bytes < 100 * 100_000


def test_hubs_and_authorities_keep_nine_digit_precision_across_blocks(spark, with_hubs):
    assert_rows(
        hubs_and_authorities(with_hubs.adjacency(spark)), graphs.hubs(with_hubs)
    )


def test_reach_limits_shuffle_bytes_per_link(spark, tmp_path):
    metrics = measure_job(
        spark, tmp_path, lambda: approx_page_reach(random_graph(spark, 10_000, 100_000))
    )
    assert metrics.result.count() == 10_000 and metrics.shuffled_bytes < 200 * 100_000


def test_reach_is_independent_of_band_count(spark, monkeypatch, with_hubs):
    graph = graphs.Graph(
        [
            *with_hubs.lists,
            *([page, 500] for page in range(2_000, 2_300)),
            [-(2**63), 2**63 - 1],
        ]
    )
    estimates = dict(rows(approx_page_reach(graph.adjacency(spark))))
    exact = {
        page: len(graphs.shortest_distances(page, graph.into, 3))
        for page in graph.pages
    }
    assert estimates == {
        page: count if count <= 192 else pytest.approx(count, rel=0.05)
        for page, count in exact.items()
    }
    monkeypatch.setattr(reach, "ENTRIES_PER_TASK", 700)
    assert dict(rows(approx_page_reach(graph.adjacency(spark)))) == estimates


def test_reach_matches_spark_hll_estimates(spark):
    adjacency_df = spark.range(60_000).selectExpr(
        "id AS src", "array(-1 - bigint(log2(1 + id))) AS targets"
    )
    members_df = adjacency_df.selectExpr(
        "targets[0] AS page", "explode(array(src, targets[0])) AS member"
    )
    sketches_df = spark.sql(
        "SELECT page, hll_sketch_agg(member, 11) AS one FROM {members} GROUP BY page",
        members=members_df,
    )
    # After a union, the HLL estimate depends only on the register values, not on insertion order.
    expected = dict(
        rows(sketches_df.selectExpr("page", "hll_sketch_estimate(hll_union(one, one))"))
    )
    assert dict(
        rows(approx_page_reach(adjacency_df, clicks=1).filter("page < 0"))
    ) == pytest.approx(expected, rel=0.01)


def test_handles_empty_blocks_and_blocks_without_source_pages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LINKS_PER_BLOCK", 10)
    star_graph = graphs.Graph([[0, *[1, 2, 3] * 20]])
    assert rows(approx_page_reach(star_graph.adjacency(spark))) == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 2),
    ]
    assert_rows(page_rank(star_graph.adjacency(spark)), graphs.page_ranks(star_graph))


def test_community_detection_limits_rows_per_task(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(blocks, "LINKS_PER_BLOCK", 20_000)
    metrics = measure_job(
        spark,
        tmp_path,
        lambda: components.link_communities(random_graph(spark, 4_000, 40_000)),
    )
    assert metrics.result.count() == 4_000 and metrics.most_rows_in_a_task < 25_000


def test_communities_are_exact_across_blocks_with_hubs(spark, with_hubs):
    assert_rows(
        components.link_communities(with_hubs.adjacency(spark)),
        graphs.communities(with_hubs),
    )


def test_link_history_limits_rows_per_task(spark, configure, monkeypatch, tmp_path):
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5_000)
    history = LinkHistory(spark, str(tmp_path / "store"))
    fetches_df = random_graph(spark, 200, 2_000).selectExpr(
        "*", "src AS fetch_id", "localtimestamp() AS fetched_at"
    )

    def merge_history():
        history.add("crawl", crawled_rows(random_graph(spark, 2_000, 40_000)))
        history.add("fetches", fetched_rows(fetches_df))
        return history.periods()

    metrics = measure_job(spark, tmp_path, merge_history)
    assert metrics.result.count() > 40_000 and metrics.most_rows_in_a_task < 15_000


def test_records_with_unshared_names_are_materialized_only_twice(
    spark, configure, stored_tables
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Visitor names are synthetic.
    records = [
        (line_no, "a", make_visit_line(f"{'ABCDE'[line_no % 5] * 6},ANN,B"))
        for line_no in range(1_000)
    ]
    stats_df = person_stats(
        make_df(spark, records, "line_no bigint, desk string, line string")
    )
    assert_rows(
        stats_df.select("person_id", "visits"),
        [(person_id, 200) for person_id in range(5)],
    )
    assert sum(table.rows == len(records) for table in stored_tables) == 2


def test_names_without_near_duplicates_are_not_shuffled_per_character(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Use hashes as synthetic names. Only the first two are at edit distance 1.
    names_df = spark.range(10_000).selectExpr(
        "concat(left(md5(string(greatest(id, 1))), 9), id % 2) AS name",
        "if(id < 5000, 0, id) AS family",
    )
    metrics = measure_job(
        spark, tmp_path, lambda: one_slip_apart(names_df, "name", ["family"])
    )
    assert metrics.result.count() == 1 and metrics.shuffled_bytes < 200 * 10_000
