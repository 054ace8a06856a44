"""Compare the graph algorithms with Python reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tallymill.graph import components, paths, scores
from tallymill.graph.cores import link_core
from tallymill.graph.traversal import LinkIndex
from tallymill.graph.triangles import page_triangles
from tallymill.links.adjacency import parse_adjacency
from tallymill.plans import graph as reports
from tallymill.plans.folder_sql import LINKS
from tallymill.sources.scratch import materialize
from tests.support import (
    run_sql,
    assert_rows,
    make_lines_df,
    sum_plan_metric,
    rows,
    run_cases,
    make_df,
)


class Graph:
    """In-memory directed graph built from adjacency lists of the form ``[source, *targets]``."""

    def __init__(self, adjacency_lists: list[list[int]]):
        self.lists = adjacency_lists
        self.pages = sorted({page for ids in adjacency_lists for page in ids})
        self.edges = [
            (src, dst) for src, *targets in adjacency_lists for dst in targets
        ]
        self.out = defaultdict(set)
        self.into = defaultdict(set)
        for src, dst in self.edges:
            self.out[src].add(dst)
            self.into[dst].add(src)
        self.neighbours = {
            page: (self.out[page] | self.into[page]) - {page} for page in self.pages
        }

    @classmethod
    def read(cls, data_dir: str) -> "Graph":
        lines = run_sql(data_dir, f"WITH {LINKS} SELECT src, targets FROM adjacency")
        return cls([[src, *targets] for src, targets in lines])

    def adjacency(self, spark):
        return parse_adjacency(
            make_lines_df(spark, (" ".join(map(str, ids)) for ids in self.lists))
        )


def shortest_distances(
    start: int, adjacency: dict[int, set[int]], max_depth: float = float("inf")
) -> dict[int, int]:
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth < max_depth:
        depth += 1
        frontier = {
            neighbour
            for page in frontier
            for neighbour in adjacency[page]
            if neighbour not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def page_ranks(graph: Graph):
    page_index = {page: i for i, page in enumerate(graph.pages)}
    n = len(graph.pages)
    out_degree = Counter(src for src, _ in graph.edges)
    transition = np.zeros((n, n))
    for src, dst in graph.edges:
        transition[page_index[dst], page_index[src]] += 1 / out_degree[src]
    transition[:, transition.sum(axis=0) == 0] = 1 / n
    return zip(
        graph.pages,
        np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n)),
    )


def islands(graph: Graph):
    for page in graph.pages:
        component = shortest_distances(page, graph.neighbours)
        yield page, min(component), len(component)


def strong_components(graph: Graph):
    for page in graph.pages:
        reachable = shortest_distances(page, graph.out).keys()
        component = reachable & shortest_distances(page, graph.into).keys()
        yield page, min(component), len(component), reachable == component


def click_distances(graph: Graph, league: list[int]):
    distances_by_start = {
        start: shortest_distances(start, graph.out) for start in league
    }
    for page in graph.pages:
        routes = [
            (distances[page], start)
            for start, distances in distances_by_start.items()
            if page in distances
        ]
        yield page, *min(
            routes, key=lambda route: (route[0], -route[1]), default=(None, None)
        )


def cascade(graph: Graph):
    remaining, iteration = set(graph.pages), 0
    while orphans := {page for page in remaining if not graph.into[page] & remaining}:
        remaining, iteration = remaining - orphans, iteration + 1
        yield from ((page, iteration) for page in orphans)


def cores(graph: Graph):
    remaining, k = set(graph.pages), 0
    while remaining:
        low_degree_pages = {
            page for page in remaining if len(graph.neighbours[page] & remaining) <= k
        }
        yield from ((page, k) for page in low_degree_pages)
        remaining, k = remaining - low_degree_pages, k + (not low_degree_pages)


def hubs(graph: Graph):
    page_index = {page: i for i, page in enumerate(graph.pages)}
    adjacency = np.zeros((len(page_index), len(page_index)))
    hub = np.ones(len(page_index))
    for src, dst in graph.edges:
        adjacency[page_index[src], page_index[dst]] += 1
    for _ in range(20):
        authority = hub @ adjacency / ((hub @ adjacency).sum() or 1)
        hub = adjacency @ authority / ((adjacency @ authority).sum() or 1)
    return zip(graph.pages, hub, authority)


def communities(graph: Graph):
    labels = {page: page for page in graph.pages}
    for _ in range(10):
        votes = {
            page: Counter(labels[node] for node in graph.neighbours[page] | {page})
            for page in labels
        }
        labels = {
            page: max(zip(label_counts.values(), label_counts))[1]
            for page, label_counts in votes.items()
        }
    sizes = Counter(labels.values())
    return [(page, label, sizes[label]) for page, label in labels.items()]


def triangles(graph: Graph):
    for page, neighbours in graph.neighbours.items():
        linked_pairs = sum(
            len(neighbours & graph.neighbours[neighbour]) for neighbour in neighbours
        )
        yield page, len(neighbours), linked_pairs // 2, linked_pairs / max(
            len(neighbours) * (len(neighbours) - 1), 1
        )


def chain_edges(start: int, length: int) -> list[list[int]]:
    return [[page, page + 1] for page in range(start, start + length)]


def cycle_edges(start: int, length: int) -> list[list[int]]:
    return [*chain_edges(start, length - 1), [start + length - 1, start]]


def build_mixed_graph() -> Graph:
    """Build a graph with a sparse random subgraph, cycles joined by chains, a clique and small isolated components."""
    rng = random.Random(3)
    sparse = [
        [page, *rng.choices(range(-5, 70), k=rng.choice([0, 1, 1, 2, 3]))]
        for page in range(60)
    ]
    cycles = [
        *cycle_edges(100, 7),
        [103, 110],
        *chain_edges(110, 5),
        [115, 120],
        *cycle_edges(120, 3),
        [121, 4],
        *cycle_edges(130, 2),
    ]
    clique = [[page, *range(200, 206)] for page in range(200, 206)]
    diamond = [
        [300, 301, 305],
        *chain_edges(301, 6),
        [400],
        [401, 401, 402],
        [402, 403],
        [404, 403],
    ]
    return Graph([*sparse, *cycles, *clique, *diamond, [7, 200]])


def build_long_path_graph() -> Graph:
    """Build a chain with one shortcut edge that leads into a cycle and then a bidirectional chain."""
    bidirectional_edges = [
        edge for forward in chain_edges(2_000, 900) for edge in (forward, forward[::-1])
    ]
    return Graph(
        [
            *chain_edges(0, 700),
            [100, 400],
            [700, 1_000],
            *cycle_edges(1_000, 600),
            [1_300, 2_000],
            *bidirectional_edges,
        ]
    )


def select_league_pages(graph: Graph) -> list[int]:
    return graph.pages[5 :: len(graph.pages) // 4 + 1]


def run_algorithms(spark, request, graph: Graph):
    league = make_df(spark, zip([*select_league_pages(graph) * 2, -99]), "page bigint")
    algorithms = {
        "page_rank": scores.page_rank,
        "islands": components.link_components,
        "strong_components": components.strong_components,
        "click_distance": lambda adjacency: paths.click_distance(adjacency, league),
        "cascade": paths.orphan_cascade,
        "cores": link_core,
        "hubs": scores.hubs_and_authorities,
        "communities": components.link_communities,
        "triangles": page_triangles,
    }
    return run_cases(
        request, lambda name: materialize(algorithms[name](graph.adjacency(spark)))
    )


REFERENCE_IMPLEMENTATIONS = {
    "page_rank": page_ranks,
    "islands": islands,
    "strong_components": strong_components,
    "click_distance": lambda graph: click_distances(graph, select_league_pages(graph)),
    "cascade": cascade,
    "cores": cores,
    "hubs": hubs,
    "communities": communities,
    "triangles": triangles,
}


@pytest.fixture(scope="module")
def solved_long_ways(spark, request):
    """Run the algorithms on the long-path graph and return their results and the total number of tables written."""
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        return run_algorithms(spark, request, build_long_path_graph()), len(
            written_paths
        )


@pytest.mark.parametrize(
    "name", ["islands", "strong_components", "click_distance", "cascade", "cores"]
)
def test_long_chains_and_cycles_converge_in_few_iterations(solved_long_ways, name):
    results, tables_written = solved_long_ways
    assert_rows(
        results[name].result(), REFERENCE_IMPLEMENTATIONS[name](build_long_path_graph())
    )
    assert tables_written < 80 * len(results)


def test_later_cascade_iterations_write_only_affected_pages(spark, stored_tables):
    disjoint_edges = [[page, page + 1] for page in range(1_000, 13_000, 2)]
    graph = Graph(
        [*disjoint_edges, *([page, page + 1, page + 2] for page in range(12))]
    )
    assert_rows(paths.orphan_cascade(graph.adjacency(spark)), cascade(graph))
    state_row_counts = [
        table.rows for table in stored_tables if "waiting" in table.columns
    ]
    assert len(state_row_counts) > 12 and max(state_row_counts[2:-1]) < 20


def test_triangle_count_on_dense_graph_does_not_copy_adjacency_lists_per_edge(
    spark, configure, stored_tables
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_pages = 400
    result = page_triangles(
        spark.range(num_pages).selectExpr("id AS src", "sequence(0L, id) AS targets")
    )
    assert rows(result.drop("page").distinct()) == [
        (num_pages - 1, (num_pages - 1) * (num_pages - 2) // 2, 1.0)
    ]
    io_bytes = sum_plan_metric(result, "Exchange", "dataSize") + sum(
        table.bytes for table in stored_tables
    )
    assert io_bytes < 0.1 * 8 * num_pages**3 / 3


def test_link_index_splits_skewed_source_without_reshuffling_links(spark):
    links = spark.range(90_000).selectExpr("if(id % 2 = 0, 0, id) AS src", "id AS dst")
    with LinkIndex(links) as index:
        targets = index.follow(spark.range(90_000).toDF("page"))
        partition_sizes = [
            size for _, size in targets.groupBy(spark_partition_id()).count().collect()
        ]
        join_plan = (
            targets._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("SortMergeJoin")[1]
        )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 2 * 90_000 / len(
        partition_sizes
    )
    assert "Exchange" not in join_plan.split("InMemoryTableScan")[0]


def test_approx_page_reach_is_within_tolerance(spark, medium):
    graph = Graph.read(medium)
    estimates = dict(rows(reports.approx_page_reach(spark, medium)))
    exact = {page: len(shortest_distances(page, graph.into, 3)) for page in graph.pages}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[page] - reach) <= 0.1 * reach for page, reach in exact.items()
    )


def test_isolated_pages_have_zero_scores_and_singleton_communities(spark):
    adjacency = Graph([[1], [2]]).adjacency(spark)
    assert rows(scores.hubs_and_authorities(adjacency)) == [
        (1, 0.0, 0.0),
        (2, 0.0, 0.0),
    ]
    assert rows(components.link_communities(adjacency)) == [(1, 1, 1), (2, 2, 1)]
