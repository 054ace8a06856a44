"""Test similarity reports on inputs too large for an all-pairs comparison. All names are synthetic."""

import numpy as np

from tallymill.links.adjacency import parse_adjacency
from tallymill.links.similarity import related_pages, similar_link_pages
from tallymill.visits.company import frequent_visitee_sets
from tallymill.visits.names import similar_visitor_names
from tests.support import make_lines_df, sum_plan_metric, rows, make_visit_line


def test_related_pages_break_ties_by_largest_id_with_two_index_pages(spark):
    num_pages = 60_000
    index_pages_df = spark.range(2).selectExpr(
        "-1 - id AS src", f"sequence(1L, {num_pages}) AS targets"
    )
    low_degree_df = spark.sql("SELECT -3L AS src, array(1L, 2L) AS targets")
    related_pdf = (
        related_pages(index_pages_df.union(low_degree_df))
        .toPandas()
        .sort_values(["page", "place"])
    )
    assert len(related_pdf) == 5 * num_pages
    related_by_page = related_pdf.groupby("page").related_page.agg(list)
    assert related_by_page[1] == [2, *range(num_pages, num_pages - 4, -1)]
    assert related_by_page[num_pages] == list(range(num_pages - 1, num_pages - 6, -1))


def test_high_degree_sources_with_different_targets_avoid_all_pairs_shuffle(
    spark, stored_tables
):
    num_pages = 2_000
    link_matrix = np.random.default_rng(0).integers(0, 2, (20, num_pages))
    lines = [
        f"{-1 - source}: {' '.join(map(str, np.flatnonzero(row)))}"
        for source, row in enumerate(link_matrix)
    ]
    related_df = related_pages(parse_adjacency(make_lines_df(spark, lines)))
    cocitations = link_matrix.T @ link_matrix - 99 * np.eye(num_pages, dtype=int)
    top_pages = cocitations.argsort(kind="stable")[:, :-6:-1]
    expected = [
        (a, b, cocitations[a, b], rank)
        for a in range(num_pages)
        for rank, b in enumerate(top_pages[a], 1)
    ]
    assert rows(related_df) == sorted(expected)
    rows_written = sum_plan_metric(
        related_df, "Exchange", "shuffleRecordsWritten"
    ) + sum(table.rows for table in stored_tables)
    assert rows_written < 0.1 * num_pages**2


def test_popular_targets_do_not_make_every_source_a_candidate(spark):
    targets_expr = "array(-1L, -2L, -3L, -4L, greatest(id, 1)) AS targets"
    adjacency_df = spark.range(60_000).selectExpr("id AS src", targets_expr)
    assert rows(similar_link_pages(adjacency_df)) == [(0, 1, 1.0)]


def test_visitor_of_every_visitee_counts_toward_itemset_support(spark):
    multi_host_lines = [
        make_visit_line(f"V{n},A,", f"H{host},B") for n in range(9) for host in range(3)
    ]
    single_host_lines = [
        make_visit_line(f"P{host}x{n},A,", f"H{host},B")
        for host in range(3, 3_000)
        for n in range(9)
    ]
    all_host_lines = [
        make_visit_line("GUEST,UNNAMED,", f"H{host},B") for host in range(3_000)
    ]
    itemsets_df = frequent_visitee_sets(
        make_lines_df(spark, multi_host_lines + single_host_lines + all_host_lines)
    )
    assert rows(itemsets_df.groupBy("set_size", "visitors").count()) == [
        (1, 10, 3_000),
        (2, 10, 3),
        (3, 10, 1),
    ]


def test_name_matching_handles_skewed_first_names_and_very_long_last_names(spark):
    long_name = "ABC" * 20_000
    one_edit_names = [
        long_name + "x",
        "y" + long_name[1:],
        long_name[:937] + long_name[938:],
    ]
    two_edit_name = long_name[:-9] + "zz" + long_name[-7:]
    last_names = [
        *(f"{n}x{n}" for n in range(20_000)),
        long_name,
        *one_edit_names,
        two_edit_name,
    ]
    pairs = rows(
        similar_visitor_names(
            make_lines_df(
                spark, [make_visit_line(f"{name},EVA,") for name in last_names]
            )
        )
    )
    assert len(pairs) == 3
    assert {name for pair in pairs for name in pair[:2]} == {
        f"{name} EVA " for name in (long_name, *one_edit_names)
    }
