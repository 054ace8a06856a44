"""In-degree metrics for the link graph: orphan pages, top pages and ranks.

All links are counted, including duplicates and self-links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    size,
    when,
)

from tallymill.functions.expressions import parse_bigint
from tallymill.links.adjacency import link_edges, page_occurrences
from tallymill.operators.counting import count_by
from tallymill.operators.joins import fits_broadcast, join_lookup
from tallymill.operators.ranking import count_histogram, rank_below, top_k
from tallymill.sources.scratch import materialize


def in_degree(edges: DataFrame, name: str = "cnt") -> DataFrame:
    """Return ``page`` and its in-degree, in column ``name``, for each page with in-links."""
    return count_by(edges, col("dst").alias("page"), name=name)


def page_flags(adjacency: DataFrame) -> DataFrame:
    """Return ``page, has_inlink`` for every source and target page."""
    return (
        page_occurrences(adjacency)
        .groupBy("page")
        .agg(bool_or("is_target").alias("has_inlink"))
    )


def orphan_pages(adjacency: DataFrame) -> DataFrame:
    """Return each ``page`` with an adjacency row but no in-links. A self-link counts as an in-link."""
    return page_flags(adjacency).filter(~col("has_inlink")).select("page")


def top_links(adjacency: DataFrame, n: int = 10) -> DataFrame:
    """Return ``cnt, page`` for the top ``n`` pages by in-degree, breaking ties by larger id."""
    return top_k(
        in_degree(link_edges(adjacency)).select("cnt", "page"), n, "cnt", "page"
    )


def league_edges(edges: DataFrame, league: DataFrame) -> DataFrame:
    """Return the edges whose target is a ``page`` in ``league``, regardless of their source."""
    members = league.select(col("page").alias("dst")).distinct()
    return join_lookup(edges, members, "dst", "left_semi", keys_from=edges).select(
        *edges.columns
    )


def league_in_links(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``page, in_links`` for each member with in-links. ``members`` must be distinct.

    If the league is small enough to broadcast, links are filtered before the shuffle. Otherwise it
    is joined after aggregation, where each page is a single row and cannot skew the join.
    """
    members = materialize(members)
    targets = link_edges(adjacency).select(col("dst").alias("page"))
    if fits_broadcast(members):
        targets = targets.join(broadcast(members), "page", "left_semi")
        return count_by(targets, "page", name="in_links")
    return count_by(targets, "page", name="in_links").join(members, "page")


def league_rank(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Return ``page, league_rank``, where the rank counts league pages with strictly fewer in-links.

    League pages without in-links are excluded from both the output and the ranking.
    """
    counts = league_in_links(adjacency, league.select("page").distinct())
    return rank_below(counts, "in_links", name="league_rank").drop("in_links")


def league_audit(adjacency: DataFrame, league_lines: DataFrame) -> DataFrame:
    """Return ``line, copies, page, status, repeated`` for each distinct line of a league file.

    Only pages with status ``ranked`` get a league rank; other pages are ``orphan`` or ``unknown``. Lines
    without a valid page id are ``blank`` or ``bad_id``. ``repeated`` flags pages listed more than once.
    """
    lines = count_by(
        league_lines, coalesce("line", lit("")).alias("line"), name="copies"
    )
    lines = materialize(lines.withColumn("page", parse_bigint(col("line"))))
    league_pages = lines.groupBy("page").agg((F.sum("copies") > 1).alias("repeated"))
    status = (
        when(col("line") == "", "blank")
        .when(isnull("page"), "bad_id")
        .when(col("has_inlink"), "ranked")
        .when(~col("has_inlink"), "orphan")
        .otherwise("unknown")
    )
    return join_lookup(
        lines, league_pages.join(page_flags(adjacency), "page", "left"), "page", "left"
    ).select(
        "line",
        "copies",
        "page",
        status.alias("status"),
        expr("repeated IS TRUE AS repeated"),
    )


def popularity_rank_all(adjacency: DataFrame) -> DataFrame:
    """Return ``page, in_links, rank_below``, ranking all pages with in-links as ``league_rank`` does."""
    return rank_below(
        in_degree(link_edges(adjacency), "in_links"), "in_links", name="rank_below"
    )


def page_degrees(adjacency: DataFrame) -> DataFrame:
    """Return ``page, in_links, out_links, has_inlink, dead_end`` for every source and target page.

    A dead end has an adjacency row but no out-links. Pages that appear only as targets do not count.
    """
    out_links = F.sum(when(col("is_target"), 0).otherwise(col("line_links")))
    return (
        page_occurrences(adjacency, size("targets").alias("line_links"))
        .groupBy("page")
        .agg(
            count_if("is_target").alias("in_links"),
            out_links.alias("out_links"),
            bool_or("is_target").alias("has_inlink"),
            (~bool_and("is_target") & (out_links == 0)).alias("dead_end"),
        )
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Return the ``in`` and ``out`` degree histograms as ``direction, degree, pages, share_at_least``."""
    degrees = page_degrees(adjacency).withColumnsRenamed(
        {"in_links": "in", "out_links": "out"}
    )
    unpivoted = degrees.unpivot([], ["in", "out"], "direction", "degree")
    return count_histogram(unpivoted, "degree", ["direction"]).select(
        "direction",
        "degree",
        col("equal").alias("pages"),
        expr("at_least / (below + at_least)").alias("share_at_least"),
    )
