"""Reports for editors on missing, broken and reciprocal links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.links.adjacency import distinct_links, link_edges, page_occurrences
from tallymill.operators.counting import count_by
from tallymill.operators.ranking import sorted_blocks
from tallymill.sources.scratch import materialize


def orphan_report(adjacency: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``page, title, targets, sole_targets`` for each orphan page.

    ``sole_targets`` counts the pages that only this orphan links to, which would have no in-links
    if it were deleted.
    """
    links = materialize(
        adjacency.select("src", explode_outer("targets").alias("dst")).distinct()
    )
    sources = links.groupBy(col("src").alias("page")).agg(count("dst").alias("targets"))
    targets = materialize(
        links.dropna()
        .groupBy(col("dst").alias("page"))
        .agg(when(count("*") == 1, F.min("src")).alias("sole_source"))
    )
    sole_target_counts = count_by(
        targets.dropna(), col("sole_source").alias("page"), name="sole_targets"
    )
    return (
        sources.join(targets, "page", "left_anti")
        .join(sole_target_counts, "page", "left")
        .join(titles.selectExpr("page_id AS page", "line AS title"), "page", "left")
        .select("page", "title", "targets", coalesce_zero("sole_targets"))
    )


def wanted_pages(adjacency: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``page, in_links, sources, has_title`` for each target that never appears as a source."""
    target_only_pages = (
        page_occurrences(adjacency, "src")
        .groupBy("page")
        .agg(
            count("*").alias("in_links"),
            count_distinct("src").alias("sources"),
            bool_and("is_target").alias("never_a_source"),
        )
        .filter("never_a_source")
    )
    return target_only_pages.join(
        titles.select("page_id"), col("page") == col("page_id"), "left"
    ).select(
        "page", "in_links", "sources", col("page_id").isNotNull().alias("has_title")
    )


def mutual_links(adjacency: DataFrame) -> DataFrame:
    """Return ``page_a, page_b, links_ab, links_ba`` for each pair of pages that link to each other.

    Both directions are aggregated under one grouping key to avoid a self-join.
    """
    return (
        link_edges(adjacency)
        .groupBy(
            least("src", "dst").alias("page_a"), greatest("src", "dst").alias("page_b")
        )
        .agg(
            expr("count_if(src < dst) AS links_ab"),
            expr("count_if(src > dst) AS links_ba"),
        )
        .filter("links_ab > 0 AND links_ba > 0")
    )


def backlink_lines(adjacency: DataFrame, block_size: int = 1_000) -> DataFrame:
    """Return the reversed graph as ``page, block_no, line``, with up to ``block_size`` sources per line."""
    blocks = sorted_blocks(
        distinct_links(adjacency), "dst", "src", block_size, "sources"
    )
    prefix = concat(col("dst").cast("string"), lit(":"))
    line = concat_ws(" ", prefix, col("sources").cast("array<string>"))
    return blocks.select(col("dst").alias("page"), "block_no", line.alias("line"))
