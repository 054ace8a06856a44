"""Shortest paths from league pages, upstream cycle detection and iterative orphan removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, least, lit, struct

from tallymill.graph.chains import contract_chains
from tallymill.links.adjacency import all_pages, distinct_links
from tallymill.sources.scratch import materialize


def materialize_graph(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize and return all pages and the distinct links between them."""
    adjacency = materialize(adjacency.select("src", "targets"))
    return materialize(all_pages(adjacency)), materialize(distinct_links(adjacency))


def click_distance(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Return ``page, clicks, nearest``: the shortest distance from any league page, and that page's id.

    Ties go to the larger league page id. Both values are null for unreachable pages.
    """
    pages, links = materialize_graph(adjacency)
    sources = materialize(pages.join(league.select("page").distinct(), "page"))
    contracted = contract_chains(links, keep=sources)
    initial_state = sources.selectExpr(
        "page", "0L AS clicks", "page AS nearest", "true AS active"
    )
    junctions = contracted.traverse(initial_state, _relax_distances).drop("active")
    chain_pages = contracted.extend(junctions).selectExpr(
        "page", "clicks + hops", "nearest"
    )
    distances = junctions.union(chain_pages)
    return pages.join(distances, "page", "left").withColumn(
        "clicks", col("clicks").cast("int")
    )


def _relax_distances(known: DataFrame, news: DataFrame) -> DataFrame:
    candidates = news.selectExpr(
        "page", "clicks + length AS clicks", "nearest", "false AS old"
    )
    best = F.max(struct((-col("clicks")).alias("closeness"), "nearest", "old"))
    return (
        candidates.union(known.selectExpr("page", "clicks", "nearest", "true"))
        .groupBy("page")
        .agg(best.alias("best"))
        .selectExpr(
            "page",
            "-best.closeness AS clicks",
            "best.nearest",
            "NOT best.old AS active",
        )
    )


def look_upstream(
    pages: DataFrame, links: DataFrame, mark: Column | None = None
) -> DataFrame:
    """Return ``page, depth, lowest``, aggregated over each page and all of its ancestors.

    ``depth`` is the number of pages on the longest path ending at the page, or null if the page is
    reachable from a cycle. ``lowest`` is the minimum ``mark`` of the page and its ancestors.
    """
    contracted = contract_chains(links, mark=mark)
    in_link_stats = contracted.links.groupBy(col("dst").alias("page")).agg(
        count("*").alias("ways"), F.min("lowest").alias("lowest")
    )
    initial_state = pages.join(in_link_stats, "page", "left").join(
        contracted.chains, "page", "left_anti"
    )
    initial_state = initial_state.select(
        "page",
        lit(1).cast("bigint").alias("depth"),
        least("lowest", lit(0) if mark is None else mark).alias("mark"),
        coalesce("ways", lit(0)).alias("waiting"),
        isnull("ways").alias("just_freed"),
        (isnull("ways") | lit(mark is not None)).alias("active"),
    )
    final_state = contracted.traverse(initial_state, _apply_upstream_updates)
    junctions = final_state.selectExpr(
        "page", "CASE WHEN waiting = 0 THEN depth END AS depth", "mark"
    )
    chain_pages = contracted.extend(junctions).selectExpr(
        "page", "depth + hops", "least(lowest, mark)"
    )
    return junctions.union(chain_pages).withColumnRenamed("mark", "lowest")


def _apply_upstream_updates(state: DataFrame, news: DataFrame) -> DataFrame:
    """Merge incoming messages into the state.

    A page propagates its depth once all of its in-links are resolved, and its mark whenever it decreases.
    """
    updates = news.selectExpr(
        "page",
        "CASE WHEN just_freed THEN depth + length END AS depth",
        "mark AS offered",
        "CAST(just_freed AND NOT leaps AS int) AS heard",
    )
    return (
        state.unionByName(updates, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            expr("max(depth) AS depth"),
            expr("least(min(mark), min(offered)) AS mark"),
            expr("sum(waiting) - coalesce(sum(heard), 0) AS waiting"),
            expr("(sum(waiting) > 0 AND sum(waiting) <=> sum(heard)) AS just_freed"),
            expr("(min(offered) < min(mark)) IS TRUE AS active"),
        )
        .withColumn("active", expr("active OR just_freed"))
    )


def orphan_cascade(adjacency: DataFrame) -> DataFrame:
    """Return ``page, round_no`` for the pages removed by repeatedly deleting orphans until none remain.

    Current orphans are removed in round 1, pages linked only from them in round 2, and so on. Pages
    on or downstream of a cycle are never removed.
    """
    depths = look_upstream(*materialize_graph(adjacency)).filter(
        col("depth").isNotNull()
    )
    return depths.select("page", col("depth").cast("int").alias("round_no"))
