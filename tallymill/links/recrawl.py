"""Incremental updates to the link graph from recrawled pages.

A fetch is a full snapshot of a page's links, so the latest one replaces all of that page's rows from
the initial crawl. Fetches are ordered by ``fetched_at`` (nulls count as earliest), then ``fetch_id``.
The merge is therefore idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tallymill.links.adjacency import page_occurrences
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import number_rows
from tallymill.sources.batch_table import BatchTable
from tallymill.sources.scratch import materialize

_LINK_TABLE_SCHEMA = "src bigint, targets array<bigint>, fetch_id bigint, fetched_at timestamp_ntz, crawled boolean"


def link_table(spark: SparkSession, store: str) -> BatchTable:
    """Return the table of current crawl rows and fetches. ``crawled`` flags sources in the initial crawl."""
    return BatchTable(
        spark, f"{store}/links", _LINK_TABLE_SCHEMA, current_rows, sort_by="src"
    )


def crawled_rows(adjacency: DataFrame) -> DataFrame:
    """Convert the initial crawl's adjacency rows to the link table schema."""
    return adjacency.selectExpr(
        "src",
        "targets",
        "CAST(NULL AS bigint) AS fetch_id",
        "CAST(NULL AS timestamp_ntz) AS fetched_at",
        "true AS crawled",
    )


def fetched_rows(fetches: DataFrame) -> DataFrame:
    """Convert parsed fetches to the link table schema."""
    return fetches.select(
        "src", "targets", "fetch_id", "fetched_at", lit(False).alias("crawled")
    )


def _latest_fetches(link_rows: DataFrame) -> DataFrame:
    fetch = when(
        col("fetch_id").isNotNull(), struct("fetched_at", "fetch_id", "targets")
    )
    return (
        link_rows.groupBy("src")
        .agg(F.max(fetch).alias("newest"), bool_or("crawled").alias("crawled"))
        .filter(col("newest").isNotNull())
        .select("src", "newest.*", "crawled")
    )


def current_rows(rows: DataFrame) -> DataFrame:
    """Return the latest fetch for each source, or all its initial crawl rows if it has no fetches."""
    latest_fetches = materialize(_latest_fetches(rows))
    crawled = rows.filter(col("fetch_id").isNull())
    not_refetched = join_lookup(
        crawled, latest_fetches, "src", "left_anti", keys_from=crawled
    )
    return not_refetched.unionByName(latest_fetches)


def merge_outcomes(link_rows: DataFrame) -> DataFrame:
    """Return one ``src, targets, fetch_id, outcome`` row per source, with current targets ascending.

    The stored table can hold several rows per source; they are combined only in this view.
    """
    outcome = when(isnull("fetch_id"), "kept").when(col("crawled"), "replaced")
    return (
        link_rows.groupBy("src", "fetch_id", "crawled")
        .agg(sort_array(flatten(collect_list("targets"))).alias("targets"))
        .select(
            "src", "targets", "fetch_id", outcome.otherwise("added").alias("outcome")
        )
    )


def in_link_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the in-degree deltas from replacing ``before`` with ``after``, as ``page, in_links``."""
    signed_targets = before.selectExpr("targets", "-1 AS sign").union(
        after.selectExpr("targets", "1")
    )
    return net_in_links(
        signed_targets.selectExpr("explode(targets) AS page", "sign AS in_links")
    )


def net_in_links(changes: DataFrame) -> DataFrame:
    """Sum ``in_links`` per page and drop pages whose total is zero."""
    return (
        changes.groupBy("page")
        .agg(F.sum("in_links").alias("in_links"))
        .filter("in_links != 0")
    )


def popularity_changes(adjacency: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return ``page, links_before, links_after, new_orphan`` for pages whose in-degree the fetches change."""
    latest_fetches = materialize(_latest_fetches(fetched_rows(fetches)))
    crawl = join_lookup(
        adjacency, latest_fetches.select("src", "fetch_id"), "src", "left"
    )
    link_rows = crawl.selectExpr(
        "src", "targets", "true AS before", "fetch_id IS NULL AS after"
    ).union(latest_fetches.selectExpr("src", "targets", "false", "true"))
    return (
        page_occurrences(link_rows, "before", "after")
        .groupBy("page")
        .agg(
            expr("count_if(is_target AND before) AS links_before"),
            expr("count_if(is_target AND after) AS links_after"),
            expr("bool_or(NOT is_target) AS has_line"),
        )
        .filter("links_before != links_after")
        .selectExpr(
            "page",
            "links_before",
            "links_after",
            "has_line AND links_after = 0 AS new_orphan",
        )
    )


def change_rates(fetches: DataFrame) -> DataFrame:
    """Return ``page, fetches, changes, change_rate, last_change`` for pages fetched more than once.

    A fetch counts as a change if its target set differs from the previous fetch's. Use the rate to
    schedule recrawls: more often for pages that change frequently, less often for static ones.
    """
    targets = sort_array(array_distinct("targets")).cast("string")
    versions = fetches.select(
        "src", "fetched_at", "fetch_id", sha2(targets, 256).alias("content")
    )
    ordered = materialize(
        number_rows(versions.distinct(), ["fetched_at", "fetch_id"], ["src"])
    )
    previous = ordered.selectExpr(
        "src", "row_no + 1 AS row_no", "content AS earlier_content"
    )
    has_changed = col("content") != col("earlier_content")
    return (
        ordered.join(previous, ["src", "row_no"])
        .groupBy(col("src").alias("page"))
        .agg(
            F.max("row_no").alias("fetches"),
            count_if(has_changed).alias("changes"),
            avg(has_changed.cast("int")).alias("change_rate"),
            F.max(when(has_changed, col("fetched_at"))).alias("last_change"),
        )
    )
