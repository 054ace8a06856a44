"""Deduplication of pages whose titles differ only in case or delimiters, merging their links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from tallymill.functions.words import DEFAULT_DELIMITERS, normalize_title
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize
from tallymill.titles.pages import with_in_links


def build_redirects(
    titles: DataFrame, adjacency: DataFrame, delimiters: str = DEFAULT_DELIMITERS
) -> DataFrame:
    """Map each duplicate ``page`` to its ``survivor``, the canonical page for its normalized title.

    The survivor has the most in-links, with ties broken by largest id. Titles with no words are never merged.
    """
    # Words cannot contain newlines, so equal normalized titles imply equal word sequences.
    normalized = normalize_title(col("line"), delimiters, "\n").alias("text")
    pages = materialize(
        with_in_links(titles, adjacency)
        .select("page_id", "in_links", normalized)
        .filter("text != ''")
    )
    title_groups = pages.groupBy("text").agg(
        F.max(struct("in_links", "page_id"))["page_id"].alias("survivor"),
        count("*").alias("pages"),
    )
    duplicates = join_lookup(pages, title_groups.filter("pages > 1"), "text").filter(
        "page_id != survivor"
    )
    return duplicates.selectExpr("page_id AS page", "survivor")


def redirect_links(adjacency: DataFrame, redirects: DataFrame) -> DataFrame:
    """Apply ``redirects`` to both endpoints of each link, returning ``line_no, place, src, dst, redirected``.

    A line without targets produces one row with a null ``dst``.
    """
    redirects = materialize(redirects)
    original_links = adjacency.select(
        "line_no", "src", posexplode_outer("targets").alias("place", "dst")
    )
    links = original_links.withColumn("redirected", lit(False))
    for endpoint in ("src", "dst"):
        keyed_links, join_keys = (
            df.withColumn("page", col(endpoint)) for df in (links, original_links)
        )
        updates = {
            endpoint: coalesce("survivor", endpoint),
            "redirected": expr("redirected OR survivor IS NOT NULL"),
        }
        links = (
            join_lookup(keyed_links, redirects, "page", "left", join_keys)
            .withColumns(updates)
            .drop("page", "survivor")
        )
    return links


def format_redirected_lines(links: DataFrame) -> DataFrame:
    """Format the output of :func:`redirect_links` as one link ``line`` per original line."""
    targets = sort_array(collect_list(struct("place", "dst")))["dst"].cast(
        "array<string>"
    )
    line = concat_ws(" ", concat(col("src").cast("string"), lit(":")), targets)
    return links.groupBy("line_no", "src").agg(line.alias("line")).select("line")


def count_merged_links(links: DataFrame) -> DataFrame:
    """Count total and redirected links per page pair, returning ``src, dst, links, redirected``."""
    return (
        links.filter("dst IS NOT NULL")
        .groupBy("src", "dst")
        .agg(count("*").alias("links"), count_if("redirected").alias("redirected"))
    )
