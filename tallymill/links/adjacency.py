"""Parsing of raw link lines into adjacency lists, edges and pages."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    when,
)

from tallymill.functions.expressions import evaluate_once
from tallymill.functions.page_ids import (
    has_bad_id,
    parse_line_ids,
    link_rejection_reason,
)


def _with_ids(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_ids", evaluate_once(parse_line_ids(col("line"))))


def parse_adjacency(
    lines: DataFrame, strict: bool = False, observation: Observation | None = None
) -> DataFrame:
    """Replace each valid ``line`` with its parsed ``src`` and ``targets``, preserving other columns.

    Lines without ids are skipped. Lines with a token that is not a 64-bit integer are also skipped,
    or fail the job if ``strict``. ``observation`` records the skipped count as its ``lines`` metric.
    """
    ids = col("_ids")
    parsed = _with_ids(lines)
    if observation is not None:
        parsed = parsed.observe(
            observation, count(link_rejection_reason(ids)).alias("lines")
        )
    is_valid = link_rejection_reason(ids).isNull()
    if strict:
        error = raise_error(concat(lit("bad page id in link line: "), col("line")))
        is_valid = when(has_bad_id(ids), error).otherwise(is_valid)
    columns = {"src": get(ids, 0), "targets": F.slice(ids, 2, size(ids))}
    return parsed.filter(is_valid).withColumns(columns).drop("line", "_ids")


def rejected_link_lines(lines: DataFrame) -> DataFrame:
    """Return the original rows that :func:`parse_adjacency` skips, with a ``reason`` column."""
    validated = _with_ids(lines).select(
        *lines.columns, link_rejection_reason(col("_ids")).alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def link_edges(adjacency: DataFrame) -> DataFrame:
    """Return ``src, dst`` for every link, including duplicates and self-links."""
    return adjacency.select("src", explode("targets").alias("dst"))


def distinct_links(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs, including self-links."""
    return link_edges(adjacency).distinct()


def numbered_edges(adjacency: DataFrame) -> DataFrame:
    """Return ``line_no, link_no, src, dst``, where ``link_no`` is the link's 1-based position in its line."""
    edges = adjacency.select(
        "line_no", "src", posexplode("targets").alias("place", "dst")
    )
    return edges.select("line_no", (col("place") + 1).alias("link_no"), "src", "dst")


def page_occurrences(adjacency: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return ``page, is_target`` and ``extra_cols`` for every id on every line, in a single pass."""
    lines = adjacency.select(*extra_cols, concat(array("src"), "targets").alias("_ids"))
    occurrences = lines.select("*", posexplode("_ids").alias("_place", "page"))
    return occurrences.withColumn("is_target", col("_place") > 0).drop("_ids", "_place")


def all_pages(adjacency: DataFrame) -> DataFrame:
    """Return each distinct ``page`` that appears as a source or a target."""
    return page_occurrences(adjacency).select("page").distinct()


def neighbour_pairs(adjacency: DataFrame) -> DataFrame:
    """Return the distinct pairs of pages linked in either direction, with ``src < dst``."""
    return undirected_links(link_edges(adjacency))


def undirected_links(links: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, normalized to ``src < dst`` and excluding self-links."""
    endpoints = (least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
    return links.filter(col("src") != col("dst")).select(*endpoints).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Return ``links`` with ``src`` and ``dst`` swapped."""
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link and its reverse in a single pass over ``links``."""
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return links.select(inline(array(struct("src", "dst"), reverse_edge)), *other_cols)
