"""Triangle counts per page. Link direction, duplicate links and self-links are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    transform,
    try_divide,
    xxhash64,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.graph.components import join_endpoint_labels
from tallymill.links.adjacency import all_pages, symmetrize_links, neighbour_pairs
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize, row_count

MAX_SHORT_LIST_SIZE = 32
IDS_PER_BLOCK = 100_000


def page_triangles(adjacency: DataFrame) -> DataFrame:
    """Return ``page, neighbours, triangles, clustering``: degree, triangle count and local clustering coefficient.

    Links are oriented towards the higher-degree endpoint, which limits each adjacency list to sqrt(2E)
    entries in a graph of E links, even for hubs. Every triangle is then found exactly once, in the
    intersection of two such lists.
    """
    adjacency = materialize(adjacency.select("src", "targets"))
    pairs = materialize(neighbour_pairs(adjacency))
    degrees = materialize(
        count_by(symmetrize_links(pairs), col("src").alias("page"), name="label")
    )
    oriented_links = join_endpoint_labels(pairs, degrees).selectExpr(
        "if(src_label <= dst_label, src, dst) AS page",
        "if(src_label <= dst_label, dst, src) AS up",
    )
    adj_lists = materialize(
        oriented_links.groupBy("page").agg(collect_list("up").alias("above"))
    )
    links = adj_lists.filter(size("above") <= MAX_SHORT_LIST_SIZE).selectExpr(
        "page AS base", "above AS above_base", "explode(above) AS page"
    )
    joined = join_lookup(links, adj_lists, "page", keys_from=links)
    overlaps = joined.selectExpr(
        "base", "page", "array_intersect(above_base, above) AS tops"
    )
    if row_count(
        long_lists := materialize(adj_lists.filter(size("above") > MAX_SHORT_LIST_SIZE))
    ):
        overlaps = overlaps.union(_overlaps_by_block(long_lists, adj_lists))
    # Each endpoint gets the link's full triangle count in one row; each third vertex gets a count of 1.
    vertices = overlaps.selectExpr(
        "size(tops) AS found", "concat(array(base, page), tops) AS corners"
    )
    vertices = vertices.select("found", posexplode("corners").alias("place", "page"))
    counts = vertices.groupBy("page").agg(
        expr("sum(if(place < 2, found, 1)) AS triangles")
    )
    max_triangles = col("neighbours") * (col("neighbours") - 1.0) / 2
    return (
        all_pages(adjacency)
        .join(degrees.toDF("page", "neighbours"), "page", "left")
        .join(counts, "page", "left")
        .select("page", coalesce_zero("neighbours"), coalesce_zero("triangles"))
        .withColumn(
            "clustering", coalesce(try_divide("triangles", max_triangles), lit(0.0))
        )
    )


def _overlaps_by_block(long_lists: DataFrame, adj_lists: DataFrame) -> DataFrame:
    """Return ``base, page, tops``: the intersection of each long adjacency list with the list of every page in it.

    Referenced lists are packed into blocks, and each long list is shuffled once per block it needs.
    Lists with the same MinHash are packed together, which co-locates the pages of a link farm.
    """
    links = long_lists.selectExpr("page AS base", "explode(above) AS page")
    referenced = adj_lists.join(links.select("page").distinct(), "page")
    referenced = materialize(
        referenced.withColumn(
            "farm", array_min(transform("above", lambda page: xxhash64(page)))
        )
    )
    buckets = referenced.groupBy("farm").agg(
        ceil(F.sum(size("above")) / IDS_PER_BLOCK).alias("parts")
    )
    block_id = xxhash64("farm", pmod(xxhash64("page"), "parts"))
    slot = row_number().over(Window.partitionBy("block").orderBy("page")) - 1
    packed = materialize(
        join_lookup(referenced, buckets, "farm")
        .withColumn("block", block_id)
        .withColumn("slot", slot)
    )
    blocks = packed.groupBy("block").agg(
        expr("sort_array(collect_list(struct(page, above))) AS lists")
    )
    link_slots = join_lookup(
        links, packed.select("page", "block", "slot"), "page", keys_from=links
    )
    requests = materialize(
        link_slots.groupBy("base", "block").agg(collect_list("slot").alias("slots"))
    )
    requests_with_lists = requests.join(long_lists.toDF("base", "above_base"), "base")
    overlap_expr = "struct(lists[slot].page AS page, array_intersect(above_base, lists[slot].above) AS tops)"
    joined = join_lookup(requests_with_lists, blocks, "block", keys_from=requests)
    return joined.selectExpr(
        "base", f"inline(transform(slots, slot -> {overlap_expr}))"
    )
