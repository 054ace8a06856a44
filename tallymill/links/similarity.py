"""Page similarity by co-citation and by Jaccard similarity of out-links."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct

from tallymill.links.adjacency import symmetrize_links, distinct_links
from tallymill.operators.closest import nearest_neighbors
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup, join_tiled
from tallymill.operators.overlap import Overlaps, common_groups, find_identical_sets
from tallymill.operators.ranking import number_rows, top_k_per_group
from tallymill.sources.scratch import materialize


def related_pages(adjacency: DataFrame, n: int = 5, min_shared: int = 2) -> DataFrame:
    """Return ``page, related_page, shared_sources, place`` for each page's top ``n`` co-cited pages.

    Related pages must share at least ``min_shared`` sources. Ties are broken by larger id. The result
    is exact regardless of source out-degree.
    """
    citations = distinct_links(adjacency).selectExpr("dst AS member", "src AS group")
    overlaps = Overlaps(citations, min_shared)
    scored = symmetrize_links(
        overlaps.pairs_with_a_small_group().toDF("src", "dst", "shared")
    )
    if (large_citations := overlaps.large_memberships()) is not None:
        top_pairs = top_k_per_group(scored, "src", n, "shared", "dst").drop("place")
        top_pairs = top_pairs.unionByName(
            _top_related_via_large_sources(large_citations, n, min_shared)
        )
        scored = top_pairs.groupBy("src", "dst").agg(F.max("shared").alias("shared"))
    related = scored.toDF("page", "related_page", "shared_sources")
    return top_k_per_group(related, "page", n, "shared_sources", "related_page")


def _top_related_via_large_sources(
    citations: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Return ``src, dst, shared`` for each page's nearest neighbours, counting only large sources.

    Two index pages with the same million targets would produce a quadratic number of pairs. Pages
    with identical large sources form an equivalence class and differ only by id, so only the ``n + 1``
    largest ids per class can appear in any page's top ``n`` and need to be compared.
    """
    classes = materialize(find_identical_sets(citations))
    top_members = materialize(
        top_k_per_group(classes, "twin", n + 1, "groups", "member")
    )
    candidates = join_lookup(citations, top_members, "member", "left_semi").drop("size")
    class_neighbors = nearest_neighbors(candidates, n + 1, min_shared).join(
        top_members.filter("place = 1"), "member"
    )
    page_neighbors = join_lookup(
        classes, class_neighbors.select("twin", "partner", "shared"), "twin"
    )
    return page_neighbors.filter("member != partner").selectExpr(
        "member AS src", "partner AS dst", "shared"
    )


def similar_link_pages(
    adjacency: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return ``page_a, page_b, similarity`` for sources whose target sets meet the Jaccard ``threshold``.

    Identical target sets are deduplicated before comparison, with the smallest source id as their
    representative. The last step expands them to page pairs, across all tasks if there are many duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, but is {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    links = materialize(distinct_links(adjacency).toDF("member", "group"))
    classes = materialize(
        find_identical_sets(links).filter(col("groups") >= min_targets)
    )
    representatives = classes.filter("member = twin").drop("twin")
    target_sets = materialize(join_lookup(links, representatives, "member"))
    candidates = materialize(_prefix_filter_candidates(target_sets, min_similarity))
    intersection_sizes = count_by(
        common_groups(candidates, target_sets), "a", "b", name="shared"
    )
    union_size = expr("groups_a + groups_b - shared")
    similar_pairs = (
        candidates.join(intersection_sizes, ["a", "b"])
        .filter(
            col("shared") * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select("a", "b", (col("shared") / union_size).alias("similarity"))
    )
    identical_pairs = (
        classes.filter("member != twin")
        .selectExpr("twin AS a", "twin AS b", "1D")
        .distinct()
    )
    pairs = similar_pairs.union(identical_pairs)
    for side in "ab":
        class_members = classes.select(
            col("twin").alias(side), col("member").alias(f"copy_{side}")
        )
        pairs = join_tiled(materialize(pairs), class_members, side)
    return pairs.filter("a != b OR copy_a < copy_b").select(
        least("copy_a", "copy_b").alias("page_a"),
        greatest("copy_a", "copy_b").alias("page_b"),
        "similarity",
    )


def _prefix_filter_candidates(
    target_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``a, b, groups_a, groups_b`` for every pair of sets that could reach ``min_similarity``.

    With targets sorted by ascending frequency, two similar sets must share a target in their prefixes
    and have enough targets remaining from that position (Xiao, Wang, Lin and Yu, WWW 2008). Frequent
    targets sort last, so they generate no candidate pairs.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    with_frequency = join_lookup(
        target_sets, count_by(target_sets, "group", name="popularity"), "group"
    )
    ordered = number_rows(with_frequency, ["popularity", "group"], ["member"])
    prefixes = materialize(
        ordered.selectExpr(
            "member", "groups", "group", "popularity", "groups - row_no + 1 AS rest"
        )
        .filter(f"popularity > 1 AND rest * {denominator} >= groups * {numerator}")
        .drop("popularity")
    )
    smaller = prefixes.filter(
        f"rest * {numerator + denominator} >= groups * {2 * numerator}"
    )
    larger = prefixes.toDF("other", "other_groups", "group", "other_rest")
    left = struct("member", "groups")
    right = expr("struct(other AS member, other_groups AS groups)")
    return (
        join_tiled(smaller, larger, "group")
        .filter("groups < other_groups OR (groups = other_groups AND member < other)")
        .filter(
            f"least(rest, other_rest) * {numerator + denominator} >= (groups + other_groups) * {numerator}"
        )
        .select(least(left, right).alias("a"), greatest(left, right).alias("b"))
        .selectExpr(
            "a.member AS a",
            "b.member AS b",
            "a.groups AS groups_a",
            "b.groups AS groups_b",
        )
        .distinct()
    )
