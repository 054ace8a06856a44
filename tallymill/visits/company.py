"""Co-occurrence analysis: visitors who share appointments, and frequent itemsets of visitees."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.visit_fields import (
    EMPTY_VISITEE,
    Field,
    is_cancelled,
    field,
    visitee,
    visitor,
)
from tallymill.operators.joins import join_lookup
from tallymill.operators.overlap import Overlaps
from tallymill.sources.scratch import materialize
from tallymill.visits.records import select_visits


def co_visitors(lines: DataFrame, min_shared: int = 2) -> DataFrame:
    """Find pairs of visitors who share at least ``min_shared`` appointments.

    Returns ``visitor_a, visitor_b, shared_appointments, overlap``, where ``overlap`` is the Jaccard
    similarity of their appointment sets. Cancelled visits are excluded.
    """
    visits = select_visits(lines, visitor(), field(Field.APPOINTMENT), is_cancelled())
    attendance = (
        visits.filter("NOT cancelled AND appointment != ''")
        .drop("cancelled")
        .distinct()
    )
    overlaps = Overlaps(attendance.toDF("member", "group"), min_shared)
    pairs = materialize(overlaps.pairs())
    for side in "ab":
        with_counts = join_lookup(
            pairs.withColumn("member", col(side)), overlaps.members, "member"
        )
        pairs = with_counts.withColumnRenamed("groups", f"groups_{side}")
    return pairs.selectExpr(
        "a AS visitor_a",
        "b AS visitor_b",
        "shared AS shared_appointments",
        "shared / (groups_a + groups_b - shared) AS overlap",
    )


def frequent_visitee_sets(lines: DataFrame, min_visitors: int = 10) -> DataFrame:
    """Find sets of up to three visitees with at least ``min_visitors`` visitors in common.

    Returns ``visitees, set_size, visitors``. Pairs come from intersecting the visitors of two
    visitees. Triples come from intersecting the visitors of two frequent pairs with the same first
    visitee, which avoids enumerating every subset of a visitor's contacts.
    """
    visits = select_visits(lines, visitee(), visitor(), is_cancelled())
    contacts = visits.filter(~col("cancelled") & (col("visitee") != EMPTY_VISITEE))
    overlaps = Overlaps(
        contacts.drop("cancelled").distinct().toDF("member", "group"), min_visitors
    )
    pairs = materialize(overlaps.pairs())
    pair_visitors = overlaps.shared_groups(pairs).selectExpr(
        "struct(a AS first, b AS second) AS member",
        "struct(a AS first, group AS visitor) AS group",
    )
    triples = Overlaps(pair_visitors, min_visitors).pairs()
    itemsets = (
        overlaps.members.selectExpr("array(member) AS names", "groups AS visitors")
        .union(pairs.selectExpr("array(a, b)", "shared"))
        .union(triples.selectExpr("array(a.first, a.second, b.second)", "shared"))
    )
    return itemsets.selectExpr(
        "array_join(names, ',') AS visitees", "size(names) AS set_size", "visitors"
    )
