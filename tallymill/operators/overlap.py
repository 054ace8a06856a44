"""Exact overlaps between sets represented as distinct ``member, group`` rows.

A member's set consists of the groups it belongs to, such as a visitor's appointments or the pages
that link to a page. Sets and large groups are never collected into a single row or task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup, join_tiled, repartition_by_keys
from tallymill.operators.ranking import top_k, top_k_per_group
from tallymill.sources.scratch import materialize, row_count

MAX_SMALL_GROUP_SIZE = 128
MAX_FLAGGED_GROUPS = 64


def find_identical_sets(memberships: DataFrame) -> DataFrame:
    """Return each ``member``, its set size (``groups``) and the smallest member with that set (``twin``).

    Sets are compared by their size and an order-independent 128-bit fingerprint.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2))
    fingerprints = materialize(
        memberships.groupBy("member").agg(
            count("*").alias("groups"), struct(*hashes).alias("fingerprint")
        )
    )
    representatives = fingerprints.groupBy("groups", "fingerprint").agg(
        F.min("member").alias("twin")
    )
    return join_lookup(fingerprints, representatives, ["groups", "fingerprint"]).select(
        "member", "groups", "twin"
    )


def common_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``a, b, group`` for each group that contains both members of a pair.

    ``pairs`` has the members ``a, b`` and their set sizes ``groups_a, groups_b``. Only the smaller
    set of each pair is expanded, so comparing against a member with many groups stays cheap.
    """
    a_is_smaller = col("groups_a") <= col("groups_b")
    probes = pairs.select(
        when(a_is_smaller, col("a")).otherwise(col("b")).alias("walked"),
        when(a_is_smaller, col("b")).otherwise(col("a")).alias("member"),
    )
    candidates = join_tiled(
        probes, memberships.select(col("member").alias("walked"), "group"), "walked"
    )
    return join_lookup(
        candidates, memberships, ["member", "group"], "left_semi"
    ).select(
        least("walked", "member").alias("a"),
        greatest("walked", "member").alias("b"),
        "group",
    )


def flag_largest_groups(memberships: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Join memberships to materialized ``group, size`` rows, adding a ``bit`` index for the largest groups."""
    largest = top_k(group_sizes, MAX_FLAGGED_GROUPS, "size", "group").agg(
        collect_list("group").alias("all")
    )
    bit_positions = largest.select(posexplode("all").alias("bit", "group"))
    return join_lookup(memberships, group_sizes, "group").join(
        broadcast(bit_positions), "group", "left"
    )


def drop_largest_groups(memberships: DataFrame, n: int) -> DataFrame:
    """Drop each member's ``n`` largest groups from ``member, group, size`` rows.

    Two members with more than ``n`` groups in common still share one of the remaining groups.
    """
    largest = top_k_per_group(memberships, "member", n, "size", "group")
    return memberships.join(largest, ["member", "group"], "left_anti")


class Overlaps:
    """Find the member pairs ``a < b`` that have ``at_least`` groups in common.

    Candidate pairs are enumerated only for groups of up to ``MAX_SMALL_GROUP_SIZE`` members, so
    this step scales linearly with the input. The larger groups shared by those pairs are then
    added: the very largest from a per-member bitmask, and the rest through a lookup join.

    Pairs that share only large groups are found by prefix filtering (Chaudhuri, Ganti and
    Kaushik, ICDE 2006). They must also share a group outside each member's ``at_least - 1`` largest
    groups, so a group that holds a third of all rows generates no candidate pairs.
    """

    def __init__(self, memberships: DataFrame, at_least: int):
        if at_least < 1:
            raise ValueError(f"at_least must be positive, but is {at_least}")
        self.at_least = at_least
        df = materialize(memberships)
        set_sizes = count_by(df, "member", name="groups")
        self.members = materialize(set_sizes.filter(col("groups") >= at_least))
        df = materialize(join_lookup(df, self.members, "member", "left_semi"))
        large_groups = materialize(
            count_by(df, "group", name="size").filter(
                col("size") > MAX_SMALL_GROUP_SIZE
            )
        )
        self._large_groups = row_count(large_groups)
        if not self._large_groups:
            self._in_small = df.selectExpr(
                "group", "member", "0L AS flags", "0L AS unflagged"
            )
            return
        self._in_large = materialize(flag_largest_groups(df, large_groups))
        self._summaries = materialize(
            self._in_large.groupBy("member").agg(
                expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS flags"),
                expr("count_if(bit IS NULL) AS unflagged"),
                count("*").alias("large_groups"),
            )
        )
        small_memberships = join_lookup(df, large_groups, "group", "left_anti")
        self._in_small = join_lookup(
            small_memberships, self._summaries, "member", "left", keys_from=df
        ).select("group", "member", coalesce_zero("flags"), coalesce_zero("unflagged"))

    def pairs(self) -> DataFrame:
        """Return ``a, b, shared`` for every qualifying pair."""
        candidates = self._small_meetings()
        large_memberships = self.large_memberships()
        if large_memberships is not None:
            candidates = candidates.unionByName(
                self._large_meetings(large_memberships), allowMissingColumns=True
            )
        return self._count(candidates)

    def pairs_with_a_small_group(self) -> DataFrame:
        """Return the subset of :meth:`pairs` with at least one small group in common."""
        return self._count(self._small_meetings())

    def large_memberships(self) -> DataFrame | None:
        """Return ``member, group, size`` for members with ``at_least`` large groups, or None if empty."""
        if self._large_groups < self.at_least:
            return None
        members = self._summaries.filter(col("large_groups") >= self.at_least)
        if members.isEmpty():
            return None
        return materialize(
            join_lookup(self._in_large, members, "member", "left_semi").drop("bit")
        )

    def shared_groups(self, pairs: DataFrame) -> DataFrame:
        """Return ``a, b, group`` for each common group of the given qualifying pairs."""
        pairs = materialize(pairs)
        candidates = self._small_meetings().selectExpr(
            "a.member AS a", "b.member AS b", "group"
        )
        shared_small_groups = join_lookup(candidates, pairs, ["a", "b"], "left_semi")
        if not self._large_groups:
            return shared_small_groups
        pairs_with_sizes = self._summarise(pairs).selectExpr(
            "a.member AS a",
            "b.member AS b",
            "a.large_groups AS groups_a",
            "b.large_groups AS groups_b",
        )
        return shared_small_groups.union(
            common_groups(pairs_with_sizes, self._in_large)
        )

    def _small_meetings(self) -> DataFrame:
        """Return small-group pairs as ``a, b, group``; each member is a ``member, flags, unflagged`` struct."""
        entries = sort_array(collect_list(struct("member", "flags", "unflagged")))
        following_entries = F.slice("entries", col("place") + 2, size("entries"))
        return (
            repartition_by_keys(self._in_small, "group")
            .groupBy("group")
            .agg(entries.alias("entries"))
            .select("group", "entries", posexplode("entries").alias("place", "a"))
            .select("a", explode(following_entries).alias("b"), "group")
        )

    def _large_meetings(self, memberships: DataFrame) -> DataFrame:
        """Return pairs ``a, b`` that may qualify on large groups alone, pruning the rest within each tile."""
        prefix = drop_largest_groups(memberships, self.at_least - 1)
        prefix = materialize(
            join_lookup(prefix, self._summaries, "member", keys_from=memberships)
        )
        entry = struct("member", "flags", "unflagged")
        left, right = (prefix.select(entry.alias(side), "group") for side in "ab")
        max_overlap = "bit_count(a.flags & b.flags) + least(a.unflagged, b.unflagged)"
        candidates = join_tiled(left, right, "group").filter(
            f"a.member < b.member AND {max_overlap} >= {self.at_least}"
        )
        return candidates.select("a", "b")

    def _summarise(self, materialized_pairs: DataFrame) -> DataFrame:
        """Replace each member with its summary, keeping only pairs in which both have large groups."""
        pairs = materialized_pairs
        for side in "ab":
            keyed_pairs, key_source = (
                df.withColumn("member", col(side)) for df in (pairs, materialized_pairs)
            )
            joined = join_lookup(
                keyed_pairs, self._summaries, "member", keys_from=key_source
            )
            pairs = joined.withColumn(side, struct(*self._summaries.columns)).select(
                "a", "b"
            )
        return pairs

    def _count(self, candidates: DataFrame) -> DataFrame:
        flattened = candidates.selectExpr(
            "a.member AS a",
            "b.member AS b",
            "a.unflagged AS groups_a",
            "b.unflagged AS groups_b",
            "bit_count(a.flags & b.flags) AS flagged",
            "group",
        )
        max_unflagged_overlap = least("groups_a", "groups_b")
        pair_counts = (
            flattened.groupBy("a", "b", "groups_a", "groups_b", "flagged")
            .agg((count("group") + col("flagged")).alias("shared"))
            .filter(col("shared") + max_unflagged_overlap >= self.at_least)
        )
        if self._large_groups <= MAX_FLAGGED_GROUPS:
            return pair_counts.select("a", "b", "shared")
        pair_counts = materialize(pair_counts)
        unresolved_pairs = pair_counts.filter(max_unflagged_overlap > 0)
        shared_unflagged = common_groups(
            unresolved_pairs, self._in_large.filter(isnull("bit"))
        )
        resolved_pairs = (
            unresolved_pairs.join(
                count_by(shared_unflagged, "a", "b"), ["a", "b"], "left"
            )
            .select("a", "b", (col("shared") + coalesce_zero("cnt")).alias("shared"))
            .filter(col("shared") >= self.at_least)
        )
        return (
            pair_counts.filter(max_unflagged_overlap == 0)
            .select("a", "b", "shared")
            .union(resolved_pairs)
        )
