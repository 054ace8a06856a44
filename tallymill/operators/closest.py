"""Nearest-neighbor search by number of shared groups, designed for large groups.

Every pair in a group is scored locally within a task, which emits only each member's top matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    desc,
    expr,
    inline,
    pmod,
    xxhash64,
)

from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup, join_tiled, repartition_by_keys
from tallymill.operators.overlap import flag_largest_groups, drop_largest_groups
from tallymill.sources.scratch import materialize

BLOCK_MEMBERS = 512
MAX_CARRIED_GROUPS = 128


def nearest_neighbors(memberships: DataFrame, n: int, min_shared: int) -> DataFrame:
    """Return each member's top ``n`` neighbors by shared group count, as ``member, partner, shared``.

    ``memberships`` must have distinct ``member, group`` rows. A member counts as its own neighbor.
    Neighbors share at least ``min_shared`` groups, and ties go to the larger ``partner`` value.
    Each member's groups are stored inline: the largest as a bitmask and the rest as a short array.
    The few members with too many groups for this are scored with a join and co-occurrence count instead.
    """
    df = materialize(memberships)
    df = materialize(
        flag_largest_groups(df, materialize(count_by(df, "group", name="size")))
    )
    high_degree_members = materialize(
        count_by(df.filter("bit IS NULL"), "member").filter(
            col("cnt") > MAX_CARRIED_GROUPS
        )
    )
    scored = _top_neighbors_per_block(
        materialize(join_lookup(df, high_degree_members, "member", "left_anti")),
        n,
        min_shared,
    )
    if not high_degree_members.isEmpty():
        high_degree_memberships = materialize(
            join_lookup(df, high_degree_members, "member", "left_semi").select(
                "member", "group"
            )
        )
        pair_counts = count_by(
            join_tiled(
                high_degree_memberships,
                df.selectExpr("member AS partner", "group"),
                "group",
            ),
            "member",
            "partner",
        )
        scored = scored.union(
            pair_counts.selectExpr(
                "stack(2, member, partner, cnt, partner, member, cnt)"
            )
        )
    # A pair appears once per shared group; dense_rank gives these duplicates a single rank.
    rank = dense_rank().over(
        Window.partitionBy("member").orderBy(desc("shared"), desc("partner"))
    )
    ranked = scored.filter(col("shared") >= min_shared).withColumn("place", rank)
    return ranked.filter(col("place") <= n).drop("place").distinct()


def _top_neighbors_per_block(
    memberships: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Split each group into blocks and return each member's top ``n`` neighbors in every block."""
    member_groups = memberships.groupBy("member").agg(
        expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS flags"),
        expr("collect_list(if(bit IS NULL, group, null)) AS others"),
    )
    candidates = join_lookup(
        drop_largest_groups(memberships, min_shared - 1),
        member_groups,
        "member",
        keys_from=memberships,
    )
    blocks = materialize(
        candidates.withColumn("blocks", ceil(col("size") / BLOCK_MEMBERS))
        .groupBy("group", "blocks", pmod(xxhash64("member"), "blocks").alias("block"))
        .agg(expr("sort_array(collect_list(struct(member, flags, others))) AS entries"))
    )
    block_ids_expr = "explode(sequence(0L, blocks - 1))"
    tile_keys = ["group", "down", "across"]
    query_blocks = blocks.selectExpr(
        "group", "block AS down", f"{block_ids_expr} AS across", "entries AS askers"
    )
    neighbor_blocks = blocks.selectExpr(
        "group", f"{block_ids_expr} AS down", "block AS across", "entries AS partners"
    )
    shared_count_expr = "bit_count(flags & p.flags) + if(size(others) = 0, 0, size(array_intersect(others, p.others)))"
    # Pack the score and the index within the block into a single bigint sort key.
    sort_keys_expr = f"transform(partners, (p, place) -> shiftleft(bigint({shared_count_expr}), 32) + place)"
    top_n_expr = f"slice(sort_array({sort_keys_expr}, false), 1, {n})"
    decoded_expr = f"transform({top_n_expr}, code -> struct(partners[int(code & 2147483647)].member, shiftright(code, 32)))"
    return (
        repartition_by_keys(query_blocks, *tile_keys)
        .join(repartition_by_keys(neighbor_blocks, *tile_keys).hint("merge"), tile_keys)
        .select("partners", inline("askers"))
        .selectExpr("member", f"inline({decoded_expr}) AS (partner, shared)")
    )
