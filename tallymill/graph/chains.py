"""Chain contraction, so that graph traversals do not need one iteration per link in a chain.

The result for a page with in-degree 1 depends only on its predecessor. Such pages are resolved to
the nearest upstream junction by pointer jumping, in a number of steps logarithmic in the chain length.
Traversals then run on the junctions only. If a traversal still converges slowly, for example on
pages that form a doubly linked list, shortcut links are added.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallymill.graph.traversal import (
    LinkIndex,
    Update,
    propagate_changes,
    iterate_until_converged,
)
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize

STEPS_BEFORE_SHORTCUTS = 24


@dataclass(frozen=True)
class ContractedGraph:
    """A graph with its chains contracted.

    ``chains`` has ``page, head, hops, lowest``: each page, the junction its chain starts at, the
    distance from there, and the minimum mark on the path. ``head`` is null in or downstream of a
    cycle with no junction. ``links`` has ``src, dst, length, lowest`` for each path into a
    junction, with a null ``src`` if the path starts in such a cycle.
    """

    chains: DataFrame
    links: DataFrame

    def extend(self, junctions: DataFrame) -> DataFrame:
        """Left join ``chains`` to ``junctions`` to add the columns of each chain's head."""
        heads_df = junctions.withColumnRenamed("page", "head")
        return join_lookup(self.chains, heads_df, "head", "left", keys_from=self.chains)

    def traverse(self, initial_state: DataFrame, update_fn: Update) -> DataFrame:
        """Apply ``update_fn(state, messages)`` until no junction is ``active``.

        ``messages`` holds the active rows propagated along their links, each with the link's ``length``
        and a ``leaps`` flag marking shortcuts, which duplicate a path covered by other links.
        """
        with ExitStack() as stack:
            index, step_counter = stack.enter_context(LinkIndex(self.links)), count()

            def send_messages(active_df: DataFrame) -> DataFrame:
                nonlocal index
                if next(step_counter) == STEPS_BEFORE_SHORTCUTS:
                    index = stack.enter_context(
                        LinkIndex(_add_shortcut_links(self.links))
                    )
                return index.follow(active_df)

            return propagate_changes(initial_state, send_messages, update_fn)


def contract_chains(
    links: DataFrame, keep: DataFrame | None = None, mark: Column | None = None
) -> ContractedGraph:
    """Contract the chains in distinct, materialized ``links``, preserving the pages in ``keep`` as junctions.

    ``mark`` is a numeric expression over ``page`` whose minimum is propagated along each chain.
    """
    in_degrees_df = links.groupBy(col("dst").alias("page")).agg(
        F.min("src").alias("head"), F.count("*").alias("hops")
    )
    chain_pages_df = in_degrees_df.filter("hops = 1")
    if keep is not None:
        chain_pages_df = chain_pages_df.join(keep, "page", "left_anti")
    initial_mark = lit(0) if mark is None else mark
    initial_state = chain_pages_df.withColumns(
        {"lowest": initial_mark, "open": lit(True), "active": lit(True)}
    )
    final_state = iterate_until_converged(initial_state, _pointer_jump)
    by_dst_df, by_src_df = (
        links.withColumn("page", col(endpoint)) for endpoint in ("dst", "src")
    )
    junction_links_df = join_lookup(
        by_dst_df, final_state, "page", "left_anti", keys_from=by_dst_df
    )
    paths_df = join_lookup(
        junction_links_df.withColumn("page", col("src")),
        final_state,
        "page",
        "left",
        by_src_df,
    )
    contracted_df = paths_df.selectExpr(
        "CASE WHEN open IS NULL THEN src WHEN NOT open THEN head END AS src",
        "dst",
        "coalesce(hops, 0) + 1 AS length",
        "lowest",
        "false AS leaps",
    )
    chains = final_state.selectExpr(
        "page", "CASE WHEN NOT open THEN head END AS head", "hops", "lowest"
    )
    return ContractedGraph(chains, materialize(contracted_df))


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Point each unresolved (``open``) page at its head's head.

    Once a step neither resolves a chain nor lowers a mark, only pages in or downstream of cycles remain open.
    """
    unresolved_df = state.filter("open").selectExpr(
        "page AS start",
        "head AS page",
        "hops AS hops_so_far",
        "lowest AS lowest_so_far",
    )
    updated_df = join_lookup(
        unresolved_df, state, "page", "left", keys_from=unresolved_df
    ).selectExpr(
        "start",
        "coalesce(head, page)",
        "hops_so_far + coalesce(hops, 0)",
        "least(lowest_so_far, lowest)",
        "open IS TRUE",
        "open IS NOT TRUE OR lowest < lowest_so_far",
    )
    return state.filter("NOT open").withColumn("active", lit(False)).union(updated_df)


def _add_shortcut_links(links: DataFrame) -> DataFrame:
    """Return ``links`` plus shortcuts spanning 2, 4, 8 and more links, as in a skip list.

    Two links are merged only at a page whose in-degree and out-degree are both at most two, so no
    level has more than four shortcuts per page.
    """
    level_df, span = links.filter("src != dst"), 1
    while span < level_df.count():
        endpoints_df = level_df.selectExpr(
            "stack(2, src, 1, 0, dst, 0, 1) AS (page, ways_out, ways_in)"
        )
        low_degree_df = endpoints_df.groupBy("page").agg(
            expr("greatest(sum(ways_out), sum(ways_in)) AS ways")
        )
        low_degree_df = materialize(low_degree_df.filter("ways <= 2").select("page"))
        incoming_df = join_lookup(
            level_df.selectExpr("src", "dst AS page", "length AS before"),
            low_degree_df,
            "page",
        )
        outgoing_df = join_lookup(
            level_df.selectExpr("src AS page", "dst", "length AS after"),
            low_degree_df,
            "page",
        )
        two_hop_df = incoming_df.join(outgoing_df, "page").filter("src != dst")
        level_df = materialize(
            two_hop_df.groupBy("src", "dst").agg(expr("min(before + after) AS length"))
        )
        links = links.unionByName(
            level_df.withColumn("leaps", lit(True)), allowMissingColumns=True
        )
        span *= 2
    return links
