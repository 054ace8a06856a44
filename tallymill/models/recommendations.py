"""Recommend new visitees for each visitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallymill.functions.visit_fields import visitee, visitor
from tallymill.models.mixture import fit_mixture
from tallymill.operators.counting import count_by
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.operators.voting import recommend
from tallymill.sources.scratch import materialize
from tallymill.visits.records import attended_visits


def recommend_visitees(
    lines: DataFrame,
    cutoff_date: str,
    n: int = 5,
    num_clusters: int = 40,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend ``n`` visitees that each visitor has not yet visited, as ``visitor, place, visitee``.

    Visitors are clustered by the visitees of their attended visits before ``cutoff_date``. Each
    visitee is then scored by its share of the interactions in the visitor's two most likely clusters.
    """
    visits = attended_visits(lines, visitor(), visitee())
    past_visits = visits.filter(
        col("visit_time") < lit(cutoff_date).cast("timestamp_ntz")
    )
    interactions = materialize(
        past_visits.selectExpr("visitor AS user", "visitee AS item").distinct()
    )
    mixture = fit_mixture(interactions.toDF("id", "item"), num_clusters, seed)
    # One row per cluster, so this is small enough to broadcast.
    cluster_totals = broadcast(
        mixture.items.groupBy("group").agg(F.sum("uses").alias("calls"))
    )
    item_scores = mixture.items.join(cluster_totals, "group").selectExpr(
        "group AS list", "item", "try_divide(uses, calls) AS vote"
    )
    user_cluster_weights = mixture.sets.selectExpr(
        "id AS user",
        "stack(2, best, best_share, second, second_share) AS (list, weight)",
    )
    recommendations = recommend(
        interactions,
        user_cluster_weights,
        item_scores,
        count_by(interactions, "item", name="vote"),
        n,
    )
    return recommendations.toDF("visitor", "place", "visitee")
