"""Segment visitors by their behavioral features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    log,
    stddev_pop,
)

from tallymill.functions.visit_fields import is_cancelled, visitee, visitor
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import number_rows
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.session import map_concurrently
from tallymill.sources.scratch import materialize
from tallymill.visits.records import select_visits

BEHAVIOR_FEATURES = ("log_visits", "log_visitees", "cancelled_share")

_PIECES_PER_POINT = 20


def segment_visitors(
    lines: DataFrame, k: int = 5, num_runs: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Segment visitors with k-means on the standardised :data:`BEHAVIOR_FEATURES`.

    Returns ``visitor, visits, segment`` and the unscaled features. Most visitors share a feature
    vector with many others, so only distinct vectors are clustered, weighted by visitor count.
    This makes it cheap to pick the best of several runs.
    """
    visitors = materialize(
        select_visits(lines, visitor(), visitee(), is_cancelled())
        .groupBy("visitor")
        .agg(
            count("*").alias("visits"),
            log(count("*")).alias("log_visits"),
            log(count_distinct("visitee")).alias("log_visitees"),
            (count_if("cancelled") / count("*")).alias("cancelled_share"),
        )
    )
    distinct_points = materialize(count_by(visitors, *BEHAVIOR_FEATURES, name="weight"))
    num_points = distinct_points.count()
    if num_points <= k:
        segments = number_rows(distinct_points, BEHAVIOR_FEATURES).withColumn(
            "segment", expr("int(row_no - 1)")
        )
    else:
        num_visitors, *stddevs = visitors.select(
            count("*"), *map(stddev_pop, BEHAVIOR_FEATURES)
        ).first()
        scaled_features = (
            col(feature) / (stddev or 1.0)
            for feature, stddev in zip(BEHAVIOR_FEATURES, stddevs)
        )
        points = distinct_points.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        # KMeans ignores weights when initialising centroids, so split high-weight points into replicas.
        num_replicas = ceil(
            col("weight") / num_visitors * _PIECES_PER_POINT * num_points
        ).cast("int")
        replica_weight = explode(
            array_repeat(col("weight") / num_replicas, num_replicas)
        )
        training_df = materialize(
            points.select("features", replica_weight.alias("weight"))
        )

        def fit_kmeans(run_index: int) -> KMeansModel:
            params = {"k": k, "seed": seed + run_index, "maxIter": 30}
            return KMeans(weightCol="weight", predictionCol="segment", **params).fit(
                training_df
            )

        models = map_concurrently(lines.sparkSession, fit_kmeans, range(num_runs))
        segments = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    segmented = join_lookup(
        visitors, segments.select(*BEHAVIOR_FEATURES, "segment"), BEHAVIOR_FEATURES
    )
    return segmented.select("visitor", "visits", "segment", *BEHAVIOR_FEATURES)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the number of ``visitors`` and the unscaled feature means for each ``segment``."""
    means = (avg(feature).alias(feature) for feature in BEHAVIOR_FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("visitors"), *means)
