"""Predict booking cancellations from features available at booking time."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    floor,
    greatest,
    least,
    lit,
    log2,
    upper,
    when,
)

from tallymill.functions.times import minutes_between
from tallymill.functions.visit_fields import (
    Field,
    is_cancelled,
    field,
    time_field,
    visitee,
)
from tallymill.sources.scratch import materialize
from tallymill.visits.records import timed_visits

_NUM_HASHED_FEATURES = 1 << 16
_PRIOR_STRENGTH = 5.0
_MIN_PROBABILITY = 1e-6


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. String features are categorical.

    Fields populated after booking, such as the badge, are excluded to avoid target leakage.
    """
    lead_hours = minutes_between(time_field(Field.BOOKING_TIME), col("visit_time")) / 60
    log_lead_hours = when(lead_hours >= 0, log2(lead_hours + 1))
    return {
        "desk": col("desk"),
        "visitee": upper(visitee()),
        "building": field(Field.BUILDING),
        "access_type": field(Field.ACCESS_TYPE),
        "channel": field(Field.CHANNEL),
        "weekday": dayofweek(col("visit_time").cast("date")).cast("string"),
        "lead_class": coalesce(floor(log_lead_hours).cast("string"), lit("unknown")),
        "lead": coalesce(log_lead_hours / 8, lit(0.0)),
    }


def fit_model(visit_lines: DataFrame, cutoff_date: str) -> PipelineModel:
    """Fit a logistic regression on the visits before ``cutoff_date``.

    Feature hashing keeps the model size fixed regardless of the number of visitees. Groups tend to
    cancel together, so group members get a lower sample weight than individual visitors.
    """
    spark = visit_lines.sparkSession
    features = _feature_columns()
    group_size = greatest(field(Field.GROUP_SIZE).try_cast("int"), lit(1))
    training_df = (
        timed_visits(visit_lines, "desk", "fields")
        .filter(col("visit_time") < lit(cutoff_date).cast("timestamp_ntz"))
        .withColumns(
            {
                **features,
                "label": is_cancelled().cast("double"),
                "weight": group_size**-0.5,
            }
        )
        .select(*features, "label", "weight")
    )
    # Add one featureless row per class so the fit is defined for single-class or empty input.
    smoothing_df = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1D AS weight"
    )
    training_df = materialize(
        training_df.unionByName(smoothing_df, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / training_df.select(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training_df))])


def score(visit_lines: DataFrame, model: PipelineModel, start_date: str) -> DataFrame:
    """Return ``line_no, cancel_probability`` for each visit on or after ``start_date``."""
    bookings = (
        timed_visits(visit_lines, "line_no", "desk", "fields")
        .filter(col("visit_time") >= lit(start_date).cast("timestamp_ntz"))
        .withColumns(_feature_columns())
    )
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(bookings).select(
        "line_no", clipped.alias("cancel_probability")
    )
