"""Forecast daily visits per building for staff planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    sequence,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.functions.visit_fields import Field, field
from tallymill.operators.counting import count_by
from tallymill.sources.scratch import materialize
from tallymill.visits.records import attended_visits


def forecast_daily_visits(
    lines: DataFrame,
    start_date: str,
    horizon_days: int = 28,
    half_life_weeks: float = 13,
) -> DataFrame:
    """Forecast attended visits for ``horizon_days`` from ``start_date`` as ``building, visit_date, forecast``.

    The forecast is the weighted median of the building's counts for the same weekday over all prior
    history. Weights decay exponentially with a half-life of ``half_life_weeks``. The median minimises
    absolute error and is robust to outliers, such as a one-off visit by a group of hundreds.
    """
    first_day = lit(start_date).cast("date")
    visits = attended_visits(lines, field(Field.BUILDING)).filter("building != ''")
    daily_counts = count_by(
        visits, "building", col("visit_time").cast("date").alias("day"), name="visits"
    )
    daily_counts = materialize(daily_counts.filter(col("day") < first_day))
    history_start = least(F.min("day"), date_sub(first_day, 7))
    calendar = (
        daily_counts.groupBy("building")
        .agg(history_start.alias("since"))
        .select(
            "building", explode(sequence("since", date_sub(first_day, 1))).alias("day")
        )
    )
    weekday = pmod(datediff("day", first_day), lit(7)).alias("weekday")
    day_offset = explode(sequence("weekday", lit(horizon_days - 1), lit(7)))
    age_in_half_lives = datediff(first_day, "day") / (7 * half_life_weeks)
    # Spark's percentile needs integer frequencies, so scale weights by 1e6 and keep them nonzero.
    weight = floor(1e6 * F.pow(0.5, age_in_half_lives)) + 1
    return (
        calendar.join(daily_counts, ["building", "day"], "left")
        .groupBy("building", weekday)
        .agg(percentile(coalesce_zero("visits"), 0.5, weight).alias("forecast"))
        .filter(col("weekday") < horizon_days)
        .withColumn("ahead", day_offset)
        .select(
            "building", date_add(first_day, "ahead").alias("visit_date"), "forecast"
        )
    )
