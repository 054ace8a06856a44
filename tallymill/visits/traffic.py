"""Visit metrics aggregated by location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from tallymill.functions.expressions import evaluate_once
from tallymill.functions.times import (
    truncate_to_hour,
    minutes_between,
    month_label,
    month_start,
)
from tallymill.functions.visit_fields import (
    Field,
    is_late_arrival,
    is_cancelled,
    field,
    time_field,
    visitor,
)
from tallymill.operators.counting import count_by
from tallymill.visits.records import attended_visits, select_visits, timed_visits

# Labels for subtotal rows. They cannot collide with real values, which never contain spaces.
ALL_VALUES = "all values"
ALL_MONTHS = "all months"

_SKETCH_PRECISION = 13


def visit_rollup(lines: DataFrame) -> DataFrame:
    """Return ``visits, visitors, cancelled_visits`` as a cube over building, access type and month.

    Visits are pre-aggregated to one row per visitor and cell, since the cube expands each row into
    eight grouping sets.
    """
    dimensions = ("building", "access_type", "visit_month")
    visits = timed_visits(
        lines,
        field(Field.BUILDING),
        field(Field.ACCESS_TYPE),
        visitor(),
        is_cancelled(),
    ).withColumn("visit_month", month_label(col("visit_time")))
    return (
        visits.groupBy(*dimensions, "visitor")
        .agg(
            count("*").alias("visits"), count_if("cancelled").alias("cancelled_visits")
        )
        .cube(*dimensions)
        .agg(
            F.sum("visits").alias("visits"),
            count_distinct("visitor").alias("visitors"),
            F.sum("cancelled_visits").alias("cancelled_visits"),
        )
        .fillna(ALL_VALUES, list(dimensions))
    )


def daily_spikes(
    lines: DataFrame, weeks: int = 4, factor: int = 3, min_visits: int = 10
) -> DataFrame:
    """Return ``desk, visit_date, visits, baseline, spike`` for each day with attended visits.

    The baseline is the desk's mean for the same weekday over the preceding ``weeks``, including days
    with no visits. A spike has at least ``min_visits`` visits and exceeds ``factor`` times the baseline.
    """
    visit_date = col("visit_time").cast("date").alias("visit_date")
    daily_counts = count_by(
        attended_visits(lines, "desk"), "desk", visit_date, name="visits"
    )
    weekday_window = (
        Window.partitionBy("desk", dayofweek("visit_date"))
        .orderBy(unix_date("visit_date"))
        .rangeBetween(-7 * weeks, -7)
    )
    baseline = coalesce(F.sum("visits").over(weekday_window), lit(0)) / weeks
    is_spike = (col("visits") >= min_visits) & (
        col("visits") > factor * col("baseline")
    )
    return daily_counts.withColumn("baseline", baseline).withColumn("spike", is_spike)


def visit_outcomes(lines: DataFrame) -> DataFrame:
    """Return ``building, visit_month, expected, no_shows, never_signed_out, overstays, overstay_minutes``.

    A no-show is an uncancelled visit with no badge issued. Visitors who checked in either have no
    valid leaving time, left by their planned end time, or overstayed.
    """
    checked_in = (field(Field.BADGE) != "").alias("came")
    time_cols = (time_field(Field.END_TIME), time_field(Field.LEAVING_TIME))
    minutes_past_end = minutes_between(col("end_time"), col("leaving_time"))
    overstay = when(col("came") & (minutes_past_end > 0), minutes_past_end)
    return (
        attended_visits(lines, field(Field.BUILDING), checked_in, *time_cols)
        .groupBy("building", month_start(col("visit_time")).alias("visit_month"))
        .agg(
            count("*").alias("expected"),
            count_if(~col("came")).alias("no_shows"),
            count_if(col("came") & isnull("leaving_time")).alias("never_signed_out"),
            count(overstay).alias("overstays"),
            coalesce(F.sum(overstay), lit(0)).alias("overstay_minutes"),
        )
    )


def hourly_visits(lines: DataFrame) -> DataFrame:
    """Return ``desk, hour_start, visits, cancelled_visits, late_visits`` for batch or streaming input."""
    return (
        timed_visits(lines, "desk", "file_date", is_cancelled())
        .groupBy("desk", truncate_to_hour(col("visit_time")).alias("hour_start"))
        .agg(
            count("*").alias("visits"),
            count_if("cancelled").alias("cancelled_visits"),
            count_if(is_late_arrival()).alias("late_visits"),
        )
    )


def visitor_sketches(lines: DataFrame) -> DataFrame:
    """Return ``desk, visit_month, sketch``: a HyperLogLog sketch (at most 8 kB) of visitors who attended."""
    return (
        attended_visits(lines, "desk", visitor())
        .groupBy("desk", month_label(col("visit_time")).alias("visit_month"))
        .agg(hll_sketch_agg("visitor", _SKETCH_PRECISION).alias("sketch"))
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Return ``desk, visit_month, est_visitors`` per month and across all months by merging sketches.

    A desk and month may have several sketches, such as one per load. The standard error is about
    one percent.
    """
    periods = explode(array("visit_month", lit(ALL_MONTHS)))
    return (
        sketches.withColumn("visit_month", periods)
        .groupBy("desk", "visit_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("est_visitors"))
    )


def lead_time_quantiles(lines: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Return ``desk, leads, p50, p90, p99`` for the lead time in minutes from booking to visit.

    Each quantile is one of the desk's observed lead times, with a relative rank error of 1 / ``accuracy``.
    """
    lead_time = evaluate_once(
        minutes_between(time_field(Field.BOOKING_TIME), time_field())
    )
    lead_times = select_visits(lines, "desk", lead_time.alias("lead")).filter(
        col("lead").isNotNull()
    )
    quantiles = percentile_approx("lead", [0.5, 0.9, 0.99], accuracy)
    return (
        lead_times.groupBy("desk")
        .agg(count("*").alias("leads"), quantiles.alias("q"))
        .selectExpr("desk", "leads", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
