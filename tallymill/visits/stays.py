"""Overlap analysis for planned stays, treated as half-open intervals ``[start, end)``.

Stays are aggregated per minute and processed with a sweep line instead of being compared pairwise,
so a task holds at most one row per minute for any building or visitor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, struct, when

from tallymill.functions.expressions import evaluate_once
from tallymill.functions.visit_fields import Field, field, time_field, visitee, visitor
from tallymill.visits.records import attended_visits


def planned_stays(lines: DataFrame, *columns: Column) -> DataFrame:
    """Return distinct ``columns, visit_time, end_time`` for attended visits that end after they start."""
    visits = attended_visits(lines, *columns, "fields")
    stays = visits.withColumn("end_time", evaluate_once(time_field(Field.END_TIME)))
    return stays.filter("end_time > visit_time").drop("fields").distinct()


def peak_occupancy(lines: DataFrame) -> DataFrame:
    """Return ``building, visit_date, peak, peak_at``: the daily maximum of concurrent stays.

    Occupancy is measured whenever a stay starts. Each day is swept independently, then stays
    carried over from earlier days are added from a running total across days.
    """
    events = planned_stays(lines, visitor(), field(Field.BUILDING)).selectExpr(
        "building", "stack(2, visit_time, 1, end_time, -1) AS (minute, change)"
    )
    day_window = Window.partitionBy("building", "visit_date").orderBy("minute")
    minute_changes = (
        events.groupBy("building", "minute")
        .agg(F.sum("change").alias("change"), expr("bool_or(change > 0) AS has_start"))
        .withColumn("visit_date", col("minute").cast("date"))
        .withColumn("fall", -F.sum("change").over(day_window))
    )
    daily_changes = minute_changes.groupBy("building", "visit_date").agg(
        F.sum("change").alias("change"),
        F.min(when(col("has_start"), struct("fall", "minute"))).alias("fullest"),
    )
    end_of_day_occupancy = F.sum("change").over(
        Window.partitionBy("building").orderBy("visit_date")
    )
    peak = end_of_day_occupancy - col("change") - col("fullest.fall")
    return daily_changes.select(
        "building",
        "visit_date",
        peak.alias("peak"),
        col("fullest.minute").alias("peak_at"),
    ).filter(col("peak").isNotNull())


def double_bookings(lines: DataFrame) -> DataFrame:
    """Return ``visitor, bookings, clashing`` for each visitor with overlapping bookings.

    With bookings ordered by start time, one overlaps if another starts at the same time, an earlier
    one has not yet ended, or the next one starts before it ends.
    """
    bookings_by_start = (
        planned_stays(lines, visitor(), visitee())
        .groupBy("visitor", "visit_time")
        .agg(count("*").alias("bookings"), F.max("end_time").alias("end_time"))
    )
    visitor_window = Window.partitionBy("visitor").orderBy("visit_time")
    max_prior_end = F.max("end_time").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (
        (col("bookings") > 1)
        | (max_prior_end > col("visit_time"))
        | (lead("visit_time").over(visitor_window) < col("end_time"))
    )
    return (
        bookings_by_start.withColumn(
            "clashing", when(has_overlap, col("bookings")).otherwise(0)
        )
        .groupBy("visitor")
        .agg(F.sum("bookings").alias("bookings"), F.sum("clashing").alias("clashing"))
        .filter("clashing > 0")
    )
