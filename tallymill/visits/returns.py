"""Return visit analysis: gaps between visits, cohort retention and sessionization.

Visits are pre-aggregated to one row per visitor and day, month or time bucket. The rows per visitor
in a task are therefore bounded by the date range, even for a hot key such as a placeholder name
that appears on a third of all lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    first,
    floor,
    lag,
    median,
    months_between,
)

from tallymill.functions.times import minutes_between, month_start
from tallymill.functions.visit_fields import visitor
from tallymill.operators.counting import count_by
from tallymill.visits.records import attended_visits
from tallymill.visits.reports import combine_spans


def return_gaps(lines: DataFrame) -> DataFrame:
    """Return ``visitor, visit_days, median_gap, longest_gap`` for visitors who attended on multiple days."""
    day = col("visit_time").cast("date").alias("day")
    visit_days = attended_visits(lines, visitor()).select("visitor", day).distinct()
    gap = datediff("day", lag("day").over(Window.partitionBy("visitor").orderBy("day")))
    return (
        visit_days.select("visitor", gap.alias("gap"))
        .filter(col("gap").isNotNull())
        .groupBy("visitor")
        .agg(
            (count("*") + 1).alias("visit_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
        )
    )


def cohorts(lines: DataFrame) -> DataFrame:
    """Return ``cohort, months_since, visitors, retention``, with cohorts based on the first attended month."""
    months = collect_set(month_start(col("visit_time"))).alias("months")
    active_months = (
        attended_visits(lines, visitor())
        .groupBy("visitor")
        .agg(months)
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = first("visitors").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    counts = count_by(active_months, "cohort", months_since, name="visitors")
    return counts.withColumn("retention", col("visitors") / cohort_size)


def single_visit_episodes(lines: DataFrame) -> DataFrame:
    """Convert each attended visit to its own episode, as input for :func:`join_episodes`."""
    return attended_visits(lines, visitor()).selectExpr(
        "visitor",
        "visit_time AS first_visit",
        "visit_time AS last_visit",
        "1L AS visits",
    )


def join_episodes(episodes: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Merge each visitor's episodes that are at most ``gap_hours`` apart.

    Input and output share the schema ``visitor, first_visit, last_visit, visits``, so late-arriving
    visits can be merged into earlier results, where they may connect two existing episodes.
    """
    gap_minutes = gap_hours * 60
    # Pre-aggregate by time bucket: episodes that start in the same gap-sized bucket always merge.
    epoch_minutes = minutes_between(
        expr("TIMESTAMP_NTZ '1970-01-01'"), col("first_visit")
    )
    bucketed = combine_spans(
        episodes, floor(epoch_minutes / max(gap_minutes, 1)).alias("slot")
    )
    visitor_window = Window.partitionBy("visitor").orderBy("first_visit")
    max_prior_end = F.max("last_visit").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = bucketed.withColumn(
        "starts_anew", minutes_between(max_prior_end, col("first_visit")) > gap_minutes
    ).withColumn("episode", count_if("starts_anew").over(visitor_window))
    return combine_spans(sessionized, "episode").drop("episode")
