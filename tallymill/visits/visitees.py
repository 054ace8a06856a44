"""Visit summaries and rankings per visitee (host)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    when,
)

from tallymill.functions.times import month_start
from tallymill.functions.visit_fields import visitee, visitor
from tallymill.operators.counting import count_by
from tallymill.operators.ranking import rank_below, top_k_per_group
from tallymill.visits.records import attended_visits, select_visits, typed_visits


def visitee_summary(lines: DataFrame) -> DataFrame:
    """Return ``visitee, visits, visitors, cancelled_visits, first_visit, last_visit``.

    Both timestamps come from uncancelled visits, and are null if none of those has a valid time.
    """
    attended_time = when(~col("cancelled"), col("visit_time"))
    return (
        typed_visits(lines)
        .groupBy("visitee")
        .agg(
            count("*").alias("visits"),
            count_distinct("visitor").alias("visitors"),
            count_if("cancelled").alias("cancelled_visits"),
            F.min(attended_time).alias("first_visit"),
            F.max(attended_time).alias("last_visit"),
        )
    )


def top_visitors_per_visitee(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return ``visitee, visitor, cnt, place`` for each visitee's ``n`` most frequent visitors."""
    counts = count_by(select_visits(lines, visitee(), visitor()), "visitee", "visitor")
    return top_k_per_group(counts, "visitee", n, "cnt", "visitor")


def monthly_visitee_ranking(lines: DataFrame) -> DataFrame:
    """Return ``visitee, visit_month, visits, league_rank, rank_change``, ranked by attended visits.

    The rank is the number of visitees with fewer visits that month. The change is relative to the
    previous calendar month, and is null if the visitee had no visits in that month.
    """
    month = month_start(col("visit_time")).alias("visit_month")
    counts = count_by(
        attended_visits(lines, visitee()), "visitee", month, name="visits"
    )
    ranked = rank_below(counts, "visits", ["visit_month"], "league_rank")
    visitee_window = Window.partitionBy("visitee").orderBy("visit_month")
    is_consecutive_month = lag("visit_month").over(visitee_window) == add_months(
        "visit_month", -1
    )
    rank_change = col("league_rank") - lag("league_rank").over(visitee_window)
    return ranked.withColumn("rank_change", when(is_consecutive_month, rank_change))
