"""Data quality metrics for each desk's log feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    min_by,
    struct,
)

from tallymill.functions.expressions import evaluate_once
from tallymill.functions.times import month_start
from tallymill.functions.visit_fields import RECORD_WIDTH, is_late_arrival, time_field
from tallymill.operators.counting import count_by
from tallymill.visits.records import is_valid, line_digest, parse_visits


def feed_quality(lines: DataFrame) -> DataFrame:
    """Return ``line_rows, wrong_width, repeats, visits, untimed, late`` per ``desk, file_month``.

    ``repeats`` counts duplicates: lines that also occur with a smaller line number anywhere in the
    log. To find them, line digests are shuffled instead of full lines.
    """
    lines = lines.withColumn(
        "feed", struct("desk", month_start(col("file_date")).alias("file_month"))
    )
    records = parse_visits(lines).withColumn("visit_time", evaluate_once(time_field()))
    metrics = records.groupBy("feed").agg(
        count("*").alias("line_rows"),
        count("line").alias("filled"),
        count_if(array_size("fields") != RECORD_WIDTH).alias("wrong_width"),
        count_if(is_valid()).alias("visits"),
        count_if(is_valid() & isnull("visit_time")).alias("untimed"),
        count_if(is_valid() & is_late_arrival()).alias("late"),
    )
    first_occurrences = (
        lines.filter(col("line").isNotNull())
        .groupBy(line_digest())
        .agg(min_by("feed", "line_no").alias("feed"))
    )
    return metrics.join(
        count_by(first_occurrences, "feed", name="originals"), "feed", "left"
    ).selectExpr(
        "feed.*",
        "line_rows",
        "wrong_width",
        "filled - coalesce(originals, 0) AS repeats",
        "visits",
        "untimed",
        "late",
    )
