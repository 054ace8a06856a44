"""Anonymize the visitor log for publication."""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    lit,
    row_number,
    sha2,
    size,
    unhex,
    when,
)

from tallymill.functions.times import month_label, month_start
from tallymill.functions.visit_fields import visitee, visitor
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize
from tallymill.visits.records import timed_visits

# Generalization levels for a record's visitee and period, from most to least detailed.
DETAIL_LEVELS = ("day", "month", "month_only", "withheld")

_HMAC_BLOCK_BYTES = 64


def pseudonymize(name: Column, secret: bytes) -> Column:
    """Return the HMAC-SHA256 of a name. The secret key prevents dictionary attacks."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    inner, outer = (
        lit(bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, name.cast("binary")), 256))), 256
    )


def release_visits(lines: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Return ``line_no, pseudonym, visitee, period, detail`` for every visit with a valid time.

    A visit keeps its visitee and day if at least ``k`` distinct visitors share them. The rest are
    generalized to visitee and month, then to month alone. If the group is still too small, both
    fields are suppressed.
    """
    pseudonym = pseudonymize(col("visitor"), secret).alias("pseudonym")
    day, detail = col("day"), col("detail")
    visits = timed_visits(lines, "line_no", visitor(), visitee())
    visits = materialize(
        visits.withColumn("day", col("visit_time").cast("date")).drop("visit_time")
    )
    classified = join_lookup(
        visits, _detail_levels_by_day(visits, k), ["day", "visitee"], keys_from=visits
    )
    return classified.select(
        "line_no",
        pseudonym,
        when(detail.isin("day", "month"), col("visitee")).alias("visitee"),
        when(detail == "day", day.cast("string"))
        .when(detail != "withheld", month_label(day))
        .alias("period"),
        detail,
    )


def _detail_levels_by_day(visits: DataFrame, k: int) -> DataFrame:
    """Return ``day, visitee, detail``: the detail level shared by all visits to a visitee on a day."""
    month_window = Window.partitionBy("visitee", "month", "daily")
    daily_visitors = materialize(
        _first_visitors(visits, max(k, 1))
        .withColumn("daily", count("*").over(Window.partitionBy("day", "visitee")) >= k)
        .filter("place = 1 OR NOT daily")
        .withColumn("month", month_start(col("day")))
        .withColumn(
            "named",
            col("daily") | (size(collect_set("visitor").over(month_window)) >= k),
        )
        .filter("place = 1 OR NOT named")
    )
    months = (
        daily_visitors.filter("NOT named")
        .groupBy("month")
        .agg(count_distinct("visitor").alias("visitors"))
    )
    detail = (
        when(col("daily"), "day")
        .when(col("named"), "month")
        .when(col("visitors") >= k, "month_only")
        .otherwise("withheld")
    )
    joined = join_lookup(
        daily_visitors.filter("place = 1"),
        months,
        "month",
        "left",
        keys_from=daily_visitors,
    )
    return joined.select("day", "visitee", detail.alias("detail"))


def _first_visitors(visits: DataFrame, k: int) -> DataFrame:
    """Return ``day, visitee, visitor, place`` for up to ``k`` distinct visitors per visitee and day.

    This is enough to identify groups that reach ``k``, and retains every visitor of smaller groups.
    Spark applies both window limits before the shuffle, so busy days and duplicate lines cause no
    skew. Deduplication uses a window rather than ``distinct`` so that both steps share one sort.
    """
    visitor_window = Window.partitionBy("day", "visitee", "visitor").orderBy("visitor")
    day_window = Window.partitionBy("day", "visitee").orderBy("visitor")
    deduplicated = visits.withColumn("copy", row_number().over(visitor_window)).filter(
        "copy = 1"
    )
    ranked = deduplicated.select(
        "day", "visitee", "visitor", row_number().over(day_window).alias("place")
    )
    return ranked.filter(col("place") <= k)
