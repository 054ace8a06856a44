"""Visitor log sampling and sample-based reports.

Given the same percentage, seed and ``id_col``, all reports use the same visits. Counts refer to the
sample and are not extrapolated, except by :func:`visitee_estimates`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    replace,
    sqrt,
    when,
    xxhash64,
)

from tallymill.functions.times import (
    TimeMode,
    check_time_mode,
    format_time,
    parse_report_time,
)
from tallymill.functions.visit_fields import PAIR_SEPARATOR, visitee
from tallymill.operators.counting import count_by
from tallymill.operators.ranking import top_k
from tallymill.operators.sampling import DEFAULT_SEED, sample_exact, sample_exact_by
from tallymill.sources.scratch import materialize
from tallymill.sources.text import split_tsv
from tallymill.visits.records import (
    parse_visit_time,
    parse_visits,
    select_visits,
    valid_visits,
    visit_columns,
)

SPAN_SCHEMA = (
    "visitor string, first_visit timestamp_ntz, last_visit timestamp_ntz, visits bigint"
)

_Z_95 = 1.959964


def line_without_spaces() -> Column:
    """Return ``line`` with spaces removed, as it is stored in a sample."""
    return replace("line", lit(" ")).alias("line")


def _sample_visits(
    visits: DataFrame,
    columns: list[str],
    percentage: int,
    seed: int,
    id_col: str | None,
) -> DataFrame:
    """Sample visits and return ``columns``. The choice of columns does not affect which rows are sampled."""
    if id_col:
        return sample_exact(
            visits.select(id_col, *columns), percentage, seed, id_col
        ).drop(id_col)
    projected = visits.select(xxhash64("line").alias("digest"), *columns)
    return sample_exact(projected, percentage, seed, digest_col="digest").drop("digest")


def visit_sample(
    lines: DataFrame,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    id_col: str | None = None,
    keep_spaces: bool = False,
) -> DataFrame:
    """Return ``line`` for a random sample of exactly ``percentage`` percent of the valid records."""
    sampled = _sample_visits(
        valid_visits(parse_visits(lines)), ["line"], percentage, seed, id_col
    )
    return sampled if keep_spaces else sampled.select(line_without_spaces())


def pair_counts(visits: DataFrame) -> DataFrame:
    """Return ``pair, cnt``: the visit count per visitor-visitee pair, including cancelled visits."""
    return count_by(
        visits, concat("visitor", lit(PAIR_SEPARATOR), "visitee").alias("pair")
    )


def top_visitor_pairs(
    lines: DataFrame,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    n: int = 10,
    id_col: str | None = None,
    keep_spaces: bool = False,
) -> DataFrame:
    """Return ``pair, cnt`` for the ``n`` most frequent sampled pairs, breaking ties by descending pair."""
    visits = visit_columns(valid_visits(parse_visits(lines)), keep_spaces)
    sampled = _sample_visits(visits, ["visitor", "visitee"], percentage, seed, id_col)
    return top_k(pair_counts(sampled), n, "cnt", "pair")


def single_visit_spans(visits: DataFrame) -> DataFrame:
    """Convert each visit to its own span, with null times if it is cancelled or has no ``visit_ts``."""
    attended_time = when(~col("cancelled"), col("visit_ts"))
    return visits.select(
        "visitor",
        attended_time.alias("first_visit"),
        attended_time.alias("last_visit"),
        lit(1).alias("visits"),
    )


def combine_spans(spans: DataFrame, *by: str | Column) -> DataFrame:
    """Aggregate spans into one ``first_visit, last_visit, visits`` row per ``visitor`` and ``by`` keys."""
    return spans.groupBy("visitor", *by).agg(
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.sum("visits").alias("visits"),
    )


def activity_span(visits: DataFrame) -> DataFrame:
    """Return ``visitor, first_visit, last_visit, visits`` for each visitor with an attended visit.

    Both timestamps exclude cancelled visits, whereas ``visits`` counts every record.
    """
    return combine_spans(single_visit_spans(visits)).filter(
        col("first_visit").isNotNull()
    )


def visitor_stats(
    lines: DataFrame,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    time_mode: TimeMode = "strict",
    id_col: str | None = None,
    keep_spaces: bool = False,
) -> DataFrame:
    """Return the :func:`activity_span` of every visitor in the sample."""
    check_time_mode(time_mode)
    visits = visit_columns(valid_visits(parse_visits(lines)), keep_spaces)
    sampled = _sample_visits(
        visits, ["visitor", "visit_time", "cancelled"], percentage, seed, id_col
    )
    return activity_span(parse_visit_time(sampled, time_mode))


def visitor_report(stats: DataFrame, time_mode: TimeMode = "strict") -> DataFrame:
    """Format one tab-separated report ``line`` per visitor: name, first visit, last visit and count."""
    first, last = (
        format_time(col(name), time_mode) for name in ("first_visit", "last_visit")
    )
    line = concat_ws("\t", "visitor", first, last, col("visits").cast("string"))
    return stats.select(line.alias("line"))


def parse_visitor_report(lines: DataFrame, time_mode: TimeMode = "strict") -> DataFrame:
    """Parse a previously written report into ``visitor, first_visit, last_visit, visits, line``."""
    time_cols = ("first_visit", "last_visit")
    report = split_tsv(
        lines, visitor="string", **dict.fromkeys(time_cols, "string"), visits="bigint"
    )
    parsed_times = (
        parse_report_time(col(name), time_mode).alias(name) for name in time_cols
    )
    return report.select("visitor", *parsed_times, "visits", "line")


def sample_by_visitee(
    lines: DataFrame, percentage: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``line_no, visitee, line`` for a stratified sample of exactly ``percentage`` percent per visitee."""
    visits = select_visits(lines, "line_no", visitee(), line_without_spaces())
    return sample_exact_by(visits, "visitee", percentage, "line_no", seed)


def visitee_estimates(
    lines: DataFrame, percentage: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``visitee, drawn, est_visits, low, high``: sample counts extrapolated to the full log.

    The bounds are a 95 percent Wilson interval with a finite population correction. Unlike the
    normal approximation, it stays reliable for visitees with few sampled visits.
    """
    visits = materialize(select_visits(lines, "line_no", visitee()))
    counts = count_by(
        sample_exact(visits, percentage, seed, "line_no"), "visitee", name="drawn"
    )
    total = visits.count()
    sample_size = max(total * percentage // 100, 1)
    weight = _Z_95**2 / sample_size * max(total - sample_size, 0) / max(total - 1, 1)
    proportion = col("drawn") / sample_size
    centre = (proportion + weight / 2) / (1 + weight)
    margin = sqrt(weight * proportion * (1 - proportion) + weight**2 / 4) / (1 + weight)
    estimate = col("drawn") * float(total) / sample_size
    return counts.withColumns(
        {
            "est_visits": estimate,
            "low": least(greatest((centre - margin) * total, col("drawn")), estimate),
            "high": greatest((centre + margin) * total, estimate),
        }
    )
