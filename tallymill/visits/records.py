"""Parse raw log lines into validated visit records.

A line is split at every comma: quotes and headers are ordinary data, and missing fields are empty.
Operators pass through the columns that they do not use, such as a line number.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    replace,
    sha2,
    size,
    split,
    unhex,
    when,
)

from tallymill.functions.expressions import evaluate_once
from tallymill.functions.times import TimeMode, parse_time
from tallymill.functions.visit_fields import (
    REQUIRED_FIELDS,
    Field,
    is_cancelled,
    field,
    field_at,
    time_field,
    visitee,
    visitor,
)

TYPED_VISIT_SCHEMA = (
    "visitor string, visitee string, visit_time timestamp_ntz, cancelled boolean"
)


def parse_visits(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into a ``fields`` array, keeping trailing empty fields."""
    return lines.withColumn("fields", evaluate_once(split("line", ",", -1)))


def line_digest() -> Column:
    """Return the SHA-256 digest of ``line``, used instead of the full text in equality checks."""
    return unhex(sha2("line", 256)).alias("digest")


def is_valid(required_fields: Sequence[int] = REQUIRED_FIELDS) -> Column:
    """Return whether every required field is non-empty. A single space counts as non-empty."""
    non_empty_checks = (
        field_at(position, keep_spaces=True) != "" for position in required_fields
    )
    return reduce(and_, non_empty_checks, lit(True))


def valid_visits(
    records: DataFrame, required_fields: Sequence[int] = REQUIRED_FIELDS
) -> DataFrame:
    """Keep records that have the required fields (pass and start time by default).

    Apply this before stripping spaces.
    """
    return records.filter(is_valid(required_fields))


def strip_spaces(records: DataFrame) -> DataFrame:
    """Remove all spaces from ``fields``."""
    stripped = replace(array_join("fields", ","), lit(" "))
    return records.withColumn("fields", split(stripped, ",", -1))


def visit_columns(records: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """Replace ``fields`` with ``visitor, visitee, visit_time`` (unparsed) and ``cancelled``."""
    return records.select(
        "*",
        visitor(keep_spaces),
        visitee(keep_spaces),
        field(Field.VISIT_TIME, keep_spaces),
        is_cancelled(keep_spaces),
    ).drop("fields")


def parse_visit_time(visits: DataFrame, time_mode: TimeMode = "strict") -> DataFrame:
    """Parse ``visit_time`` into a ``visit_ts`` timestamp column, which is null if parsing fails."""
    return visits.withColumn("visit_ts", parse_time(col("visit_time"), time_mode))


def select_visits(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns and field expressions from every valid log record."""
    return valid_visits(parse_visits(lines)).select(*columns)


def timed_visits(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Like :func:`select_visits`, but require a parseable start time and add it as ``visit_time``."""
    visits = select_visits(
        lines, *columns, evaluate_once(time_field()).alias("visit_time")
    )
    return visits.filter(col("visit_time").isNotNull())


def attended_visits(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Like :func:`timed_visits`, but exclude cancelled visits."""
    return (
        timed_visits(lines, *columns, is_cancelled())
        .filter(~col("cancelled"))
        .drop("cancelled")
    )


def typed_visits(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns and ``visitor, visitee, visit_time, cancelled`` from every valid record."""
    return select_visits(
        lines, *columns, visitor(), visitee(), time_field(), is_cancelled()
    )


def rejected_visit_lines(lines: DataFrame, need_appointment: bool = False) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed validation check as ``reason``."""
    reason = (
        when(coalesce("line", lit("")) == "", "blank")
        .when(size("fields") <= int(max(REQUIRED_FIELDS)), "short")
        .when(field_at(Field.PASS_TIME, keep_spaces=True) == "", "no_pass")
        .when(field_at(Field.VISIT_TIME, keep_spaces=True) == "", "no_time")
    )
    if need_appointment:
        reason = reason.when(field_at(Field.APPOINTMENT) == "", "no_appointment")
    with_reason = parse_visits(lines).select(*lines.columns, reason.alias("reason"))
    return with_reason.filter(col("reason").isNotNull())
