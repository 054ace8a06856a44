"""Column expressions that extract named values from a visit record's ``fields`` array.

Spaces are removed from every value by default, so that ``VAN DYK`` and ``VANDYK``
match. Each expression is aliased to its standard column name.
"""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, datediff, get, lit, replace

from tallymill.functions.times import parse_time


class Field(IntEnum):
    """Field positions in a comma-separated visit record."""

    LAST_NAME = 0
    FIRST_NAME = 1
    INITIAL = 2
    APPOINTMENT = 3
    BADGE = 4
    ACCESS_TYPE = 5
    PASS_TIME = 6
    LEAVING_TIME = 8
    BOOKING_TIME = 10
    VISIT_TIME = 11
    END_TIME = 12
    CANCELLATION = 13
    GROUP_SIZE = 14
    CLERK = 15
    CHANNEL = 16
    VISITEE_LAST_NAME = 19
    VISITEE_FIRST_NAME = 20
    BUILDING = 21


RECORD_WIDTH = 24
REQUIRED_FIELDS = (Field.PASS_TIME, Field.VISIT_TIME)
VISITOR_FIELDS = (Field.LAST_NAME, Field.FIRST_NAME, Field.INITIAL)
VISITEE_FIELDS = (Field.VISITEE_LAST_NAME, Field.VISITEE_FIRST_NAME)

# The separator in a visitor-visitee pair label, and the visitee value when both name parts are empty.
PAIR_SEPARATOR = " <------- "
EMPTY_VISITEE = " "

LATE_AFTER_DAYS = 7


def field_at(position: int, keep_spaces: bool = False) -> Column:
    """Return the field at ``position``, or an empty string if the record is too short."""
    value = coalesce(get("fields", int(position)), lit(""))
    return value if keep_spaces else replace(value, lit(" "))


def field(visit_field: Field, keep_spaces: bool = False) -> Column:
    """Return a field as a string column aliased to its lowercase name."""
    return field_at(visit_field, keep_spaces).alias(visit_field.name.lower())


def time_field(visit_field: Field = Field.VISIT_TIME) -> Column:
    """Parse a field as a timestamp, or return null if invalid. Defaults to the visit start time."""
    return parse_time(field_at(visit_field)).alias(visit_field.name.lower())


def visitor(keep_spaces: bool = False) -> Column:
    """Join the visitor's last name, first name and initial with spaces, including empty parts."""
    return concat_ws(" ", *(field_at(p, keep_spaces) for p in VISITOR_FIELDS)).alias(
        "visitor"
    )


def visitee(keep_spaces: bool = False) -> Column:
    """Join the host's last and first name with a space, including empty parts."""
    return concat_ws(" ", *(field_at(p, keep_spaces) for p in VISITEE_FIELDS)).alias(
        "visitee"
    )


def is_cancelled(keep_spaces: bool = False) -> Column:
    """Check whether the cancellation field is non-empty."""
    return (field_at(Field.CANCELLATION, keep_spaces) != "").alias("cancelled")


def is_late_arrival() -> Column:
    """Check whether ``file_date`` is more than a week after ``visit_time``; null if the visit time is null."""
    return datediff("file_date", col("visit_time").cast("date")) > LATE_AFTER_DAYS
