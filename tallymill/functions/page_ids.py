"""Parse and validate the page ids in a link line, ``source: target target ...``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    replace,
    size,
    sort_array,
    split,
    when,
)


def parse_line_ids(line: Column) -> Column:
    """Split a line on colons and spaces into an array of page ids.

    The array is empty if the line is null or has no tokens, and contains a null if any token is
    not a 64-bit integer.
    """
    line = coalesce(line, lit(""))
    # Splitting on a single character is twice as fast as extracting the tokens with a regex.
    tokens = split(replace(line, lit(":"), lit(" ")), " ")
    ids = array_remove(tokens, "").try_cast("array<bigint>")
    # The cast alone would accept tabs and other padding around a number.
    has_invalid_char = line.rlike(r"[^0-9+\-: ]")
    return when(has_invalid_char, array(lit(None).cast("bigint"))).otherwise(ids)


def has_bad_id(ids: Column) -> Column:
    """Check whether the result of :func:`parse_line_ids` contains a null. Relies on nulls sorting first."""
    return (size(ids) > 0) & get(sort_array(ids), 0).isNull()


def link_rejection_reason(ids: Column) -> Column:
    """Return a line's rejection reason, ``blank`` or ``bad_id``, or null if it is valid."""
    return when(size(ids) == 0, "blank").when(has_bad_id(ids), "bad_id")
