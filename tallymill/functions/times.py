"""Parse and format the visitor log's timezone-naive timestamps, such as ``3/7/2024 9:05``."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    lit,
    make_dt_interval,
    make_interval,
    regexp_replace,
    split,
    struct,
    substring,
    to_csv,
    trunc,
    try_make_timestamp_ntz,
    when,
)

TimeMode = Literal["strict", "legacy"]

# Timestamp formats for reports. Previously delivered reports put the minute before the hour.
REPORT_FORMATS = {"strict": "MM/dd/yyyy HH:mm", "legacy": "MM/dd/yyyy mm:HH"}

# Captures month, day, year and both time components. The space is optional because records are stored
# without spaces. Any other text matches with empty groups, so one regexp_replace handles every input.
_LEADING_TIME = r"(?s)\A(?:(\d{1,2})/(\d{1,2})/(\d{4}) *(\d{1,2}):(\d{1,2}))?.*"


def check_time_mode(time_mode: str) -> None:
    """Raise ``ValueError`` for an unknown mode."""
    if time_mode not in REPORT_FORMATS:
        raise ValueError(
            f"time_mode must be one of {sorted(REPORT_FORMATS)}, not {time_mode!r}"
        )


def parse_time(text: Column, time_mode: TimeMode = "strict") -> Column:
    """Parse the leading timestamp in ``text``, or return null. Seconds, ``PM`` and other suffixes are ignored.

    ``strict`` reads hour then minute and rejects invalid dates. ``legacy`` reads minute then
    hour and rolls over out-of-range values, so ``1/5/2023 9:30`` is 06:09 on 6 January.
    """
    check_time_mode(time_mode)
    if time_mode == "strict":
        return regexp_replace(text, _LEADING_TIME, "$3-$1-$2 $4:$5").try_cast(
            "timestamp_ntz"
        )
    parts = split(regexp_replace(text, _LEADING_TIME, "$1,$2,$3,$4,$5"), ",")
    month, day, year, minute, hour = (parts[i].try_cast("int") for i in range(5))
    zero, one = lit(0), lit(1)
    year_start = try_make_timestamp_ntz(year, one, one, zero, zero, zero)
    return year_start + make_interval(
        months=month - 1, days=day - 1, hours=hour, mins=minute
    )


def format_time(timestamp: Column, time_mode: TimeMode = "strict") -> Column:
    """Format ``timestamp`` using the report format for ``time_mode``."""
    check_time_mode(time_mode)
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    formatted = to_csv(
        struct(timestamp), {"timestampNTZFormat": REPORT_FORMATS[time_mode]}
    )
    return when(timestamp.isNotNull(), formatted)


def parse_report_time(text: Column, time_mode: TimeMode = "strict") -> Column:
    """Parse the output of :func:`format_time`, including signed and five-digit years."""
    check_time_mode(time_mode)
    time_groups = "$4:$5" if time_mode == "strict" else "$5:$4"
    return regexp_replace(
        text, r"(\d+)/(\d+)/(\S+) (\d+):(\d+)", f"$3-$1-$2 {time_groups}"
    ).try_cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("interval minute").cast("bigint")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a minute-precision timestamp to the start of the hour."""
    hour = extract(lit("HOUR"), timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour)
