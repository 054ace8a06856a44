"""Deduplicate resent and corrected lines to the latest record per appointment and visitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tallymill.functions.visit_fields import (
    Field,
    is_cancelled,
    field,
    time_field,
    visitor,
)
from tallymill.visits.records import select_visits

RECORD_SCHEMA = (
    "appointment string, visitor string, file_date date, line_no bigint, "
    "visit_time timestamp_ntz, cancelled boolean, deliveries bigint"
)


def delivered_records(lines: DataFrame) -> DataFrame:
    """Return every valid record that has an appointment, with ``deliveries`` set to 1."""
    key_cols = (field(Field.APPOINTMENT), visitor())
    records = select_visits(
        lines, *key_cols, "file_date", "line_no", time_field(), is_cancelled()
    )
    return records.filter("appointment != ''").withColumn("deliveries", lit(1))


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest record per appointment and visitor, with ``deliveries`` summed.

    The latest record is determined by file date, then line number.
    """
    latest = F.max(struct("file_date", "line_no", "visit_time", "cancelled"))
    return (
        records.groupBy("appointment", "visitor")
        .agg(latest.alias("latest"), F.sum("deliveries").alias("deliveries"))
        .select("appointment", "visitor", "latest.*", "deliveries")
    )
