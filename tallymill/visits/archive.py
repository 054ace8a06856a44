"""The visit archive table and its retention purge of inactive visitors."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallymill.functions.times import month_label, month_start
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.sources.batch_table import BatchTable
from tallymill.sources.scratch import materialize, row_count, short_lived
from tallymill.visits.records import TYPED_VISIT_SCHEMA, typed_visits

log = logging.getLogger(__name__)


class VisitArchive:
    """Visits stored under ``store``, partitioned by month, plus anonymized totals of purged visits."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        visits_schema = (
            f"line_no bigint, {TYPED_VISIT_SCHEMA}, file_date date, visit_month string"
        )
        self._visits = BatchTable(
            spark, f"{store}/visits", visits_schema, partition_by="visit_month"
        )
        totals_schema = "visitee string, visit_month date, visits bigint, purge string"
        self._totals = BatchTable(spark, f"{store}/purged_totals", totals_schema)

    def add(self, batch_id: str, visit_lines: DataFrame) -> None:
        """Append the valid records. Those with an unparseable time go to the "untimed" partition."""
        month = coalesce(month_label(col("visit_time")), lit("untimed"))
        self._visits.add(
            batch_id,
            typed_visits(visit_lines, "line_no", "file_date").withColumn(
                "visit_month", month
            ),
        )

    def visits(self) -> DataFrame:
        return self._visits.read()

    def monthly_visits(self) -> DataFrame:
        """Return ``visitor, visitee, visit_month, visits``, aggregating purged visits under a null visitor."""
        return _monthly_counts(self.visits(), "visitor").unionByName(
            self._purged(), allowMissingColumns=True
        )

    def purge(self, cutoff_date: str) -> int:
        """Delete visitors last seen before ``cutoff_date``, and return how many were deleted.

        The totals are written first but take effect only once the visits are deleted, so a failure
        between the two writes changes nothing. Outdated folders written by this instance are removed.
        Those from earlier runs still contain the names; they are logged for their owner to delete.
        """
        with short_lived(self._spark):
            visits = self.visits()
            purge_id = f"purge/{uuid.uuid4().hex}"
            last_seen = visits.groupBy("visitor").agg(
                F.max(_visit_date()).alias("last_seen")
            )
            expired = materialize(
                last_seen.filter(col("last_seen") < lit(cutoff_date).cast("date"))
            )
            if num_expired := row_count(expired):
                purged_visits = join_lookup(
                    visits, expired, "visitor", "left_semi", keys_from=visits
                )
                retained_visits = join_lookup(
                    visits, expired, "visitor", "left_anti", keys_from=visits
                )
                totals = _monthly_counts(purged_visits).withColumn(
                    "purge", lit(purge_id)
                )
                self._totals.publish(
                    purge_id,
                    totals.unionByName(self._purged(), allowMissingColumns=True),
                )
                self._visits.publish(purge_id, retained_visits)
        self._visits.remove_own_outdated_folders()
        for folder in self._visits.outdated_folders():
            log.warning(
                "delete %s to complete the purge: it is outdated and may hold erased names",
                folder,
            )
        return num_expired

    def _purged(self) -> DataFrame:
        totals = self._totals.read()
        latest_purge_id = totals.select(F.max("purge")).first()[0]
        if latest_purge_id and not self._visits.has(latest_purge_id):
            totals = totals.filter("purge IS NULL")
        return totals.groupBy("visitee", "visit_month").agg(
            F.sum("visits").alias("visits")
        )


def _visit_date() -> Column:
    return coalesce(col("visit_time").cast("date"), "file_date")


def _monthly_counts(visits: DataFrame, *group_cols: str) -> DataFrame:
    return count_by(
        visits,
        *group_cols,
        "visitee",
        month_start(_visit_date()).alias("visit_month"),
        name="visits",
    )
