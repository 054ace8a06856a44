"""Privacy jobs that pseudonymize the visitor log for publication and purge inactive visitors."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallymill.sources.files import Location, check_output
from tallymill.sources.scratch import materialize_with_cleanup
from tallymill.sources.tables import write_table
from tallymill.visits.archive import VisitArchive
from tallymill.visits.release import DETAIL_LEVELS, release_visits

log = logging.getLogger(__name__)


def write_pseudonymized_visits(
    visit_lines: DataFrame, output: str, secret: bytes, replace: bool = False
) -> DataFrame:
    """Write ``pseudonym, visitee, period``, log counts per detail level, and return the rows with ``line_no``."""
    check_output(visit_lines.sparkSession, output, replace)
    input_metrics = Observation()
    output_metrics = Observation()

    def pseudonymize_with_metrics(lines: DataFrame) -> DataFrame:
        df = release_visits(
            lines.observe(input_metrics, count("*").alias("lines")), secret
        )
        return df.observe(
            output_metrics,
            *(count_if(col("detail") == level).alias(level) for level in DETAIL_LEVELS),
        )

    pseudonymized_df = materialize_with_cleanup(pseudonymize_with_metrics, visit_lines)
    # Reorder before writing: in the original log order, adjacent rows would leak a row's date.
    public_df = pseudonymized_df.select("pseudonym", "visitee", "period")
    write_table(
        public_df.hint("rebalance", "pseudonym").sortWithinPartitions(
            *public_df.columns
        ),
        output,
        replace,
    )
    level_counts = [output_metrics.get[level] for level in DETAIL_LEVELS]
    log.warning(
        "released %d records in full; coarsened %d to the month and %d to the month alone; withheld %d; left out %d",
        *level_counts,
        input_metrics.get["lines"] - sum(level_counts),
    )
    return pseudonymized_df.drop("detail")


def release_visit_log(
    visit_lines: DataFrame, output: str, *, secret_file: str, replace: bool = False
) -> None:
    """Write a pseudonymized log, suppressing dates and visitees shared by fewer than five visitors.

    Pseudonyms are deterministic for a given secret. The secret appears in the query plan, so Spark's
    event log must be protected as carefully as the secret itself.
    """
    secret = (
        Location(visit_lines.sparkSession, secret_file).read_text().strip().encode()
    )
    write_pseudonymized_visits(visit_lines, output, secret, replace)


def purge_visitors(spark: SparkSession, store: str, *, cut_off: str) -> int:
    """Delete visitors inactive since a cutoff date from the visit table, keeping anonymous totals.

    Directories from earlier runs are logged but not deleted. The purge is complete only once their
    owner has deleted them.
    """
    return VisitArchive(spark, store).purge(cut_off)
