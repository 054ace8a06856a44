"""Link validity periods (SCD Type 2 history) for point-in-time queries of the graph.

A source's first version combines all its initial crawl lines, and each timestamped fetch adds a
version. Fetches with the same timestamp are deduplicated by keeping the largest ``fetch_id``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import number_rows
from tallymill.operators.screening import filter_by_keys
from tallymill.session import tasks_for
from tallymill.sources.batch_table import BatchTable
from tallymill.sources.scratch import materialize, short_lived

_VERSION_SCHEMA = (
    "src bigint, targets array<bigint>, fetch_id bigint, fetched_at timestamp_ntz"
)
_PERIOD_SCHEMA = "src bigint, dst bigint, period_no int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def link_validity_periods(lines: DataFrame) -> DataFrame:
    """Return ``src, dst, period_no, valid_from, valid_to`` per run of consecutive versions containing a link.

    ``lines`` must be materialized; initial crawl rows have a null ``fetched_at`` and ``fetch_id``.
    ``valid_from`` is null if the period began in the initial crawl, and ``valid_to`` is null if it is still open.
    """
    version_key = struct("src", "fetched_at").alias("version")
    versions = materialize(
        lines.groupBy("src", "fetched_at").agg(F.max("fetch_id").alias("winner"))
    )
    versions = materialize(number_rows(versions, ["fetched_at"], ["src"]))
    next_versions = versions.selectExpr(
        "src", "row_no - 1 AS row_no", "fetched_at AS until"
    )
    intervals = versions.join(next_versions, ["src", "row_no"], "left").select(
        version_key, "winner", "row_no", "until"
    )
    keyed_lines = lines.select("*", version_key)
    versioned_links = (
        join_lookup(keyed_lines, intervals, "version", keys_from=keyed_lines)
        .filter("fetch_id <=> winner")
        .select("src", "row_no", "fetched_at", "until", explode("targets").alias("dst"))
    )
    link_window = Window.partitionBy("src", "dst")
    # Gaps and islands: the number of earlier versions without the link is constant within a run.
    island_id = col("row_no") - dense_rank().over(link_window.orderBy("row_no"))
    return (
        versioned_links.repartition(
            tasks_for(lines.sparkSession, _count_links(lines)), "src", "dst"
        )
        .withColumn("missed", island_id)
        .groupBy("src", "dst", "missed")
        .agg(
            min_by("fetched_at", "row_no").alias("valid_from"),
            max_by("until", "row_no").alias("valid_to"),
        )
        .select(
            "src",
            "dst",
            row_number().over(link_window.orderBy("missed")).alias("period_no"),
            "valid_from",
            "valid_to",
        )
    )


def _count_links(lines: DataFrame) -> int:
    return lines.select(F.sum(size("targets"))).first()[0] or 0


class LinkHistory:
    """Tables under ``store`` holding every source page version and the derived link validity periods."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._versions = BatchTable(
            spark, f"{store}/versions", _VERSION_SCHEMA, sort_by="src"
        )
        self._periods = BatchTable(
            spark,
            f"{store}/periods",
            f"{_PERIOD_SCHEMA}, sign int",
            _consolidate_deltas,
            sort_by="src",
            spread_by=("src", "dst"),
        )

    def add(self, batch: str, lines: DataFrame) -> None:
        """Store crawled or fetched lines and recompute the validity periods of the affected sources.

        Late-arriving fetches therefore correct the stored history. Only the delta is written, as
        retracted and inserted periods.
        """
        with short_lived(self._spark):
            lines = materialize(lines)
            self._versions.add(batch, lines)
            if self._periods.has(batch):
                return
            versions, old_periods = (
                table.read(lambda df: filter_by_keys(df, lines, "src"))
                for table in (self._versions, self._periods)
            )
            versions = materialize(versions)
            new_periods = link_validity_periods(versions).withColumn("sign", lit(1))
            self._periods.add(
                batch,
                new_periods.union(old_periods.withColumn("sign", lit(-1))),
                _count_links(versions),
            )

    def periods(self) -> DataFrame:
        return self._periods.read().drop("sign")

    def links_as_of(self, timestamp: str) -> DataFrame:
        """Return ``src, dst`` for the links that were valid at ``timestamp``."""
        as_of = lit(timestamp).cast("timestamp_ntz")
        has_started = isnull("valid_from") | (col("valid_from") <= as_of)
        not_expired = isnull("valid_to") | (col("valid_to") > as_of)
        return self.periods().filter(has_started & not_expired).select("src", "dst")


def _consolidate_deltas(periods: DataFrame) -> DataFrame:
    return (
        periods.groupBy(*periods.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
