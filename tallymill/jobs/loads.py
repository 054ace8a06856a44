"""Jobs that load raw lines into typed Parquet tables and quarantine invalid lines.

Loads are idempotent per batch name: a rerun, even after an interruption, adds only missing data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg, lit, size

from tallymill.links.adjacency import (
    numbered_edges,
    parse_adjacency,
    rejected_link_lines,
)
from tallymill.sources.batch_table import BatchTable, quarantine
from tallymill.sources.files import check_output
from tallymill.sources.tables import write_table
from tallymill.titles.pages import word_index
from tallymill.titles.words import WordRules
from tallymill.visits.archive import VisitArchive
from tallymill.visits.records import rejected_visit_lines
from tallymill.visits.traffic import estimate_visitors, visitor_sketches


def load_link_edges(link_lines: DataFrame, store: str, *, batch: str) -> DataFrame:
    """Load link lines into the edges, sources and quarantine tables.

    Sources without targets are included; lines with an invalid id are quarantined unchanged. Returns
    the stored edges.
    """
    spark = link_lines.sparkSession
    adjacency = parse_adjacency(link_lines)
    invalid_lines = rejected_link_lines(link_lines).filter("reason = 'bad_id'")
    quarantine(spark, store, "link_lines").add(f"edges/{batch}", invalid_lines)
    sources_table = BatchTable(
        spark, f"{store}/sources", "line_no bigint, src bigint, links int"
    )
    sources_table.add(batch, adjacency.withColumn("links", size("targets")))
    edges_table = BatchTable(
        spark, f"{store}/edges", "line_no bigint, link_no int, src bigint, dst bigint"
    )
    edges_table.add(batch, numbered_edges(adjacency))
    return edges_table.read()


def load_visit_table(visit_lines: DataFrame, store: str, *, batch: str) -> DataFrame:
    """Load the visitor log into a table partitioned by visit month, and quarantine invalid rows.

    Visits without a parseable timestamp go to the "untimed" partition. Returns the stored visits.
    """
    spark = visit_lines.sparkSession
    quarantine(spark, store, "visit_lines").add(
        f"visits/{batch}", rejected_visit_lines(visit_lines)
    )
    archive = VisitArchive(spark, store)
    archive.add(batch, visit_lines)
    return archive.visits().drop("file_date")


def load_visitor_sketches(
    visit_lines: DataFrame, store: str, *, batch: str
) -> DataFrame:
    """Merge HyperLogLog sketches of visitors per desk and month into the stored sketches.

    Returns approximate distinct visitor counts, computed from the stored sketches alone.
    """

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("desk", "visit_month").agg(
            hll_union_agg("sketch").alias("sketch")
        )

    schema = "desk string, visit_month string, sketch binary"
    sketches_table = BatchTable(
        visit_lines.sparkSession, f"{store}/sketches", schema, merge_sketches
    )
    sketches_table.add(batch, visitor_sketches(visit_lines))
    return estimate_visitors(sketches_table.read())


def write_rejected_lines(
    link_lines: DataFrame, visit_lines: DataFrame, output: str, *, replace: bool = False
) -> DataFrame:
    """Write invalid link lines and log records with their rejection reasons, for fixing upstream."""
    rejected_links = rejected_link_lines(link_lines).withColumn(
        "input_name", lit("link_lines")
    )
    rejected_visits = rejected_visit_lines(visit_lines).withColumn(
        "input_name", lit("visit_lines")
    )
    columns = ("input_name", "line_no", "reason", "line")
    return write_table(
        rejected_links.select(*columns).union(rejected_visits.select(*columns)),
        output,
        replace,
    )


def write_word_index(
    title_lines: DataFrame,
    output: str,
    *,
    delimiter_lines: DataFrame | None = None,
    stop_words: DataFrame | None = None,
    block_size: int = 1_000,
    replace: bool = False,
) -> DataFrame:
    """Write an inverted index from title words to pages, sorted within files for fast lookups."""
    check_output(title_lines.sparkSession, output, replace)
    index = word_index(
        title_lines, WordRules.from_lists(delimiter_lines, stop_words), block_size
    )
    return write_table(index.sortWithinPartitions("word", "block_no"), output, replace)
