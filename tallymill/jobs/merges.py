"""Jobs that incrementally upsert batches into stored tables without reprocessing earlier input.

Each named batch is applied exactly once, regardless of reruns or interruptions. Jobs that share a
table add their own prefix to the batch name, so they can all use the same name, such as a date.
Results do not depend on how the input is batched or ordered. Every job returns the table's
current contents.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallymill.links import recrawl
from tallymill.links.adjacency import parse_adjacency, rejected_link_lines
from tallymill.links.history import LinkHistory
from tallymill.sources.batch_table import BatchTable, quarantine
from tallymill.sources.scratch import materialize, release, row_count
from tallymill.sources.tables import write_table
from tallymill.sources.text import TextPath, read_counts
from tallymill.titles.words import WordRules, word_count
from tallymill.visits import corrections
from tallymill.visits.records import rejected_visit_lines, typed_visits
from tallymill.visits.reports import SPAN_SCHEMA, combine_spans, single_visit_spans

log = logging.getLogger(__name__)


def word_totals_table(spark: SparkSession, store: str) -> BatchTable:
    """Return the running word totals table: ``cnt`` is ``old_cnt`` (count files) plus ``new_cnt`` (titles)."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            *(F.sum(c).alias(c) for c in ("old_cnt", "new_cnt", "cnt"))
        )

    schema = "word string, old_cnt bigint, new_cnt bigint, cnt bigint"
    return BatchTable(spark, f"{store}/word_totals", schema, sum_counts)


def merge_count_files(
    spark: SparkSession, counts: TextPath, store: str, *, batch: str
) -> DataFrame:
    """Merge word<TAB>count files into the stored word totals without normalizing the words."""
    totals_table = word_totals_table(spark, store)
    counts_df = read_counts(spark, counts)
    totals_table.add(
        f"counts/{batch}",
        counts_df.selectExpr("key AS word", "cnt AS old_cnt", "0 AS new_cnt", "cnt"),
    )
    return totals_table.read()


def merge_titles(
    title_lines: DataFrame,
    store: str,
    *,
    batch: str,
    delimiter_lines: DataFrame | None = None,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Count the words in a new batch of titles and merge them into the stored word totals."""
    totals_table = word_totals_table(title_lines.sparkSession, store)
    counts_df = word_count(
        title_lines, WordRules.from_lists(delimiter_lines, stop_words)
    )
    totals_table.add(
        f"titles/{batch}",
        counts_df.selectExpr("word", "0 AS old_cnt", "cnt AS new_cnt", "cnt"),
    )
    return totals_table.read()


def merge_crawl(link_lines: DataFrame, store: str, *, batch: str) -> DataFrame:
    """Merge initial crawl lines into the stored link table, and quarantine those with an invalid id."""
    spark = link_lines.sparkSession
    batch = f"crawl/{batch}"
    invalid_lines = rejected_link_lines(link_lines).filter("reason = 'bad_id'")
    quarantine(spark, store, "link_lines").add(batch, invalid_lines)
    links_table = recrawl.link_table(spark, store)
    links_table.add(batch, recrawl.crawled_rows(parse_adjacency(link_lines)))
    return recrawl.merge_outcomes(links_table.read())


def merge_refetches(recrawl_lines: DataFrame, store: str, *, batch: str) -> DataFrame:
    """Upsert refetched pages into the stored link table, keeping the latest fetch of each page."""
    spark = recrawl_lines.sparkSession
    batch = f"refetches/{batch}"
    invalid_lines = rejected_link_lines(recrawl_lines).filter("reason = 'bad_id'")
    quarantine(spark, store, "recrawl_lines").add(batch, invalid_lines)
    links_table = recrawl.link_table(spark, store)
    links_table.add(batch, recrawl.fetched_rows(parse_adjacency(recrawl_lines)))
    return recrawl.merge_outcomes(links_table.read())


def merge_link_history(
    recrawl_lines: DataFrame,
    store: str,
    *,
    batch: str,
    link_lines: DataFrame | None = None,
) -> DataFrame:
    """Merge refetches, and optionally the initial crawl, into the stored link validity periods.

    Skips invalid lines and fetches without a timestamp, and logs the skipped count.
    """
    lines = recrawl.fetched_rows(parse_adjacency(recrawl_lines)).filter(
        isnotnull("fetched_at")
    )
    input_count = recrawl_lines.count()
    if link_lines is not None:
        lines = lines.union(recrawl.crawled_rows(parse_adjacency(link_lines)))
        input_count = input_count + link_lines.count()
    history = LinkHistory(recrawl_lines.sparkSession, store)
    lines = materialize(lines)
    history.add(batch, lines)
    if skipped_count := input_count - row_count(lines):
        log.warning(
            "skipped %d unusable or untimed lines of batch '%s'", skipped_count, batch
        )
    release(lines)
    return history.periods()


def write_links_as_of(
    spark: SparkSession, store: str, output: str, *, time: str, replace: bool = False
) -> DataFrame:
    """Write a point-in-time snapshot of the links from the stored history."""
    return write_table(LinkHistory(spark, store).links_as_of(time), output, replace)


def merge_visit_corrections(
    visit_lines: DataFrame, store: str, *, batch: str
) -> DataFrame:
    """Upsert log lines, keeping one current record per appointment and visitor.

    Invalid rows and rows without an appointment are quarantined and never overwrite a record.
    """
    spark = visit_lines.sparkSession
    batch = f"corrections/{batch}"
    invalid_lines = rejected_visit_lines(visit_lines, need_appointment=True)
    quarantine(spark, store, "visit_lines").add(batch, invalid_lines)
    records_table = BatchTable(
        spark,
        f"{store}/records",
        corrections.RECORD_SCHEMA,
        corrections.current_records,
    )
    records_table.add(batch, corrections.delivered_records(visit_lines))
    return records_table.read()


def merge_visitor_stats(visit_lines: DataFrame, store: str, *, batch: str) -> DataFrame:
    """Update each visitor's stored first visit, last visit and visit count from new log lines.

    Visitors who have not attended yet are stored too, so that their earlier records count once
    they do; until then they are excluded from the result.
    """
    spans_table = BatchTable(
        visit_lines.sparkSession, f"{store}/visitors", SPAN_SCHEMA, combine_spans
    )
    visits = typed_visits(visit_lines).withColumnRenamed("visit_time", "visit_ts")
    spans_table.add(batch, single_visit_spans(visits))
    return spans_table.read().filter(col("first_visit").isNotNull())
