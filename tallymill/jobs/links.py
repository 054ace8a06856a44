"""Jobs that read directories of link files and write text reports.

Each job skips invalid lines, then logs and returns the skipped count. With ``strict``, an invalid
page id fails the job instead.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.inputs import LinkFiles, read_league_lines
from tallymill.links import editing, popularity
from tallymill.operators.ranking import sort_by_key
from tallymill.sources.files import check_output
from tallymill.sources.tables import write_table
from tallymill.sources.text import TextPath, parse_list, write_lines, write_tsv

log = logging.getLogger(__name__)


def orphan_pages(
    spark: SparkSession,
    links: TextPath,
    output: TextPath,
    *,
    strict: bool = False,
    replace: bool = False,
) -> int:
    """List the source pages that have no in-links.

    Writes one page id per line, in ascending order within each file.
    """
    check_output(spark, output, replace)
    link_files = LinkFiles(spark, links, strict)
    write_tsv(
        sort_by_key(popularity.orphan_pages(link_files.adjacency), "page"),
        output,
        replace,
    )
    return link_files.report_skipped()


def top_links(
    spark: SparkSession,
    links: TextPath,
    output: TextPath,
    *,
    n: int = 10,
    strict: bool = False,
    replace: bool = False,
) -> int:
    """Find the pages with the most in-links.

    Writes count<TAB>page lines, sorted by count descending.
    """
    check_output(spark, output, replace)
    link_files = LinkFiles(spark, links, strict)
    write_tsv(popularity.top_links(link_files.adjacency, n), output, replace)
    return link_files.report_skipped()


def league_rank(
    spark: SparkSession,
    links: TextPath,
    output: TextPath,
    *,
    league: TextPath,
    strict: bool = False,
    replace: bool = False,
) -> int:
    """Rank the pages within a league by in-link count.

    Writes page<TAB>rank lines, sorted by page within each file.
    """
    check_output(spark, output, replace)
    link_files = LinkFiles(spark, links, strict)
    league_pages = parse_list(
        read_league_lines(spark, league, strict), "page", "bigint"
    )
    ranks = popularity.league_rank(link_files.adjacency, league_pages)
    write_tsv(sort_by_key(ranks, "page"), output, replace)
    return link_files.report_skipped()


def audit_league(
    spark: SparkSession,
    links: TextPath,
    output: str,
    *,
    league: TextPath,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Report the status of every line in a league file and log the line count per status.

    Writes a Parquet table and returns it.
    """
    check_output(spark, output, replace)
    link_files = LinkFiles(spark, links, strict)
    audit = popularity.league_audit(
        link_files.adjacency, read_league_lines(spark, league, strict)
    )
    audit = write_table(audit, output, replace)
    for status, line_count in sorted(audit.groupBy("status").sum("copies").collect()):
        log.warning("league lines with status %s: %d", status, line_count)
    return audit


def backlink_lines(
    spark: SparkSession,
    links: TextPath,
    output: TextPath,
    *,
    block_size: int = 1_000,
    strict: bool = False,
    replace: bool = False,
) -> int:
    """Write the reversed graph as bounded-length adjacency lists in the link jobs' input format."""
    check_output(spark, output, replace)
    link_files = LinkFiles(spark, links, strict)
    write_lines(
        editing.backlink_lines(link_files.adjacency, block_size), output, replace
    )
    return link_files.report_skipped()
