"""Jobs that join titles and links to build tables for editors and search autocomplete."""

from pyspark.sql import DataFrame

from tallymill.links import duplicates
from tallymill.links.adjacency import parse_adjacency
from tallymill.sources.files import check_output, output_folder
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import write_table
from tallymill.sources.text import write_lines
from tallymill.titles.search import autocomplete
from tallymill.titles.words import WordRules


def merge_duplicate_pages(
    title_lines: DataFrame,
    link_lines: DataFrame,
    output: str,
    *,
    delimiter_lines: DataFrame | None = None,
    replace: bool = False,
) -> DataFrame:
    """Deduplicate pages by normalized title, keeping the most linked page, and rewrite the links.

    Writes the redirects table and a links text directory that the link jobs can read. Returns the
    link count per source and target pair.
    """
    with output_folder(title_lines.sparkSession, output, replace) as output_dir:
        adjacency = materialize(parse_adjacency(link_lines))
        delimiters = WordRules.from_lists(delimiter_lines).delimiters
        redirects = materialize(
            duplicates.build_redirects(title_lines, adjacency, delimiters)
        )
        links = materialize(duplicates.redirect_links(adjacency, redirects))
        write_table(redirects, f"{output_dir}/redirects")
        write_lines(duplicates.format_redirected_lines(links), f"{output_dir}/links")
    return duplicates.count_merged_links(links)


def write_autocomplete(
    title_lines: DataFrame,
    link_lines: DataFrame,
    output: str,
    *,
    delimiter_lines: DataFrame | None = None,
    n: int = 10,
    replace: bool = False,
) -> DataFrame:
    """Write the most linked pages for each title prefix, sorted by prefix within files."""
    check_output(title_lines.sparkSession, output, replace)
    delimiters = WordRules.from_lists(delimiter_lines).delimiters
    suggestions = autocomplete(title_lines, parse_adjacency(link_lines), delimiters, n)
    return write_table(suggestions.sortWithinPartitions("typed"), output, replace)
