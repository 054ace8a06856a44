"""Reports on the links between pages."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import links as jobs
from tallymill.jobs import loads, merges, pages
from tallymill.links import editing, popularity, recrawl, similarity
from tallymill.links.adjacency import parse_adjacency
from tallymill.plans.folder import DataFolder
from tallymill.sources.scratch import materialize, scratch_path
from tallymill.sources.text import read_tsv, write_lines


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have an adjacency list but no in-links."""
    output_path = scratch_path(spark, "orphan_pages")
    jobs.orphan_pages(
        spark, DataFolder(spark, data_dir).as_text("link_lines"), output_path
    )
    return read_tsv(spark, output_path, page="bigint")


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages with the highest in-degree."""
    output_path = scratch_path(spark, "top_links")
    jobs.top_links(
        spark, DataFolder(spark, data_dir).as_text("link_lines"), output_path
    )
    return read_tsv(spark, output_path, cnt="bigint", page="bigint")


def league_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages in the league file against each other by in-degree."""
    links_path, league_path = DataFolder(spark, data_dir).as_texts(
        "link_lines", "league_lines"
    )
    output_path = scratch_path(spark, "league_rank")
    jobs.league_rank(spark, links_path, output_path, league=league_path)
    return read_tsv(spark, output_path, page="bigint", league_rank="bigint")


def link_edge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed edge table and return the stored rows."""
    lines_df = DataFolder(spark, data_dir).table("link_lines")
    return loads.load_link_edges(
        lines_df, scratch_path(spark, "link_edges"), batch="crawl"
    )


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree of each page."""
    return popularity.page_degrees(DataFolder(spark, data_dir).adjacency)


def popularity_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages that have in-links by in-degree."""
    return popularity.popularity_rank_all(DataFolder(spark, data_dir).adjacency)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return popularity.degree_distribution(DataFolder(spark, data_dir).adjacency)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphan page with its title and the number of pages that only it links to."""
    folder = DataFolder(spark, data_dir)
    return editing.orphan_report(folder.adjacency, folder.titles)


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets of broken links with the number of pages linking to each."""
    folder = DataFolder(spark, data_dir)
    return editing.wanted_pages(folder.adjacency, folder.titles)


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of pages that link to each other."""
    return editing.mutual_links(DataFolder(spark, data_dir).adjacency)


def backlink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each page's backlinks as adjacency lines of at most 1,000 sources."""
    lines_df = materialize(
        editing.backlink_lines(DataFolder(spark, data_dir).adjacency)
    )
    write_lines(lines_df, scratch_path(spark, "backlink_lines"))
    return lines_df


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five related pages by co-citation count (shared link sources)."""
    return similarity.related_pages(DataFolder(spark, data_dir).adjacency)


def similar_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages with nearly identical out-links, such as mirrors."""
    return similarity.similar_link_pages(DataFolder(spark, data_dir).adjacency)


def link_recrawl_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recrawl into the stored crawl and return each source page's current links."""
    folder = DataFolder(spark, data_dir)
    store_path = scratch_path(spark, "link_recrawl_merge")
    merges.merge_crawl(folder.table("link_lines"), store_path, batch="crawl")
    return merges.merge_refetches(
        folder.table("recrawl_lines"), store_path, batch="recrawl"
    )


def recrawl_popularity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose in-degree changes after the recrawl."""
    folder = DataFolder(spark, data_dir)
    return recrawl.popularity_changes(
        folder.adjacency, parse_adjacency(folder.table("recrawl_lines"))
    )


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each page's links change between consecutive fetches."""
    return recrawl.change_rates(
        parse_adjacency(DataFolder(spark, data_dir).table("recrawl_lines"))
    )


def league_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each line in the league file."""
    links_path, league_path = DataFolder(spark, data_dir).as_texts(
        "link_lines", "league_lines"
    )
    return jobs.audit_league(
        spark, links_path, scratch_path(spark, "league_audit"), league=league_path
    )


def duplicate_page_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pages with the same title words into the most linked one and return the link graph."""
    folder = DataFolder(spark, data_dir)
    output_path = scratch_path(spark, "merged_pages")
    delimiters_df = folder.table("delimiter_lines")
    return pages.merge_duplicate_pages(
        folder.titles,
        folder.table("link_lines"),
        output_path,
        delimiter_lines=delimiters_df,
    )


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the recrawl batches and return each link's validity periods."""
    folder = DataFolder(spark, data_dir)
    store_path = scratch_path(spark, "link_history")
    crawl_df = folder.table("link_lines")
    for batch_id, fetches_df in folder.deliveries("recrawl_lines").items():
        history_df = merges.merge_link_history(
            fetches_df, store_path, batch=batch_id, link_lines=crawl_df
        )
        crawl_df = None
    return history_df
