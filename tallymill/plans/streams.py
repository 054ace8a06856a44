"""Final state of each streaming job after replaying a stored table through a file source."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.folder import DataFolder
from tallymill.streaming import links, titles, visits


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of each title word."""
    folder = DataFolder(spark, data_dir)
    return folder.replay(titles.WordCountStream, **folder.word_lists)


def stream_orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained list of orphan pages."""
    return DataFolder(spark, data_dir).replay(links.OrphanPagesStream)


def stream_league_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained ranking of league pages."""
    folder = DataFolder(spark, data_dir)
    return folder.replay(
        links.LeagueRankStream, league_lines=folder.table("league_lines")
    )


def stream_recrawl_in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's in-degree after upserting the recrawl stream into the initial crawl."""
    folder = DataFolder(spark, data_dir)
    return folder.replay(
        links.RecrawlInLinksStream, link_lines=folder.table("link_lines")
    )


def stream_visit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed table of valid, deduplicated log lines."""
    return DataFolder(spark, data_dir).replay(visits.VisitLoadStream)


def stream_visit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained sample of 500 valid records."""
    return DataFolder(spark, data_dir).replay(visits.VisitSampleStream)


def stream_top_visitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten visitor-visitee pairs by running count."""
    return DataFolder(spark, data_dir).replay(visits.TopVisitorPairsStream)


def stream_hourly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running visit counts per desk and hour, including late-arriving records."""
    return DataFolder(spark, data_dir).replay(visits.HourlyVisitsStream)


def stream_visitor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's visits with a maximum gap of 72 hours."""
    return DataFolder(spark, data_dir).replay(visits.VisitorEpisodesStream)
