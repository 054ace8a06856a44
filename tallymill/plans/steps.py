"""Individual steps of the core jobs, run on full tables so each can be validated separately."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.links import adjacency, popularity
from tallymill.operators import counting, joins, ranking, sampling
from tallymill.plans.folder import DataFolder, text_output
from tallymill.sources import text
from tallymill.titles import words
from tallymill.visits import records, reports


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the titles from text files."""
    return text.read_lines(spark, DataFolder(spark, data_dir).as_text("title_lines"))


def read_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page IDs from the league file."""
    league_path = DataFolder(spark, data_dir).as_text("league_lines")
    return text.read_list(spark, league_path, "page", "bigint")


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the count files, skipping malformed lines."""
    return text.read_counts(spark, DataFolder(spark, data_dir).as_text("count_lines"))


def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts as TSV and read the lines back."""
    output_path = text_output(spark, "counts")
    text.write_tsv(count_by(spark, data_dir), output_path)
    return text.read_lines(spark, output_path)


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records as CSV with spaces removed and read the lines back."""
    output_path = text_output(spark, "records")
    text.write_records(strip_spaces(spark, data_dir), output_path)
    return text.read_lines(spark, output_path)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into lowercase tokens using the built-in delimiters."""
    return words.tokenize(DataFolder(spark, data_dir).titles)


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out tokens that appear in the stop-word table."""
    stop_words_df = DataFolder(spark, data_dir).table("stop_words")
    return words.drop_stop_words(tokenize(spark, data_dir), stop_words_df)


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token, including stop words."""
    return counting.count_by(tokenize(spark, data_dir), "word")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tokens."""
    return ranking.top_k(count_by(spark, data_dir), 10, "cnt", "word")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the token counts by token in ascending order."""
    return ranking.sort_by_key(count_by(spark, data_dir), "word", across_files=True)


def integer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integer summary statistics of all token counts as a single row."""
    return counting.integer_stats(count_by(spark, data_dir), "cnt").select(
        *counting.STATISTICS
    )


def stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the token count statistics into one row per statistic."""
    return counting.unpivot_stats(integer_stats(spark, data_dir))


def parse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid adjacency line into its source and targets."""
    return adjacency.parse_adjacency(DataFolder(spark, data_dir).table("link_lines"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the adjacency lists into one row per edge."""
    return adjacency.link_edges(parse_adjacency(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree of each page that has in-links."""
    return popularity.in_degree(link_edges(spark, data_dir))


def league_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose target is a league page."""
    return popularity.league_edges(
        link_edges(spark, data_dir), DataFolder(spark, data_dir).league
    )


def rank_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league pages with their in-degrees and ranks."""
    return ranking.rank_below(
        popularity.in_degree(league_edges(spark, data_dir)), "cnt"
    )


def unreferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have a title but no in-links."""
    titled_pages_df = DataFolder(spark, data_dir).titles.selectExpr("page_id AS page")
    return joins.unreferenced_keys(
        titled_pages_df, link_edges(spark, data_dir).selectExpr("dst AS page"), "page"
    )


def page_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with a flag indicating whether it has in-links."""
    return popularity.page_flags(parse_adjacency(spark, data_dir))


def parse_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log line into fields."""
    return records.parse_visits(DataFolder(spark, data_dir).visit_lines).select(
        "line_no", "fields"
    )


def valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a visitor pass and a start time."""
    return records.valid_visits(parse_visits(spark, data_dir))


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the valid records, using the line number as the sampling key."""
    return sampling.sample_exact(valid_visits(spark, data_dir), 10, id_col="line_no")


def strip_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from the valid records."""
    return records.strip_spaces(valid_visits(spark, data_dir))


def visit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visitor, visitee, timestamp string and cancellation flag from each valid record."""
    return records.visit_columns(valid_visits(spark, data_dir))


def parse_visit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records with parsed visit timestamps."""
    return records.parse_visit_time(visit_columns(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each visitor-visitee pair in the full log."""
    return reports.pair_counts(visit_columns(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's first visit, last visit and visit count over the full log."""
    return reports.activity_span(parse_visit_time(spark, data_dir))


def visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the visitor report lines for the full log."""
    return reports.visitor_report(activity_span(spark, data_dir))
