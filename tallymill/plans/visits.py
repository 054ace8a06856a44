"""Reports on the visitor log."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import loads, merges, privacy
from tallymill.jobs import visits as jobs
from tallymill.plans.folder import DataFolder, text_output
from tallymill.sources.scratch import scratch_path
from tallymill.sources.text import read_lines, read_tsv
from tallymill.visits import (
    company,
    names,
    quality,
    records,
    reports,
    returns,
    stays,
    traffic,
    visitees,
)
from tallymill.visits.archive import VisitArchive

RETENTION_CUT_OFF = "2024-01-01"


def visit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly 10% of the valid records."""
    log_path = DataFolder(spark, data_dir).as_text("visit_lines")
    output_path = text_output(spark, "sample")
    jobs.visit_sample(spark, log_path, output_path, percentage=10)
    return read_lines(spark, output_path)


def top_visitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-visitee pairs in a 90% sample."""
    log_path = DataFolder(spark, data_dir).as_text("visit_lines")
    output_path = text_output(spark, "pairs")
    jobs.top_visitor_pairs(spark, log_path, output_path, percentage=90)
    return read_tsv(spark, output_path, pair="string", cnt="bigint")


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's first visit, last visit and visit count over a 90% sample."""
    log_path = DataFolder(spark, data_dir).as_text("visit_lines")
    output_path = text_output(spark, "visitors")
    jobs.visitor_stats(spark, log_path, output_path, percentage=90)
    return reports.parse_visitor_report(read_lines(spark, output_path)).drop("line")


def visitor_stats_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor report for the full log in legacy mode, which swaps hour and minute."""
    log_path = DataFolder(spark, data_dir).as_text("visit_lines")
    output_path = text_output(spark, "visitors")
    jobs.visitor_stats(spark, log_path, output_path, percentage=100, time_mode="legacy")
    return reports.parse_visitor_report(read_lines(spark, output_path), "legacy")


def pair_counts_keep_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each visitor-visitee pair, with names exactly as entered."""
    valid_df = records.valid_visits(
        records.parse_visits(DataFolder(spark, data_dir).visit_lines)
    )
    return reports.pair_counts(records.visit_columns(valid_df, keep_spaces=True))


def visit_sample_by_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of exactly 10% of each visitee's valid records."""
    return reports.sample_by_visitee(DataFolder(spark, data_dir).visit_lines)


def sampled_visitee_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each visitee's visit count from a 10% sample, with a 95% confidence interval."""
    return reports.visitee_estimates(DataFolder(spark, data_dir).visit_lines)


def visit_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed visit table and return the stored rows."""
    lines_df = DataFolder(spark, data_dir).visit_lines
    store_path = scratch_path(spark, "visit_table")
    return loads.load_visit_table(lines_df, store_path, batch="log").drop("visit_month")


def visit_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch and return the latest record per appointment and visitor."""
    store_path = scratch_path(spark, "visit_corrections")
    for batch_id, lines_df in (
        DataFolder(spark, data_dir).deliveries("visit_lines").items()
    ):
        merged_df = merges.merge_visit_corrections(lines_df, store_path, batch=batch_id)
    return merged_df.drop("file_date")


def visitor_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor report for the full log by incrementally merging each batch."""
    store_path = scratch_path(spark, "visitor_stats")
    for batch_id, lines_df in (
        DataFolder(spark, data_dir).deliveries("visit_lines").items()
    ):
        merged_df = merges.merge_visitor_stats(lines_df, store_path, batch=batch_id)
    return merged_df


def visit_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, malformed, duplicate, missing-timestamp and late lines per desk and month."""
    return quality.feed_quality(DataFolder(spark, data_dir).visit_lines)


def visitee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitee's visit, visitor and cancellation counts, and first and last visit."""
    return visitees.visitee_summary(DataFolder(spark, data_dir).visit_lines)


def top_visitors_per_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitors for each visitee."""
    return visitees.top_visitors_per_visitee(DataFolder(spark, data_dir).visit_lines)


def visitee_monthly_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the visitees within each month and report rank changes between months."""
    return visitees.monthly_visitee_ranking(DataFolder(spark, data_dir).visit_lines)


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, visitors and cancellations by building, access type and month, with subtotals."""
    return traffic.visit_rollup(DataFolder(spark, data_dir).visit_lines)


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report no-shows, missed sign-outs and overstays per building and month."""
    return traffic.visit_outcomes(DataFolder(spark, data_dir).visit_lines)


def daily_visit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each desk's daily visit count with the same weekday in the previous four weeks."""
    return traffic.daily_spikes(DataFolder(spark, data_dir).visit_lines)


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor counts per desk, by month and across all months."""
    lines_df = DataFolder(spark, data_dir).visit_lines
    store_path = scratch_path(spark, "visitor_sketches")
    return loads.load_visitor_sketches(lines_df, store_path, batch="log")


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile booking lead time per desk, in minutes."""
    return traffic.lead_time_quantiles(DataFolder(spark, data_dir).visit_lines)


def visitor_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of days between visits for returning visitors."""
    return returns.return_gaps(DataFolder(spark, data_dir).visit_lines)


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for visitor cohorts, grouped by month of first visit."""
    return returns.cohorts(DataFolder(spark, data_dir).visit_lines)


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent scheduled visits per building and day."""
    return stays.peak_occupancy(DataFolder(spark, data_dir).visit_lines)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with overlapping bookings."""
    return stays.double_bookings(DataFolder(spark, data_dir).visit_lines)


def co_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of visitors with at least two appointments in common."""
    return company.co_visitors(DataFolder(spark, data_dir).visit_lines)


def frequent_visitee_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three visitees with a minimum support of ten visitors."""
    return company.frequent_visitee_sets(DataFolder(spark, data_dir).visit_lines)


def visitor_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor names entered with inconsistent spacing and the most common variant of each."""
    return names.visitor_spellings(DataFolder(spark, data_dir).visit_lines)


def similar_visitor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of visitor names that differ by a single typo in the last name."""
    return names.similar_visitor_names(DataFolder(spark, data_dir).visit_lines)


def visit_log_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pseudonymized log, with source line numbers, for users with access to the original.

    The pseudonyms use a hard-coded, non-secret key. Use the release-visit-log command to create a copy for distribution.
    """
    return privacy.write_pseudonymized_visits(
        DataFolder(spark, data_dir).visit_lines,
        scratch_path(spark, "release"),
        b"preview",
    )


def visitor_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge visitors last seen before the retention cutoff and return the remaining monthly visits."""
    archive = VisitArchive(spark, scratch_path(spark, "visit_archive"))
    archive.add("log", DataFolder(spark, data_dir).visit_lines)
    archive.purge(RETENTION_CUT_OFF)
    return archive.monthly_visits()
