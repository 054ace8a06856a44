"""Batch runners that execute several jobs, each writing to a subdirectory of one output path.

A batch stops at the first failure. Rerunning it overwrites any existing or partial output.
"""

from functools import partial

from pyspark.sql import SparkSession

from tallymill.jobs import links as link_jobs
from tallymill.jobs import titles as title_jobs
from tallymill.jobs import visits as visit_jobs
from tallymill.operators.ranking import sort_by_key, top_k
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.sources.text import (
    TextPath,
    read_lines,
    subfolder,
    write_lines,
    write_tsv,
)
from tallymill.visits.records import parse_visit_time, parse_visits, visit_columns
from tallymill.visits.reports import activity_span, pair_counts, visitor_report


def title_and_link_batch(
    spark: SparkSession,
    titles: TextPath,
    links: TextPath,
    output: TextPath,
    *,
    league: TextPath,
    delimiters: TextPath | None = None,
    stop_words: TextPath | None = None,
    n: int = 10,
    strict: bool = False,
    only: str | None = None,
) -> dict[str, TextPath]:
    """Run the three title jobs and the three link jobs, or a single job selected by name.

    To keep results comparable with earlier deliveries, word_count uses the built-in lists,
    top_words uses the delimiter and stop word files, and top_word_stats uses only the delimiter
    file. Returns the output directory of each job that ran.
    """
    jobs = {
        "word_count": partial(title_jobs.word_count, spark, titles),
        "top_words": partial(
            title_jobs.top_words,
            spark,
            titles,
            n=n,
            delimiters=delimiters,
            stop_words=stop_words,
        ),
        "top_word_stats": partial(
            title_jobs.top_word_stats, spark, titles, n=n, delimiters=delimiters
        ),
        "orphan_pages": partial(link_jobs.orphan_pages, spark, links, strict=strict),
        "top_links": partial(link_jobs.top_links, spark, links, n=n, strict=strict),
        "league_rank": partial(
            link_jobs.league_rank, spark, links, league=league, strict=strict
        ),
    }
    if only is not None and only not in jobs:
        raise ValueError(f"no job is named {only!r}; choose from {', '.join(jobs)}")
    output_dirs = {
        name: subfolder(output, name) for name in jobs if only in (None, name)
    }
    for name, output_dir in output_dirs.items():
        jobs[name](output_dir, replace=True)
    return output_dirs


def visitor_log_batch(
    spark: SparkSession,
    log: TextPath,
    output: TextPath,
    *,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    n: int = 10,
) -> dict[str, TextPath]:
    """Write a sample of the log and build both visitor reports from it for consistent results.

    Returns the output directory of each of the three jobs.
    """
    job_names = ("visit_sample", "top_visitor_pairs", "visitor_stats")
    output_dirs = {name: subfolder(output, name) for name in job_names}
    sample_dir = output_dirs["visit_sample"]
    visit_jobs.visit_sample(
        spark, log, sample_dir, percentage=percentage, seed=seed, replace=True
    )
    # Skip revalidation: sampling strips spaces, so a required field with only spaces is now empty.
    visits = visit_columns(parse_visits(read_lines(spark, sample_dir)))
    top_pairs = top_k(pair_counts(visits), n, "cnt", "pair")
    write_tsv(top_pairs, output_dirs["top_visitor_pairs"], replace=True)
    stats = sort_by_key(activity_span(parse_visit_time(visits)), "visitor")
    write_lines(visitor_report(stats), output_dirs["visitor_stats"], replace=True)
    return output_dirs
