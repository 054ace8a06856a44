"""Reports that span several jobs or inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.jobs import batches, loads
from tallymill.plans.folder import DataFolder, text_output
from tallymill.sources.scratch import scratch_path
from tallymill.sources.text import TextPath, read_lines


def _read_output_lines(spark: SparkSession, folders: dict[str, TextPath]) -> DataFrame:
    outputs = (
        read_lines(spark, folder).select(lit(job).alias("job"), "line")
        for job, folder in folders.items()
    )
    return reduce(DataFrame.union, outputs)


def title_and_link_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six title and link jobs as one batch and return all output lines."""
    titles, links, league, delimiters, stop_words = DataFolder(
        spark, data_dir
    ).as_texts(
        "title_lines", "link_lines", "league_lines", "delimiter_lines", "stop_words"
    )
    output = text_output(spark, "title_and_link_batch")
    folders = batches.title_and_link_batch(
        spark,
        titles,
        links,
        output,
        league=league,
        delimiters=delimiters,
        stop_words=stop_words,
    )
    return _read_output_lines(spark, folders)


def visitor_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of a 90% sample of the visitor log and of the two reports derived from it."""
    log = DataFolder(spark, data_dir).as_text("visit_lines")
    output = text_output(spark, "visitor_log_batch")
    return _read_output_lines(
        spark, batches.visitor_log_batch(spark, log, output, percentage=90)
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid link line and log record with its rejection reason."""
    data = DataFolder(spark, data_dir)
    output = scratch_path(spark, "rejected_lines")
    return loads.write_rejected_lines(
        data.table("link_lines"), data.visit_lines, output
    )
