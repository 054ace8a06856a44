"""Jobs that read a directory of visitor logs and write a sample or a text report."""

from pyspark.sql import SparkSession

from tallymill.functions.times import TimeMode
from tallymill.operators.ranking import sort_by_key
from tallymill.operators.sampling import DEFAULT_SEED
from tallymill.sources.files import check_output
from tallymill.sources.text import TextPath, read_lines, write_lines, write_tsv
from tallymill.visits import reports


def visit_sample(
    spark: SparkSession,
    log: TextPath,
    output: TextPath,
    *,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    keep_spaces: bool = False,
    replace: bool = False,
) -> None:
    """Take a reproducible sample of an exact percentage of the valid records.

    Writes the sampled records as comma-separated lines, with spaces removed by default.
    """
    check_output(spark, output, replace)
    lines = read_lines(spark, log)
    sample = reports.visit_sample(lines, percentage, seed, keep_spaces=keep_spaces)
    write_lines(sample, output, replace)


def top_visitor_pairs(
    spark: SparkSession,
    log: TextPath,
    output: TextPath,
    *,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    n: int = 10,
    keep_spaces: bool = False,
    replace: bool = False,
) -> None:
    """Find the most frequent visitor and visitee pairs in a sample of the valid records.

    Writes pair<TAB>count lines, sorted by count descending.
    """
    check_output(spark, output, replace)
    lines = read_lines(spark, log)
    pairs = reports.top_visitor_pairs(
        lines, percentage, seed, n, keep_spaces=keep_spaces
    )
    write_tsv(pairs, output, replace)


def visitor_stats(
    spark: SparkSession,
    log: TextPath,
    output: TextPath,
    *,
    percentage: int = 10,
    seed: int = DEFAULT_SEED,
    time_mode: TimeMode = "strict",
    keep_spaces: bool = False,
    replace: bool = False,
) -> None:
    """Report each visitor's first visit, last visit and visit count in a sample.

    Writes four tab-separated fields per line, sorted by visitor within each file.
    """
    check_output(spark, output, replace)
    lines = read_lines(spark, log)
    stats = reports.visitor_stats(
        lines, percentage, seed, time_mode, keep_spaces=keep_spaces
    )
    write_lines(
        reports.visitor_report(sort_by_key(stats, "visitor"), time_mode),
        output,
        replace,
    )
