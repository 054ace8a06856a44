"""Jobs that read directories of title files and write word counts."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from tallymill.jobs.inputs import read_word_rules, report_skipped
from tallymill.operators.ranking import sort_by_key, top_k
from tallymill.sources.files import check_output
from tallymill.sources.text import TextPath, read_lines, split_counts, write_tsv
from tallymill.titles import words


def word_count(
    spark: SparkSession,
    titles: TextPath,
    output: TextPath,
    *,
    delimiters: TextPath | None = None,
    stop_words: TextPath | None = None,
    replace: bool = False,
) -> None:
    """Count every word in the titles.

    Writes word<TAB>count lines, sorted by word within each file.
    """
    check_output(spark, output, replace)
    rules = read_word_rules(spark, delimiters, stop_words)
    counts = words.word_count(read_lines(spark, titles), rules)
    write_tsv(sort_by_key(counts, "word"), output, replace)


def top_words(
    spark: SparkSession,
    titles: TextPath,
    output: TextPath,
    *,
    n: int = 10,
    delimiters: TextPath | None = None,
    stop_words: TextPath | None = None,
    replace: bool = False,
) -> None:
    """Find the most frequent words in the titles.

    Writes word<TAB>count lines, sorted by count descending.
    """
    check_output(spark, output, replace)
    rules = read_word_rules(spark, delimiters, stop_words)
    write_tsv(words.top_words(read_lines(spark, titles), n, rules), output, replace)


def top_word_stats(
    spark: SparkSession,
    titles: TextPath,
    output: TextPath,
    *,
    n: int = 10,
    delimiters: TextPath | None = None,
    stop_words: TextPath | None = None,
    replace: bool = False,
) -> None:
    """Compute summary statistics for the counts of the most frequent words.

    Writes label<TAB>value lines for Mean, Sum, Min, Max and Var, in that order.
    """
    check_output(spark, output, replace)
    rules = read_word_rules(spark, delimiters, stop_words)
    write_tsv(
        words.top_word_stats(read_lines(spark, titles), n, rules), output, replace
    )


def top_words_from_counts(
    spark: SparkSession,
    counts: TextPath,
    output: TextPath,
    *,
    n: int = 10,
    replace: bool = False,
) -> int:
    """Find the most frequent words in stored count files, without reprocessing the titles.

    Writes word<TAB>count lines, sorted by count descending, and returns the number of skipped lines.
    """
    check_output(spark, output, replace)
    counts_df = split_counts(read_lines(spark, counts)).withColumnRenamed("key", "word")
    is_malformed = col("cnt").isNull()
    observation = Observation()
    valid_df = counts_df.observe(
        observation, count_if(is_malformed).alias("lines")
    ).filter(~is_malformed)
    write_tsv(
        top_k(words.merge_word_counts(valid_df), n, "cnt", "word"), output, replace
    )
    return report_skipped(counts, observation, counts_df.filter(is_malformed).count)


def sorted_vocabulary(
    spark: SparkSession,
    titles: TextPath,
    output: TextPath,
    *,
    delimiters: TextPath | None = None,
    stop_words: TextPath | None = None,
    replace: bool = False,
) -> None:
    """Export the vocabulary as a globally sorted dictionary.

    Writes word<TAB>count files that are sorted by word when read in filename order.
    """
    check_output(spark, output, replace)
    rules = read_word_rules(spark, delimiters, stop_words)
    write_dictionary(
        words.word_count(read_lines(spark, titles), rules), output, replace
    )


def write_dictionary(
    counts: DataFrame, output: TextPath, replace: bool = False
) -> None:
    """Write word counts globally sorted by word across all output files."""
    write_tsv(sort_by_key(counts, "word", across_files=True), output, replace)
