"""Vocabulary statistics for choosing frequency thresholds and stop words."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    lower,
    spark_partition_id,
    transform,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.functions.words import tokens, trim_word
from tallymill.operators.counting import count_by, integer_stats
from tallymill.operators.ranking import count_histogram, number_rows
from tallymill.sources.scratch import materialize
from tallymill.titles.words import DEFAULT_RULES, WordRules, extract_words

_TASKS_PER_SKETCH = 256


def vocabulary_stats(counts: DataFrame) -> DataFrame:
    """Return ``words, total, mean_cnt, min_cnt, max_cnt, var_cnt`` over all word counts, as integers."""
    return integer_stats(counts, "cnt").selectExpr(
        "Count AS words",
        "Sum AS total",
        "Mean AS mean_cnt",
        "Min AS min_cnt",
        "Max AS max_cnt",
        "Var AS var_cnt",
    )


def number_words(counts: DataFrame) -> DataFrame:
    """Return ``word, word_no, cnt``, numbered consecutively from 1 in code point order."""
    return number_rows(counts, ["word"], name="word_no").select(
        "word", "word_no", "cnt"
    )


def word_coverage(counts: DataFrame) -> DataFrame:
    """Return ``cnt, words, words_at_least, coverage`` for each distinct word count.

    ``coverage`` is the fraction of all occurrences that remains when rarer words are dropped.
    """
    occurrences = F.sum(col("cnt") * col("equal"))
    cumulative_window = Window.orderBy(desc("cnt"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_histogram(counts, "cnt").select(
        "cnt",
        col("equal").alias("words"),
        col("at_least").alias("words_at_least"),
        (occurrences.over(cumulative_window) / occurrences.over(total_window)).alias(
            "coverage"
        ),
    )


def stop_word_review(
    titles: DataFrame, delimiters: str, stop_words: DataFrame, one_in_n: int = 1_000
) -> DataFrame:
    """Return ``word, titles, listed`` for all stop words and words found in at least 1 / ``one_in_n`` of titles.

    An unlisted word is a stop word candidate; a listed word with 0 titles never matches.
    """
    normalized = transform(
        tokens(col("line"), delimiters), lambda token: trim_word(lower(token))
    )
    words = titles.select(explode(array_distinct(normalized)).alias("word")).filter(
        "word != ''"
    )
    stop_list = (
        stop_words.select("word").dropna().distinct().withColumn("entry", lit(True))
    )
    is_frequent = col("titles") * one_in_n >= titles.select(count("*")).scalar()
    return (
        count_by(words, "word", name="titles")
        .join(stop_list, "word", "full")
        .select(
            "word", coalesce_zero("titles"), col("entry").isNotNull().alias("listed")
        )
        .filter(col("listed") | is_frequent)
    )


def approx_frequent_words(
    lines: DataFrame, rules: WordRules = DEFAULT_RULES, support: float = 0.001
) -> DataFrame:
    """Return ``word, est_cnt`` for frequent words, estimated with fixed-size sketches.

    Each group of input partitions builds one frequent-items sketch, and their counts are summed.
    With 20 / ``support`` counters, the error is less than ``support`` / 4 times the total number of
    occurrences. Every word with a relative frequency of at least ``support`` is therefore reported,
    and none below ``support`` / 2.
    """
    num_counters = lit(math.ceil(20 / support))
    sketches = materialize(
        extract_words(lines.select("line"), rules)
        .withColumn("run", floor(spark_partition_id() / _TASKS_PER_SKETCH))
        .groupBy("run")
        .agg(
            count("*").alias("occurrences"),
            call_function(
                "approx_top_k", col("word"), num_counters, num_counters
            ).alias("entries"),
        )
    )
    total = sketches.select(F.sum("occurrences")).scalar()
    return (
        sketches.select(inline("entries").alias("word", "cnt"))
        .groupBy("word")
        .agg(F.sum("cnt").alias("est_cnt"))
        .filter(col("est_cnt") >= 0.75 * support * total)
    )
