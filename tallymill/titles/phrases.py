"""Frequent bigrams in page titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lead,
    lower,
    posexplode,
    size,
    transform,
)

from tallymill.functions.words import tokens, trim_word
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize
from tallymill.titles.words import DEFAULT_RULES, WordRules, drop_stop_words


def extract_bigrams(titles: DataFrame, rules: WordRules = DEFAULT_RULES) -> DataFrame:
    """Return ``first_word, second_word`` for each pair of consecutive words in a title.

    Stop words are removed first, so a bigram can span them. A shuffle is needed only when the stop
    list must be joined; otherwise each title's bigrams are built within its row.
    """
    token_array = tokens(col("line"), rules.delimiters)
    if isinstance(rules.stop_words, DataFrame):
        exploded = titles.select(
            "page_id", posexplode(token_array).alias("place", "word")
        )
        filtered = drop_stop_words(
            exploded.withColumn("word", lower("word")), rules.stop_words
        )
        bigrams = filtered.select(
            "word", lead("word").over(Window.partitionBy("page_id").orderBy("place"))
        )
    else:
        stop_words = sorted(rules.stop_words)
        filtered = F.filter(
            transform(token_array, lower),
            lambda word: ~trim_word(word).isin(stop_words),
        )
        next_words = F.slice("words", 2, size("words"))
        bigrams = titles.select(filtered.alias("words")).select(
            inline(arrays_zip("words", next_words))
        )
    return bigrams.toDF("first_word", "second_word").filter(
        col("second_word").isNotNull()
    )


def title_phrases(
    titles: DataFrame, rules: WordRules = DEFAULT_RULES, min_count: int = 5
) -> DataFrame:
    """Return ``first_word, second_word, cnt, lift`` for bigrams that occur at least ``min_count`` times.

    ``lift`` is the ratio of the observed count to the count expected if the first and second words
    were independent.
    """
    counts = materialize(
        count_by(extract_bigrams(titles, rules), "first_word", "second_word")
    )
    phrases = counts.filter(col("cnt") >= min_count)
    for word_col in ("first_word", "second_word"):
        word_totals = counts.groupBy(word_col).agg(
            F.sum("cnt").cast("double").alias(f"{word_col}_cnt")
        )
        phrases = join_lookup(
            phrases, word_totals.filter(col(f"{word_col}_cnt") >= min_count), word_col
        )
    total = counts.select(F.sum("cnt").cast("double")).scalar()
    lift = col("cnt") * total / (col("first_word_cnt") * col("second_word_cnt"))
    return phrases.select("first_word", "second_word", "cnt", lift.alias("lift"))
