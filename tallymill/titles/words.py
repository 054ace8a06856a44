"""Word counts, the most frequent words and their statistics."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from tallymill.functions.words import (
    DEFAULT_DELIMITERS,
    DEFAULT_STOP_WORDS,
    tokens,
    trim_word,
)
from tallymill.operators.counting import count_by, integer_stats, unpivot_stats
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import top_k, top_k_per_group

MAX_INLINE_STOP_WORDS = 5_000

StopWords = Collection[str] | DataFrame


@dataclass(frozen=True)
class WordRules:
    """Tokenization settings: delimiter characters and stop words.

    Stop words are used as written and compared with lower-cased, trimmed words, so a capitalised
    or padded entry matches nothing.
    """

    delimiters: str = DEFAULT_DELIMITERS
    stop_words: StopWords = DEFAULT_STOP_WORDS

    @classmethod
    def from_lists(
        cls,
        delimiter_lines: DataFrame | None = None,
        stop_words: DataFrame | None = None,
    ) -> "WordRules":
        """Build rules from optional DataFrames of delimiters (``line``) and stop words (``word``).

        A short stop list is inlined in the query plan; a long one stays a DataFrame and is joined.
        """
        kwargs = {}
        if delimiter_lines is not None:
            # Safe to collect: the number of distinct characters is bounded by Unicode, not file size.
            characters = explode(regexp_extract_all("line", lit("(?s)."), 0)).alias(
                "char"
            )
            distinct_chars = (
                delimiter_lines.select(characters).agg(collect_set("char")).first()[0]
            )
            kwargs["delimiters"] = "".join(sorted(distinct_chars))
        if stop_words is not None:
            stop_list = stop_words.select("word").filter(col("word").isNotNull())
            head = stop_list.take(MAX_INLINE_STOP_WORDS + 1)
            can_inline = len(head) <= MAX_INLINE_STOP_WORDS
            kwargs["stop_words"] = (
                frozenset(row.word for row in head) if can_inline else stop_list
            )
        return cls(**kwargs)


DEFAULT_RULES = WordRules()


def tokenize(lines: DataFrame, delimiters: str = DEFAULT_DELIMITERS) -> DataFrame:
    """Explode each ``line`` into one lower-cased ``word`` per token, keeping the other columns."""
    exploded = lines.withColumn("word", explode(tokens(col("line"), delimiters)))
    return exploded.withColumn("word", lower("word")).drop("line")


def drop_stop_words(
    words: DataFrame, stop_words: StopWords = DEFAULT_STOP_WORDS
) -> DataFrame:
    """Drop rows whose trimmed ``word`` is a stop word. The remaining words stay untrimmed."""
    if not isinstance(stop_words, DataFrame):
        return words.filter(_is_not_stop_word(stop_words))
    keyed = words.withColumn("_entry", trim_word(col("word")))
    stop_list = stop_words.select(col("word").alias("_entry")).distinct()
    if words.isStreaming:
        return keyed.join(stop_list, "_entry", "left_anti").drop("_entry")
    return join_lookup(keyed, stop_list, "_entry", "left_anti").drop("_entry")


def extract_words(lines: DataFrame, rules: WordRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per word occurrence, excluding stop words."""
    return drop_stop_words(tokenize(lines, rules.delimiters), rules.stop_words)


def distinct_title_words(
    titles: DataFrame, rules: WordRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`extract_words`, but deduplicate the words of each title without a shuffle."""
    distinct_tokens = array_distinct(
        transform(tokens(col("line"), rules.delimiters), lower)
    )
    words = titles.withColumn("word", explode(distinct_tokens)).drop("line")
    return drop_stop_words(words, rules.stop_words)


def word_count(lines: DataFrame, rules: WordRules = DEFAULT_RULES) -> DataFrame:
    """Return the number of occurrences of each word, as ``word, cnt``."""
    return _count_filtered_words(lines, rules)


def top_words(
    lines: DataFrame, n: int = 10, rules: WordRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``word, cnt`` for the ``n`` most frequent words, breaking ties by word descending."""
    return top_k(word_count(lines, rules), n, "cnt", "word")


def top_word_stats(
    lines: DataFrame, n: int = 10, rules: WordRules = DEFAULT_RULES
) -> DataFrame:
    """Return the integer Mean, Sum, Min, Max and Var of the top ``n`` word counts, as ``stat, value``."""
    return unpivot_stats(integer_stats(top_words(lines, n, rules), "cnt"))


def top_words_by(
    lines: DataFrame, group_col: str, n: int = 10, rules: WordRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``n`` most frequent words per group, as ``<group_col>, word, cnt, place``."""
    return top_k_per_group(
        _count_filtered_words(lines, rules, group_col), group_col, n, "cnt", "word"
    )


def merge_word_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one ``word, cnt`` row per word."""
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _is_not_stop_word(stop_words: Collection[str]) -> Column:
    return ~trim_word(col("word")).isin(sorted(stop_words))


def _count_filtered_words(
    lines: DataFrame, rules: WordRules, *group_cols: str
) -> DataFrame:
    """Count words, then drop stop words, which avoids a stop list lookup for every occurrence."""
    counts = count_by(
        tokenize(lines.select(*group_cols, "line"), rules.delimiters),
        *group_cols,
        "word",
    )
    if isinstance(rules.stop_words, DataFrame):
        return drop_stop_words(counts, rules.stop_words)
    # cnt is never zero, but referencing it keeps Catalyst from pushing the filter below the aggregate.
    return counts.filter(_is_not_stop_word(rules.stop_words) | (col("cnt") == 0))
