"""Input readers shared by several jobs."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.functions.expressions import parse_bigint
from tallymill.links.adjacency import parse_adjacency, rejected_link_lines
from tallymill.sources.text import TextPath, read_lines, read_list
from tallymill.titles.words import WordRules

log = logging.getLogger(__name__)


def read_word_rules(
    spark: SparkSession, delimiters: TextPath | None, stop_words: TextPath | None
) -> WordRules:
    """Read word rules from the delimiter and stop word files, each defaulting to its built-in list."""
    return WordRules.from_lists(
        read_lines(spark, delimiters) if delimiters else None,
        read_list(spark, stop_words, "word") if stop_words else None,
    )


def read_league_lines(spark: SparkSession, path: TextPath, strict: bool) -> DataFrame:
    """Read all lines of a league file. Log the number of invalid page ids, or raise if ``strict``."""
    lines = read_lines(spark, path)
    line = col("line")
    invalid_count, example = (
        lines.filter((line != "") & parse_bigint(line).isNull())
        .agg(count("*"), F.min(line))
        .first()
    )
    if invalid_count:
        message = (
            f"{invalid_count} lines of {path} hold no page id, such as {example!r}"
        )
        if strict:
            raise ValueError(message)
        log.warning(message)
    return lines


def report_skipped(
    path: TextPath, observation: Observation, recount: Callable[[], int]
) -> int:
    """Log and return the number of invalid lines observed by a completed job.

    Spark drops the observation when it prunes an empty stage, e.g. when every line is invalid.
    In that case, fall back to ``recount``.
    """
    try:
        skipped_count = observation.get["lines"]
    except (KeyError, Py4JJavaError):
        skipped_count = recount()
    if skipped_count:
        log.warning("skipped %d unusable lines of %s", skipped_count, path)
    return skipped_count


class LinkFiles:
    """Reader that parses a directory of link files into ``adjacency`` rows and counts skipped lines."""

    def __init__(self, spark: SparkSession, path: TextPath, strict: bool = False):
        self._path = path
        self._lines = read_lines(spark, path)
        self._skipped = Observation()
        self.adjacency = parse_adjacency(self._lines, strict, self._skipped)

    def report_skipped(self) -> int:
        """Log and return the number of skipped lines. Call after running an action on ``adjacency``."""
        return report_skipped(
            self._path, self._skipped, lambda: rejected_link_lines(self._lines).count()
        )
