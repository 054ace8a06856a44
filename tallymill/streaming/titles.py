"""Streaming jobs for page titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.batch_table import BatchTable
from tallymill.streaming.base import StreamJob
from tallymill.titles.words import WordRules, word_count


class WordCountStream(StreamJob):
    """Maintain a running count for each word.

    Each batch upserts only the words whose counts changed.
    """

    source = "title_lines"
    formats = ("parquet", "text")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        *,
        delimiter_lines: DataFrame | None = None,
        stop_words: DataFrame | None = None,
    ):
        super().__init__(spark, store)
        self._rules = WordRules.from_lists(delimiter_lines, stop_words)
        self._counts = BatchTable(
            spark, f"{store}/counts", "word string, cnt bigint", _latest_counts
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return word_count(lines, self._rules)

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._counts.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._counts.read()


def _latest_counts(counts: DataFrame) -> DataFrame:
    """Return each word's latest count, which is its maximum because running counts never decrease."""
    return counts.groupBy("word").agg(F.max("cnt").alias("cnt"))
