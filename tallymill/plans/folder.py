"""Access to a directory of Parquet tables in the input formats that the jobs expect."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx

from tallymill.links.adjacency import parse_adjacency
from tallymill.session import adopt_session, map_concurrently
from tallymill.sources.files import Location
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import read_table
from tallymill.sources.text import TextFolder, parse_list, write_lines
from tallymill.streaming.base import StreamJob
from tallymill.titles.words import WordRules

# Stored lines may contain line breaks, so exported lines end with a Unicode noncharacter and a newline.
_LINE_TERMINATOR = "\U0000ffff\n"

_NUM_BATCHES = 3
_ARRIVAL_ORDER = {
    "title_lines": "page_id",
    "link_lines": "line_no",
    "recrawl_lines": "fetch_id",
    "visit_lines": "unix_date(file_date)",
}


def text_output(spark: SparkSession, label: str) -> TextFolder:
    """Return an unused scratch ``TextFolder`` that supports lines with embedded line breaks."""
    return TextFolder(scratch_path(spark, label), _LINE_TERMINATOR)


class DataFolder:
    """Reader for the ``<name>.parquet`` tables in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = adopt_session(spark)
        self._path = path

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, f"{self._path}/{name}.parquet", name)

    @property
    def titles(self) -> DataFrame:
        return self.table("title_lines")

    @property
    def visit_lines(self) -> DataFrame:
        return self.table("visit_lines")

    @property
    def adjacency(self) -> DataFrame:
        return parse_adjacency(self.table("link_lines"))

    @property
    def league(self) -> DataFrame:
        return parse_list(self.table("league_lines"), "page", "bigint")

    @property
    def word_lists(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ("delimiter_lines", "stop_words")}

    def word_rules(self) -> WordRules:
        return WordRules.from_lists(**self.word_lists)

    def as_text(self, name: str) -> TextFolder:
        """Export a table's lines unchanged, in their original text file format."""
        folder = text_output(self._spark, name)
        df = self.table(name).withColumnRenamed("word", "line")
        # Every league line must be accounted for, so write nulls as blank lines.
        write_lines(df.fillna("") if name == "league_lines" else df, folder)
        return folder

    def as_texts(self, *names: str) -> list[TextFolder]:
        return map_concurrently(self._spark, self.as_text, names)

    def deliveries(self, name: str) -> dict[str, DataFrame]:
        """Split a table into consecutive batches in arrival order, keyed by batch name."""
        root = self._deliver(name)
        batch_dirs = (root / f"delivery={batch_id}" for batch_id in range(_NUM_BATCHES))
        existing_dirs = [
            batch_dir for batch_dir in batch_dirs if batch_dir.exists()
        ] or [root]
        return {
            batch_dir.name: read_table(self._spark, str(batch_dir), name)
            for batch_dir in existing_dirs
        }

    def replay(self, job_cls: type[StreamJob], **options) -> DataFrame:
        """Replay a streaming job's entire source table in micro-batches and return the job's result."""
        source_dir = self._deliver(job_cls.source)
        num_files = len(
            read_table(self._spark, str(source_dir), job_cls.source).inputFiles()
        )
        job = job_cls(self._spark, scratch_path(self._spark, "stream"), **options)
        return job.catch_up(str(source_dir), math.ceil(num_files / _NUM_BATCHES))

    def _deliver(self, name: str) -> Location:
        df = self.table(name)
        arrival_order = expr(_ARRIVAL_ORDER[name])
        quantiles = [i / _NUM_BATCHES for i in range(1, _NUM_BATCHES)]
        boundaries = (
            df.select(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
        )
        batch_id = sum(
            ((arrival_order > boundary).cast("int") for boundary in boundaries), lit(0)
        )
        path = scratch_path(self._spark, name)
        df.withColumn("delivery", batch_id).write.parquet(path, partitionBy="delivery")
        return Location(self._spark, path)
