"""Base class for streaming jobs: file ingestion, restart recovery and result storage."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.scratch import short_lived
from tallymill.sources.tables import SCHEMAS


class StreamJob(ABC):
    """Incrementally update a result under ``store`` as files for table ``source`` arrive.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID, and the output
    tables skip IDs they have already committed. The checkpoint is also under ``store``, so it stays
    with the output. No job sets a watermark, because late records must never be dropped. Jobs that
    only need the ``line`` column also accept plain text files.
    """

    source: str
    output_mode = "append"
    formats: tuple[str, ...] = ("parquet",)

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    def transform(self, lines: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return lines

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch, evaluating ``batch_df`` once. Return False if already committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job is running."""

    def start(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        every: str | None = None,
        file_format: str = "parquet",
        max_file_age: str | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process only the available files if unset.

        Spark tracks the name of every file it has seen. To bound that memory, set ``max_file_age``, such
        as ``90d``: files that much older than the newest one are no longer tracked and are ignored.
        """
        if file_format not in self.formats:
            raise ValueError(f"{type(self).__name__} cannot read {file_format} files")
        schema = "line string" if file_format == "text" else SCHEMAS[self.source]
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxFileAge", max_file_age or "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.transform(reader.load(input_path, file_format))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._handle)
            .start()
        )

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(self.spark):
            if not self.save(batch_df, batch_id):
                # Force evaluation of a skipped batch, since Spark only updates its state store when it runs.
                batch_df.write.format("noop").mode("append").save()
