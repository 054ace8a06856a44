"""Streaming jobs over the visitor log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.operators.counting import count_by
from tallymill.operators.ranking import top_k
from tallymill.operators.sampling import DEFAULT_SEED, ticket
from tallymill.sources.batch_table import BatchTable, quarantine
from tallymill.sources.scratch import materialize
from tallymill.streaming.base import StreamJob
from tallymill.visits.records import (
    TYPED_VISIT_SCHEMA,
    line_digest,
    rejected_visit_lines,
    select_visits,
    typed_visits,
)
from tallymill.visits.reports import SPAN_SCHEMA, pair_counts, line_without_spaces
from tallymill.visits.returns import join_episodes, single_visit_episodes
from tallymill.visits.traffic import hourly_visits


class VisitLoadStream(StreamJob):
    """Append deduplicated valid lines to a typed table, and quarantine invalid rows.

    The streaming state holds a running count per line digest. A line is new if all its occurrences
    are in the current batch. Only totals above one are emitted, as any other line must be new.
    Unlike streaming ``dropDuplicates``, counting aggregates duplicates before the shuffle, so a
    heavily repeated line does not cause task skew.
    """

    source = "visit_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._visits = BatchTable(
            spark, f"{store}/visits", f"line string, {TYPED_VISIT_SCHEMA}"
        )
        self.quarantine = quarantine(spark, store, self.source)

    def transform(self, lines: DataFrame) -> DataFrame:
        digest_counts = count_by(select_visits(lines, line_digest()), "digest")
        return lines.unionByName(
            digest_counts.filter("cnt > 1"), allowMissingColumns=True
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        batch_df = materialize(batch_df)
        lines = batch_df.filter("digest IS NULL")
        totals = batch_df.select("digest", col("cnt").alias("total"))
        self.quarantine.add(batch_id, rejected_visit_lines(lines))
        line_counts = (
            count_by(lines, "line")
            .select("*", line_digest())
            .join(totals, "digest", "left")
        )
        new_lines = line_counts.filter("total IS NULL OR total = cnt")
        return self._visits.add(batch_id, typed_visits(new_lines, "line"))

    def result(self) -> DataFrame:
        return self._visits.read()


class VisitSampleStream(StreamJob):
    """Publish a fixed-size uniform sample of all valid records seen so far after every batch.

    The sample holds the records with the smallest sampling keys, so it is independent of arrival order.
    """

    source = "visit_lines"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        *,
        size: int = 500,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, store)
        self._size, self._seed = size, seed
        self._sample = BatchTable(
            spark, f"{store}/sample", "line_no bigint, line string"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return select_visits(lines, "line_no", line_without_spaces())

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        candidates = (
            self.result()
            .unionByName(batch_df)
            .orderBy(ticket(self._seed, "line_no"), "line_no")
        )
        return self._sample.publish(batch_id, candidates.limit(self._size))

    def result(self) -> DataFrame:
        return self._sample.read()


class TopVisitorPairsStream(StreamJob):
    """Publish the most frequent visitor and visitee pairs after every batch.

    Counts only increase, so the new top ``n`` is drawn from the previous top ``n`` and the pairs
    updated in this batch.
    """

    source = "visit_lines"
    formats = ("parquet", "text")
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str, *, n: int = 10):
        super().__init__(spark, store)
        self._n = n
        self._leaders = BatchTable(
            spark, f"{store}/top_pairs", "pair string, cnt bigint"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return pair_counts(typed_visits(lines))

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        candidates = self.result().unionByName(top_k(batch_df, self._n, "cnt", "pair"))
        latest_counts = candidates.groupBy("pair").agg(F.max("cnt").alias("cnt"))
        return self._leaders.publish(
            batch_id, top_k(latest_counts, self._n, "cnt", "pair")
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


class HourlyVisitsStream(StreamJob):
    """Maintain visit counts per desk and hour, updating past hours when records arrive late."""

    source = "visit_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        count_cols = ("visits", "cancelled_visits", "late_visits")
        self._hours = BatchTable(
            spark,
            f"{store}/hours",
            "desk string, hour_start timestamp_ntz, "
            + ", ".join(f"{c} bigint" for c in count_cols),
            lambda df: df.groupBy("desk", "hour_start").agg(
                *(F.max(c).alias(c) for c in count_cols)
            ),
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return hourly_visits(lines)

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._hours.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._hours.read()


class VisitorEpisodesStream(StreamJob):
    """Incrementally sessionize each visitor's visits into episodes, regardless of arrival order.

    Spark's session windows close an episode once the watermark passes it. Here a visit may arrive
    arbitrarily late and merge two stored episodes, so the stored episodes serve as the state.
    """

    source = "visit_lines"
    formats = ("parquet", "text")

    def __init__(self, spark: SparkSession, store: str, *, gap_hours: int = 72):
        super().__init__(spark, store)
        merge_fn = partial(join_episodes, gap_hours=gap_hours)
        self._episodes = BatchTable(spark, f"{store}/episodes", SPAN_SCHEMA, merge_fn)

    def transform(self, lines: DataFrame) -> DataFrame:
        return single_visit_episodes(lines)

    def save(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._episodes.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._episodes.read()
