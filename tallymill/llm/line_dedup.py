"""Deduplicate lines across documents using an index that supports incremental inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Keys that meet
the length and document frequency thresholds are *duplicates*: their lines are removed from every
document except the owner, the one with the largest ``doc_id``. Keys are stored as 128-bit BLAKE2 digests.
"""

import json
from collections import defaultdict
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.cuckoo import CuckooFilter
from tallymill.llm.rows import join_decisions, row_key, temp_column_name
from tallymill.llm.text import coalesce_empty, apply_text_udf
from tallymill.operators.joins import join_lookup
from tallymill.session import shuffle_partitions
from tallymill.sources.files import Location, output_folder
from tallymill.sources.scratch import materialize, row_count

MAX_KEYS_PER_SHARD = 1_000_000
MAX_PROBES_PER_LANE = 500_000

_FILTERS = "shard int, slots binary"
_TABLES = {
    "references": "key binary, doc_id bigint",
    "counts": "key binary, documents bigint, owner bigint",
    "filters": _FILTERS,
}


@dataclass(frozen=True)
class LineRule:
    """Duplicate thresholds: at least ``min_length`` code points, in at least ``min_documents`` documents."""

    min_length: int = 40
    min_documents: int = 5


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a corpus. Inserting or deleting documents returns a new index.

    ``references`` maps keys to documents, and ``counts`` holds each key's document frequency and
    owner. ``filters`` has one cuckoo filter of duplicate keys per shard. The filters prune most
    lines before the join with the counts; the counts determine when a key is added to or removed
    from its filter, and are used to rebuild a filter that overflows. Text is never modified in place,
    so applying the index after a deletion restores lines that are no longer duplicates. The shard count
    doubles whenever the average exceeds ``MAX_KEYS_PER_SHARD`` keys, keeping each filter to a few megabytes.

    Every row counts as a document, including duplicate rows, and all rows with the owner's id keep
    the line. Rows with a null id own a key only if no other row contains it.
    """

    rule: LineRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: LineRule = LineRule(), shards: int | None = None
    ) -> "LineIndex":
        """Create an empty index, with one shard per shuffle partition by default."""
        tables = {
            name: spark.createDataFrame([], ddl).limit(0)
            for name, ddl in _TABLES.items()
        }
        return cls(rule, shards or shuffle_partitions(spark), **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = json.loads((Location(spark, path) / "settings.json").read_text())
        tables = {
            name: spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLES.items()
        }
        return cls(LineRule(**settings["rule"]), settings["shards"], **tables)

    def save(self, path: str) -> None:
        """Write the index to a new folder. Settings are written last, so a partial write cannot be loaded."""
        spark = self.counts.sparkSession
        with output_folder(spark, path) as folder:
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{folder}/{name}")
            settings = json.dumps({"rule": asdict(self.rule), "shards": self.shards})
            (Location(spark, folder) / "settings.json").create_text(settings)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` added, without rereading previously indexed documents."""
        return self._insert(self._lines(docs))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index as if the documents listed in column ``doc_id`` had never been inserted."""
        deleted_ids = materialize(
            doc_ids.select(col("doc_id").alias("leaving")).distinct()
        )
        join_condition = col("doc_id").eqNullSafe(col("leaving"))
        affected_keys = materialize(
            self.references.join(deleted_ids, join_condition, "left_semi")
            .select("key")
            .distinct()
        )
        references = materialize(
            self.references.join(deleted_ids, join_condition, "left_anti")
        )
        updated_counts = _count(
            join_lookup(references, affected_keys, "key", "left_semi")
        )
        changes = affected_keys.join(
            updated_counts.toDF("key", "remaining", "heir"), "key", "left"
        )
        counts = self.counts.join(
            changes.fillna({"remaining": 0}), "key", "left"
        ).selectExpr(
            "key",
            "coalesce(remaining, documents) AS documents",
            "if(remaining IS NULL, owner, heir) AS owner",
            "documents AS before",
        )
        return self._advance(references, counts)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text`` and add the ``n_lines`` and ``n_dropped`` columns."""
        return self._apply(docs, self._lines(docs))

    def absorb(self, docs: DataFrame) -> tuple["LineIndex", DataFrame]:
        """Insert a batch and apply the new index to it, hashing its lines only once."""
        lines = self._lines(docs)
        index = self._insert(lines)
        return index, index._apply(docs, lines)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Materialize ``row, key, line_nos`` for each document's keys that meet the minimum length."""
        extract_keys = partial(_line_keys, min_length=self.rule.min_length)
        keys = apply_text_udf(
            extract_keys,
            "array<struct<key: binary, line_nos: array<int>>>",
            coalesce_empty(),
        )
        keys_by_doc = docs.select(row_key().alias("row"), keys.alias("keys"))
        return materialize(keys_by_doc.select("row", inline("keys")))

    def _insert(self, lines: DataFrame) -> "LineIndex":
        new_references = lines.select(
            "key", col("row.doc_id").cast("bigint").alias("doc_id")
        )
        counts = (
            self.counts.withColumn("before", col("documents"))
            .union(new_references.selectExpr("key", "1L", "doc_id", "0L"))
            .groupBy("key")
            .agg(
                F.sum("documents").alias("documents"),
                F.max("owner").alias("owner"),
                F.sum("before").alias("before"),
            )
        )
        return self._advance(self.references.union(new_references), counts)

    def _advance(self, references: DataFrame, counts: DataFrame) -> "LineIndex":
        """Materialize the new counts and update the filters for keys that crossed the threshold."""
        counts = materialize(counts)
        is_duplicate, was_duplicate = (
            col(name) >= self.rule.min_documents for name in ("documents", "before")
        )
        num_keys = counts.filter(is_duplicate).count()
        shards = self.shards
        while num_keys > shards * MAX_KEYS_PER_SHARD:
            shards *= 2
        members = counts.filter(is_duplicate).select(*_shard_and_hash(shards))
        if shards != self.shards or self.filters.isEmpty():
            filters = _build_sharded_filters(members)
        else:
            crossed = counts.filter(is_duplicate != was_duplicate).select(
                *_shard_and_hash(shards), is_duplicate.alias("enters")
            )
            filters = _update_sharded_filters(self.filters, crossed, members)
        nonzero_counts = counts.filter("documents > 0").drop("before")
        return LineIndex(
            self.rule, shards, references, nonzero_counts, materialize(filters)
        )

    def _apply(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        duplicate_keys = self.counts.filter(
            col("documents") >= self.rule.min_documents
        ).select("key", "owner")
        duplicate_lines = join_lookup(self._probe(lines), duplicate_keys, "key").filter(
            "NOT row.doc_id <=> owner"
        )
        lines_to_drop = duplicate_lines.groupBy("row").agg(
            flatten(collect_set("line_nos")).alias("line_nos")
        )
        dropped_col = temp_column_name()
        lines_col = temp_column_name()
        joined = join_decisions(
            docs, row_key(), lines_to_drop, dropped_col, "left"
        ).withColumn(lines_col, split(coalesce_empty(), "\n"))
        retained_line_nos = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        deduped_text = array_join(
            transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
        )
        output_columns = {
            "text": when(isnull(dropped_col), col("text")).otherwise(deduped_text),
            "n_lines": size(lines_col).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
        }
        return joined.withColumns(output_columns).drop(dropped_col, lines_col)

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the candidate duplicates: lines whose keys match their shard's cuckoo filter.

        To avoid skew, hot shards are salted (column ``lane``) and their filters replicated per salt, so
        a line that appears in every document is spread over all tasks.
        """
        target_bucket_size = row_count(lines) // (
            2 * shuffle_partitions(lines.sparkSession)
        )
        bucket_size = min(max(target_bucket_size, 1), MAX_PROBES_PER_LANE)
        probes = lines.select("*", *_shard_and_hash(self.shards))
        salt_counts = materialize(
            probes.groupBy("shard").agg(ceil(count("*") / bucket_size).alias("lanes"))
        )
        salt = pmod(xxhash64("row", spark_partition_id()), "lanes")
        probes = (
            join_lookup(probes, salt_counts, "shard", keys_from=probes)
            .withColumn("lane", salt)
            .drop("lanes")
        )
        replicated_filters = self.filters.join(salt_counts, "shard").selectExpr(
            "shard", "slots", "explode(sequence(0L, lanes - 1)) AS lane"
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicated_filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filter, lines.schema)


def dedup_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Deduplicate lines across ``docs`` and add the ``n_lines`` and ``n_dropped`` columns.

    Null or empty text counts as one empty line. Text with no lines removed is unchanged, including null;
    text with all lines removed becomes empty. See :class:`LineIndex` for null and duplicate ids.
    """
    return LineIndex.empty(docs.sparkSession, rule).absorb(docs)[1]


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Run :func:`dedup_lines` and return only the input columns. Only ``text`` is modified."""
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return dedup_lines(docs.toDF(*aliases), rule).select(*aliases).toDF(*docs.columns)


def _shard_and_hash(shards: int) -> tuple[Column, Column]:
    shard = pmod(xxhash64(lit("shard"), "key"), lit(shards)).cast("int")
    return shard.alias("shard"), xxhash64("key").alias("hash")


def _build_sharded_filters(members: DataFrame) -> DataFrame:
    return members.groupBy("shard").applyInArrow(_build_filter, _FILTERS)


def _update_sharded_filters(
    filters: DataFrame, crossed: DataFrame, members: DataFrame
) -> DataFrame:
    """Add or remove the ``crossed`` keys, rebuilding any filter that overflows from ``members``."""
    by_shard = crossed.groupBy("shard").cogroup(filters.groupBy("shard"))
    updated = materialize(by_shard.applyInArrow(_update_filter, _FILTERS))
    overflowed = updated.filter("slots IS NULL").select("shard")
    rebuilt = _build_sharded_filters(
        join_lookup(members, overflowed, "shard", "left_semi", keys_from=members)
    )
    return updated.filter("slots IS NOT NULL").union(rebuilt)


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("documents"), F.max("doc_id").alias("owner")
    )


def _line_keys(text: bytes, min_length: int) -> list[tuple[bytes, list[int]]]:
    line_nos_by_key = defaultdict(list)
    for line_no, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        # A UTF-8 code point takes at most four bytes, so long keys can skip decoding.
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            line_nos_by_key[blake2b(key, digest_size=16).digest()].append(line_no)
    return list(line_nos_by_key.items())


def _filter_row(rows: pa.Table, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": rows["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _build_filter(members: pa.Table) -> pa.Table:
    return _filter_row(
        members, CuckooFilter.holding(members["hash"].to_numpy()).to_bytes()
    )


def _update_filter(crossed: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the shard's updated filter row, with null ``slots`` if it must be built from the counts."""
    if not stored.num_rows:
        return _filter_row(crossed, None)
    cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
    hashes = crossed["hash"].to_numpy()
    is_insert = crossed["enters"].to_numpy()
    cuckoo_filter.remove(hashes[~is_insert])
    return _filter_row(
        stored,
        cuckoo_filter.to_bytes() if cuckoo_filter.add(hashes[is_insert]) else None,
    )


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    lines = probes.select(["row", "key", "line_nos"])
    if not stored.num_rows:
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(probes["hash"].to_numpy())
    )
