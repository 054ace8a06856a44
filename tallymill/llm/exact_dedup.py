"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Detection never
shuffles the text, and only candidate duplicates are normalised and hashed in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallymill.llm.rows import (
    filter_and_deduplicate,
    row_key,
    temp_column_name,
    expand_struct,
)
from tallymill.llm.text import ascii_lower, coalesce_empty
from tallymill.operators.joins import join_lookup
from tallymill.operators.screening import BloomFilter
from tallymill.sources.scratch import materialize


def exact_duplicates(docs: DataFrame, prefix_length: int = 128) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id, group_size, kept`` added.

    The largest ``doc_id`` in each duplicate group is kept. Repeated rows all count towards
    ``group_size`` and get the same ``kept`` flag. A row with a null id is kept only if its group has
    no non-null id.
    """
    group_col, is_candidate_col, digest_col, summary_col = (
        temp_column_name() for _ in range(4)
    )
    bloom_filter = BloomFilter(
        candidate_duplicate_groups(docs, prefix_length).toDF(group_col), group_col
    )
    flagged = bloom_filter.flag(
        docs.withColumn(group_col, _blocking_key(prefix_length)), is_candidate_col
    )
    # A Bloom filter false positive only costs one extra hash and forms a singleton group.
    full_hash = when(
        col(is_candidate_col), unhex(sha2(ascii_lower(coalesce_empty()), 256))
    )
    hashed = materialize(
        flagged.withColumn(digest_col, full_hash).drop(
            "text", group_col, is_candidate_col
        )
    )

    candidates = hashed.filter(isnotnull(digest_col))
    group_summary = struct(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = candidates.groupBy(digest_col).agg(group_summary.alias(summary_col))
    singleton_summary = struct(
        col("doc_id").alias("keep_id"), lit(1).cast("bigint").alias("group_size")
    )
    annotated = join_lookup(
        candidates, groups, digest_col, keys_from=candidates
    ).unionByName(
        hashed.filter(isnull(digest_col)).withColumn(summary_col, singleton_summary)
    )
    annotated = expand_struct(annotated, col(summary_col)).drop(digest_col, summary_col)
    return annotated.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def drop_exact_duplicates(docs: DataFrame, prefix_length: int = 128) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    annotated = exact_duplicates(
        docs.select("doc_id", "text", row_key().alias("key")), prefix_length
    )
    return filter_and_deduplicate(docs, annotated.filter("kept"))


def candidate_duplicate_groups(docs: DataFrame, prefix_length: int) -> DataFrame:
    """Return each ``group``, a blocking key of length and prefix, shared by more than one text.

    Length and key are computed in one scan, since getting the length already requires reading the text.
    """
    keys = docs.select(
        octet_length(coalesce_empty()).alias("length"),
        _blocking_key(prefix_length).alias("group"),
    )
    keys = materialize(keys)
    shared_lengths = keys.groupBy("length").count().filter("count > 1").select("length")
    same_length = join_lookup(
        keys, shared_lengths, "length", "left_semi", keys_from=keys
    )
    return same_length.groupBy("group").count().filter("count > 1").select("group")


def _blocking_key(prefix_length: int) -> Column:
    return xxhash64(
        octet_length(coalesce_empty()),
        ascii_lower(substring(coalesce_empty(), 1, prefix_length)),
    )
