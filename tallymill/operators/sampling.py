"""Reproducible random sampling with an exact sample size.

Each row gets a sample key (``ticket``), a seeded hash of its identity, and the rows with the
smallest keys are selected. The sample is therefore independent of row order and partitioning, and
stable across task retries. The cutoff is computed from histograms of the keys alone, and a further
scan filters the rows. The rows are neither shuffled nor materialized, so the input must return the
same rows each time it is read.
"""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup, repartition_by_keys
from tallymill.operators.screening import BloomFilter
from tallymill.sources.scratch import materialize

DEFAULT_SEED = 42

COPIES_PER_CHUNK = 65_536
MAX_ROWS_AT_CUT = 50_000
_TICKET_BITS = 63
_HISTOGRAM_BITS = 10
_GROUP_HISTOGRAM_BITS = 16


def validate_percentage(percentage: int) -> None:
    """Raise ``ValueError`` unless ``percentage`` is an integer from 0 to 100."""
    if not isinstance(percentage, int) or not 0 <= percentage <= 100:
        raise ValueError(
            f"percentage must be a whole number from 0 to 100, not {percentage!r}"
        )


def ticket(seed: int, *id_cols: str | Column) -> Column:
    """Return a row's sample key: a non-negative hash of the seed and its identifying columns."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *id_cols), 1)


def sample_exact(
    rows: DataFrame,
    percentage: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = None,
    digest_col: str | None = None,
) -> DataFrame:
    """Uniformly sample exactly ``floor(n * percentage / 100)`` of ``n`` rows.

    ``id_col`` names a unique column. If it is omitted, a row is identified by its content and its
    index among its duplicates. Content hashes are then counted, and only suspected duplicates are
    shuffled. ``digest_col`` names a column to hash instead of the full row, so that different
    projections of the same records yield the same sample.
    """
    validate_percentage(percentage)
    if percentage == 100:
        return rows
    if id_col:
        keyed = rows.withColumn("_ticket", ticket(seed, id_col))
        sample_keys = materialize(keyed.select("_ticket"))
    else:
        keyed, sample_keys = _assign_sample_keys_by_content(
            rows, [digest_col] if digest_col else rows.columns, seed
        )
    cutoff, num_ties = _find_cutoff(sample_keys, percentage)
    sampled_ties = (
        keyed.filter(col("_ticket") == cutoff).orderBy(*rows.columns).limit(num_ties)
    )
    return (
        keyed.filter(col("_ticket") < cutoff).union(sampled_ties).select(*rows.columns)
    )


def sample_exact_by(
    rows: DataFrame, by: str, percentage: int, id_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a stratified sample of exactly ``floor(n * percentage / 100)`` of each group's ``n`` rows.

    Each group's sample keys are counted in 65,536 buckets, and only the bucket that contains its
    cutoff is sorted.
    """
    validate_percentage(percentage)
    if percentage == 100:
        return rows
    keyed = rows.select(
        "*", struct(by).alias("_group"), ticket(seed, id_col).alias("_ticket")
    )
    sample_keys = materialize(keyed.select("_group", "_ticket", id_col))
    bucket = shiftright("_ticket", _TICKET_BITS - _GROUP_HISTOGRAM_BITS)
    group_window = Window.partitionBy("_group")
    cutoff_buckets = (
        count_by(sample_keys, "_group", bucket.alias("_cut"), name="size")
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("_cut")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn("_wanted", expr(f"total * {percentage} div 100 - before"))
        .filter("_wanted >= 0 AND _wanted < size")
    )
    with_cutoff_bucket = join_lookup(
        sample_keys, cutoff_buckets.select("_group", "_cut", "_wanted"), "_group"
    )
    sort_key = struct("_ticket", id_col)
    cutoffs = (
        with_cutoff_bucket.filter(bucket == col("_cut"))
        .withColumn("_place", row_number().over(group_window.orderBy(sort_key)))
        .filter("_place = _wanted + 1")
        .select("_group", sort_key.alias("_first_left"))
    )
    with_cutoff = join_lookup(keyed, cutoffs, "_group", keys_from=sample_keys)
    return with_cutoff.filter(sort_key < col("_first_left")).select(*rows.columns)


def with_sample_keys(
    rows: DataFrame, digest_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a content-based sample key column, ``ticket``, that differs between duplicate rows."""
    return _assign_sample_keys_by_content(rows, [digest_col], seed)[
        0
    ].withColumnRenamed("_ticket", "ticket")


def _assign_sample_keys_by_content(
    rows: DataFrame, content_cols: list[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_ticket`` sample key, and the keys alone read from materialized tables."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    hashed = rows.withColumn(
        "_content", xxhash64(*content_cols, *(isnull(name) for name in content_cols))
    )
    hash_counts = materialize(count_by(hashed, "_content"))
    duplicate_filter = BloomFilter(hash_counts.filter("cnt > 1"), "_content")
    flagged = duplicate_filter.flag(hashed, "_repeated")
    duplicates = _number_duplicates(flagged.filter("_repeated").select(*hashed.columns))

    def assign_keys(df: DataFrame, columns: list[str]) -> DataFrame:
        unique_rows = df.filter("NOT _repeated").withColumn(
            "_copy", lit(0).cast("bigint")
        )
        output_cols = [*columns, ticket(seed, "_content", "_copy").alias("_ticket")]
        return unique_rows.select(*output_cols).union(duplicates.select(*output_cols))

    return assign_keys(flagged, rows.columns), assign_keys(
        duplicate_filter.flag(hash_counts, "_repeated"), []
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``_copy`` index that distinguishes duplicate rows.

    Duplicates are counted and then re-expanded in chunks distributed across tasks, so a heavily
    duplicated row does not skew a single task.
    """
    row_counts = materialize(count_by(rows, *rows.columns, name="_copies"))
    chunk_size = lit(COPIES_PER_CHUNK).cast("bigint")
    chunk_starts = explode(sequence(chunk_size, col("_copies") - 1, chunk_size))
    extra_chunks = row_counts.filter(col("_copies") > chunk_size).withColumn(
        "_first", chunk_starts
    )
    chunks = row_counts.withColumn("_first", lit(0)).union(
        repartition_by_keys(extra_chunks, "_content", "_first")
    )
    chunk_end = least(col("_first") + chunk_size, col("_copies")) - 1
    return chunks.withColumn("_copy", explode(sequence("_first", chunk_end)))


def _find_cutoff(sample_keys: DataFrame, percentage: int) -> tuple[int, int]:
    """Return the sample key of the first excluded row and the number of sampled rows tied with it.

    Each pass collects a histogram of at most 1,024 counts and narrows the range to one bucket, so
    three passes are enough for 50 trillion rows.
    """
    lower_bound = 0
    bits = _TICKET_BITS
    remaining = None
    while True:
        in_range = sample_keys.filter(
            col("_ticket").between(lower_bound, lower_bound + (1 << bits) - 1)
        )
        bits = max(bits - _HISTOGRAM_BITS, 0)
        histogram = sorted(count_by(in_range, shiftright("_ticket", bits)).collect())
        if remaining is None:
            remaining = (
                sum(bucket_size for _, bucket_size in histogram) * percentage // 100
            )
        bucket_size = 0
        for bucket, bucket_size in histogram:
            lower_bound = bucket << bits
            if remaining < bucket_size:
                break
            remaining -= bucket_size
        if bits == 0 or bucket_size == 0:
            return lower_bound, remaining
        if bucket_size <= MAX_ROWS_AT_CUT:
            cutoff_bucket = sample_keys.filter(
                col("_ticket").between(lower_bound, lower_bound + (1 << bits) - 1)
            )
            sorted_keys = sorted(value for (value,) in cutoff_bucket.collect())
            return sorted_keys[remaining], remaining - bisect_left(
                sorted_keys, sorted_keys[remaining]
            )
