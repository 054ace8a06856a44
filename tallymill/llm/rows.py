"""DataFrame helpers for sampling rows and joining narrow decision tables back to documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallymill.operators.joins import fits_broadcast
from tallymill.sources.scratch import materialize


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(*columns: str) -> Column:
    """Build a non-null key from ``doc_id`` and a content hash, since ids may be null or duplicated."""
    return struct("doc_id", xxhash64("text", *columns).alias("content"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash column ``ticket``, deduplicating on that column.

    Rows are downsampled first so that each task does not send a full ``max_rows`` rows to the limit.
    """
    modulus = max(1, df.count() // max(2 * max_rows, 1))
    downsampled = df.filter(pmod("ticket", lit(modulus)) == 0)
    return downsampled.dropDuplicates(["ticket"]).orderBy("ticket").limit(max_rows)


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` to ``df`` as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_expr)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join ``decisions`` (a unique key column and a value column) to ``docs``, adding ``output_col``.

    Uses a broadcast join to avoid shuffling the text if ``decisions`` is small enough. Otherwise a
    shuffle hash join shuffles it once, without sorting.
    """
    decisions = materialize(decisions)
    key_col = temp_column_name()
    strategy = "broadcast" if fits_broadcast(decisions) else "shuffle_hash"
    return docs.join(
        decisions.toDF(key_col, output_col).hint(strategy),
        join_key == col(key_col),
        how,
    ).drop(key_col)


def filter_and_deduplicate(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """The documents whose :func:`row_key` is in column ``key`` of ``kept``, a repeated row only once."""
    return replicate_documents(docs, row_key(), selected_keys, lit(1))


def replicate_documents(
    docs: DataFrame, join_key: Column, plan: DataFrame, copies_agg: Column
) -> DataFrame:
    """Replicate each document by the count that ``copies_agg`` computes over its rows in ``plan``.

    Each value in the plan's ``key`` column must occur exactly as often as it does in ``docs``.
    Documents missing from the plan are dropped.
    """
    counts = plan.groupBy("key").agg(
        copies_agg.alias("copies"), (count("*") > 1).alias("repeated")
    )
    counts = materialize(counts.filter("copies > 0"))
    copies_col = temp_column_name()
    key_col = temp_column_name()
    selected = join_decisions(
        docs,
        join_key,
        counts.filter("NOT repeated").drop("repeated"),
        copies_col,
        "inner",
    )
    duplicate_keys = counts.filter("repeated").drop("repeated")
    if not duplicate_keys.isEmpty():
        duplicate_docs = join_decisions(
            docs, join_key, duplicate_keys, copies_col, "inner"
        )
        selected = selected.union(
            duplicate_docs.withColumn(key_col, join_key)
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    return selected.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )
