"""Top-k, ranking and row numbering without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tallymill.functions.expressions import coalesce_zero
from tallymill.operators.counting import count_by
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize


def top_k(df: DataFrame, n: int, metric_col: str, key_col: str) -> DataFrame:
    """Return the top ``n`` rows by descending ``metric_col``, breaking ties by descending ``key_col``."""
    if n < 0:
        raise ValueError(f"n must not be negative, but is {n}")
    return df.orderBy(desc(metric_col), desc(key_col)).limit(n)


def top_k_per_group(
    df: DataFrame, by: str, n: int, metric_col: str, key_col: str
) -> DataFrame:
    """Return the :func:`top_k` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    window = Window.partitionBy(by).orderBy(desc(metric_col), desc(key_col))
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)


def sort_by_key(df: DataFrame, key_col: str, across_files: bool = False) -> DataFrame:
    """Sort rows for writing, either within each partition or globally at the cost of a shuffle."""
    return df.orderBy(key_col) if across_files else df.sortWithinPartitions(key_col)


def count_histogram(df: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows ``equal`` to, ``below`` and ``at_least`` each value of ``count_col``, per group.

    Counts that sum to T have at most sqrt(2T) + 1 distinct values, so the window processes few
    rows even for very large inputs.
    """
    asc_window = Window.partitionBy(*by).orderBy(count_col)
    desc_window = asc_window.orderBy(desc(count_col))
    return count_by(df, *by, count_col, name="equal").withColumns(
        {
            "below": F.sum("equal").over(asc_window) - col("equal"),
            "at_least": F.sum("equal").over(desc_window),
        }
    )


def rank_below(
    df: DataFrame, count_col: str, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Rank each row by the number of rows in its group with a strictly smaller ``count_col``.

    Ranks start at 0; ties share a rank and leave a gap. Ranks are computed on the histogram of
    the counts and joined back to the input.
    """
    df = materialize(df)
    join_key = struct(*by, count_col).alias("_level")
    ranks = count_histogram(df, count_col, by).select(
        join_key, col("below").alias(name)
    )
    keyed = df.select("*", join_key)
    return join_lookup(keyed, ranks, "_level", keys_from=keyed).select(
        *df.columns, name
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add 1-based row numbers within each group in the given order, for groups of any size.

    Rows are range-partitioned and numbered within each partition. If a group spans several
    partitions, its row numbers are offset by its row count in the preceding partitions.
    """
    range_partitioned = df.repartitionByRange(*by, *order_by)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    join_key = struct(*by, "_slice").alias("_part")
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    offsets = (
        count_by(with_partition_id, *by, "_slice", name="_size")
        .select(join_key, F.sum("_size").over(preceding_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    local_row_number = row_number().over(
        Window.partitionBy(*by, "_slice").orderBy(*order_by)
    )
    return (
        with_partition_id.select(
            *df.columns, join_key, local_row_number.alias("_in_slice")
        )
        .join(broadcast(offsets), "_part", "left")
        .select(*df.columns, (coalesce_zero("_carried") + col("_in_slice")).alias(name))
    )


def sorted_blocks(
    df: DataFrame, key_col: str, value_col: str, block_size: int, name: str
) -> DataFrame:
    """Split each key's values, sorted ascending, into arrays of up to ``block_size`` elements.

    The result has ``key_col``, a 0-based ``block_no`` and the array column ``name``.
    """
    if block_size < 1:
        raise ValueError(f"the block size must be positive, but is {block_size}")
    numbered = number_rows(df.select(key_col, value_col), [value_col], [key_col])
    block_no = expr(f"(row_no - 1) div {block_size}").alias("block_no")
    return numbered.groupBy(key_col, block_no).agg(
        sort_array(collect_list(value_col)).alias(name)
    )
