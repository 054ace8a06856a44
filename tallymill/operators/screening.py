"""Key-based row filtering that uses Bloom filters and predicate pushdown to avoid shuffling rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from tallymill.functions.sizes import quoted
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize, row_count

# The Bloom filter is broadcast and is capped at this many rows of 16 bytes each.
BLOOM_FILTER_WORDS = 1 << 22
_MAX_PUSHDOWN_RANGES = 64


class BloomFilter:
    """A blocked Bloom filter of bounded size over the 64-bit hashes in column ``on`` of ``keys``.

    The false positive rate is below 1% for up to 20 million keys and increases beyond that.
    """

    def __init__(self, keys: DataFrame, on: str):
        self._word = pmod(quoted(on), lit(BLOOM_FILTER_WORDS))
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({quoted(on)}, {offset}) & 63))"
            for offset in range(32, 56, 6)
        )
        self._bits = expr(" | ".join(bit_exprs))
        self._masks = materialize(
            keys.groupBy(self._word.alias("word")).agg(bit_or(self._bits).alias("mask"))
        )

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the filter might contain the row's hash."""
        word_col = f"{name}_word"
        mask_col = f"{name}_mask"
        joined = df.join(
            broadcast(self._masks.toDF(word_col, mask_col)),
            self._word == col(word_col),
            "left",
        )
        return joined.withColumn(
            name, col(mask_col).bitwiseAND(self._bits).eqNullSafe(self._bits)
        ).drop(word_col, mask_col)


def filter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Filter a Parquet table to the rows whose integer column ``on`` matches a value in ``keys``.

    A few range predicates covering the keys are pushed down to the scan. If the table is sorted by
    that column, all row groups and pages outside those ranges are skipped.
    """
    keys = materialize(keys.select(on).distinct())
    partitioned_keys = keys.repartitionByRange(
        max(1, min(row_count(keys), _MAX_PUSHDOWN_RANGES)), on
    )
    ranges = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(on), F.max(on))
        .collect()
    )
    predicate = " OR ".join(
        f"{quoted(on)} BETWEEN {low}L AND {high}L" for _, low, high in ranges
    )
    candidates = df.filter(predicate or "false")
    return join_lookup(candidates, keys, on, "left_semi", keys_from=candidates)
