"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallymill.functions.sizes import quoted
from tallymill.session import shuffle_partitions
from tallymill.sources.scratch import materialize, memory_bytes, row_count

HOT_KEY_ROWS = 20_000
_SALTED_KEYS = 1_000
TILE_ROWS = 1_000


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table, uncompressed, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return memory_bytes(df) <= _broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint broadcast if a materialized table fits, else sort-merge. Suits joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of expensive work on a small input.

    The explicit partition count stops Spark from coalescing partitions based on their size in bytes.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


@dataclass(frozen=True)
class Salting:
    """A salting plan that spreads the hot keys on the large side of a join across many tasks.

    ``hot_keys`` maps a salt count to the hashes of the keys that use it; keys with more rows get
    more salts. The number of salted keys is capped at the shuffle partition count or 1,000,
    whichever is larger, so any key beyond the cap holds less than one task's share of the rows.
    """

    on: Sequence[str]
    hot_keys: dict[int, list[int]]

    @classmethod
    def measure(cls, facts: DataFrame, on: Sequence[str]) -> "Salting":
        key_counts = facts.groupBy(xxhash64(*on)).count()
        hot_key_counts = key_counts.filter(col("count") >= HOT_KEY_ROWS).orderBy(
            desc("count")
        )
        num_partitions = shuffle_partitions(facts.sparkSession)
        hot_keys = defaultdict(list)
        for key_hash, num_rows in hot_key_counts.take(
            max(_SALTED_KEYS, num_partitions)
        ):
            hot_keys[
                4 * min(num_partitions, 1 << (num_rows // HOT_KEY_ROWS).bit_length())
            ].append(key_hash)
        return cls(on, dict(hot_keys))

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.on, "_salt"] if self.hot_keys else [*self.on]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign one salt to each row of a hot key. Salts are deterministic across task retries."""
        if not self.hot_keys:
            return facts
        hashable_cols = (
            quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype
        )
        row_hash = F.hash(*hashable_cols, spark_partition_id())
        return facts.withColumn("_salt", pmod(row_hash, self._salts()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self.hot_keys:
            return lookup
        return lookup.withColumn("_salt", explode(sequence(lit(0), self._salts() - 1)))

    def _salts(self) -> Column:
        columns = ", ".join(map(quoted, self.on))
        cases = (
            f"WHEN xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}) THEN {num_salts}"
            for num_salts, hashes in self.hot_keys.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is materialized and broadcast if it fits; otherwise a shuffle join is used, with the
    hot keys salted. Hot keys are detected in ``keys_from``, which should be cheap to read and have
    about the same key frequencies as ``facts``. If it is omitted, ``facts`` is materialized first
    to avoid recomputation. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The result depends on the tables materialized here. In a loop, use ``materialize_with_cleanup``
    to release them.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the replicated lookup rows")
    on = [on] if isinstance(on, str) else list(on)
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    if keys_from is None:
        keys_from = facts = materialize(facts)
    salting = Salting.measure(keys_from, on)
    # Align the join key types, because equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: col(key).cast(dict(facts.dtypes)[key]) for key in on}
    )
    # Force a sort-merge join; Spark might otherwise broadcast the lookup based on its compressed size.
    replicated = salting.replicate(lookup).hint("merge")
    return salting.scatter(facts).join(replicated, salting.keys, how).drop("_salt")


def join_tiled(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join whose keys may be skewed on both sides.

    A skewed key's matches are split into tiles of about ``TILE_ROWS`` by ``TILE_ROWS``, which are
    distributed across all tasks. Both inputs are read more than once, so materialize expensive ones.
    """
    on = [on] if isinstance(on, str) else list(on)
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    tile_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if("_left") / TILE_ROWS).alias("_rows"),
        ceil(count_if(~col("_left")) / TILE_ROWS).alias("_columns"),
    )
    tile_counts = materialize(tile_counts.filter("_rows > 1 OR _columns > 1"))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            greatest(f"{axis}s", lit(1)) for axis in (hash_axis, replica_axis)
        )
        return join_lookup(df, tile_counts, on, "left", keys_from=df).select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets).alias(hash_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )

    join_keys = on
    if row_count(tile_counts):
        left = assign_tiles(left, "_row", "_column")
        right = assign_tiles(right, "_column", "_row")
        join_keys = [*on, "_row", "_column"]
    return (
        repartition_by_keys(left, *join_keys)
        .join(repartition_by_keys(right, *join_keys).hint("merge"), join_keys)
        .drop("_row", "_column")
    )


def unreferenced_keys(keys: DataFrame, refs: DataFrame, on: str) -> DataFrame:
    """Return the distinct values of column ``on`` that occur in ``keys`` but not in ``refs``."""
    return keys.select(on).distinct().join(refs.select(on).distinct(), on, "left_anti")
