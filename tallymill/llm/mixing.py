"""Mixing sources to target weights in equal blocks of words, with built-in functions only.

The mix is a number of equal blocks. Sainte-Laguë apportionment gives each source its blocks, and
then each shard of a source its quota of those. A shard lays its documents end to end in a seeded
order and cuts them into blocks. It selects its quota of blocks from the front, starting over when
it runs out, so no document is repeated before all of its shard are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.apportion import sainte_lague
from tallymill.llm.rows import replicate_documents, row_key
from tallymill.llm.text import coalesce_empty, word_count
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import number_rows
from tallymill.sources.scratch import materialize, materialize_with_cleanup

_MIN_BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``share`` times the words of the corpus and uses no text over ``max_epochs`` times.

    A block has ``block_words`` words, or fewer if the smallest target would be met too coarsely. A
    source has one shard for every ``shard_documents`` documents, which bounds what a task sorts.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_documents: int = 1000
    seed: int = 42

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_documents) < 1
        ):
            raise ValueError(
                f"the share must not be negative and the sizes must be positive: {self}"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source, weight``: the values of ``cycle`` in turn, by code point of the source, null last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    turn = ((col("row_no") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(value) for value in cycle]), turn).alias("weight")
    return number_rows(sources, ["unnamed", "source"]).select("source", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """``doc_id, source, shard, size, source_size, target, taken`` for every row of ``docs``.

    ``weights`` has ``source, weight``. A source's ``target`` is its weighted share of the mix, up to
    ``max_epochs`` times its size; what it cannot supply is shared out among the others. ``taken`` is
    the words of the document in the selected blocks, repeats counted. It is a multiple of ``size``
    except where the last block ends, in one document per shard.

    Null is a source like any other, and a source without a positive weight gives nothing. A null
    text has no words. Repeated rows and null ids count as documents of their own. Further columns
    are ignored. The result depends on the seed, but not on the order or partitioning of the rows.
    """
    return _build_sampling_plan(docs, weights, settings).drop("key")


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """The documents of :func:`plan_mix` with all their columns, one row for each use.

    No text is cut: the one in which a shard's last block ends is used if at least half of it is.
    """
    uses = F.round(F.sum(col("taken") / greatest("size", lit(1)))).cast("bigint")
    return replicate_documents(
        docs, row_key("source"), _build_sampling_plan(docs, weights, settings), uses
    )


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    # As a struct, the null source joins like the others.
    origin = struct("source").alias("origin")
    sizes = materialize(
        docs.select(
            row_key("source").alias("key"),
            origin,
            word_count(coalesce_empty()).alias("size"),
        )
    )
    weights = weights.groupBy(origin).agg(F.sum("weight").alias("weight"))
    sources = materialize_with_cleanup(_source_quotas, sizes, weights, settings)
    ticket = xxhash64(lit(settings.seed), "key")
    shard = pmod(xxhash64(ticket), ceil(col("documents") / settings.shard_documents))
    sharded = join_lookup(sizes, sources, "origin").withColumn("shard", shard)
    quotas = _shard_quotas(sharded, settings)

    earlier = (
        Window.partitionBy("origin", "shard")
        .orderBy(ticket, "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    laid_out = sharded.withColumn("offset", F.sum("size").over(earlier) - col("size"))
    whole_epochs = "(words div shard_size) * size"
    last_epoch = "least(size, greatest(words % shard_size - offset, 0))"
    return laid_out.join(quotas, ["origin", "shard"]).selectExpr(
        "key",
        "key.doc_id",
        "origin.source",
        "shard",
        "size",
        "source_size",
        "target",
        f"if(size = 0, 0, {whole_epochs} + {last_epoch}) AS taken",
    )


def _source_quotas(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """``origin, documents, source_size, target, blocks, block_words`` for each source."""
    totals = sizes.groupBy("origin").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = _allocate_targets(
        materialize(
            totals.join(weights, "origin", "left").withColumn("weight", weight)
        ),
        settings,
    )
    words, smallest = (
        sources.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    block_words = min(
        settings.block_words, max(1, int((smallest or 0) / _MIN_BLOCKS_PER_SOURCE))
    )
    blocks = round(round(words or 0) / block_words)
    claims = sources.selectExpr(
        "*",
        "0 AS house",
        f"{blocks}L AS house_size",
        "origin AS party",
        "target AS votes",
    )
    return sainte_lague(claims).selectExpr(
        "origin",
        "documents",
        "source_size",
        "target",
        "seats AS blocks",
        f"{block_words} AS block_words",
    )


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Share the mix by weight, again and again, until no further source reaches its limit."""
    limit = col("source_size") * settings.max_epochs
    target, full_sources = lit(0.0), None
    while True:
        full = target > limit
        totals = sources.agg(
            count_if(full).alias("full_sources"),
            F.sum("source_size").alias("words"),
            F.sum(when(full, limit).otherwise(0)).alias("supplied"),
            F.sum(when(~full, col("weight"))).alias("weight"),
        ).first()
        if not totals.weight or (
            full_sources is not None and totals.full_sources <= full_sources
        ):
            return sources.withColumn("target", least(target, limit.cast("double")))
        full_sources = totals.full_sources
        target = (
            col("weight")
            * (totals.words * settings.share - totals.supplied)
            / totals.weight
        )


def _shard_quotas(sharded: DataFrame, settings: MixSettings) -> DataFrame:
    """``origin, shard, shard_size, words``, with the words of the blocks that each shard is to supply."""
    shards = sharded.groupBy("origin", "blocks", "shard", "block_words").agg(
        F.sum("size")
    )
    quotas = sainte_lague(
        shards.toDF("house", "house_size", "party", "block_words", "votes")
    )
    words = f"least(seats * block_words, votes * {settings.max_epochs}) AS words"
    return quotas.selectExpr(
        "house AS origin", "party AS shard", "votes AS shard_size", words
    )
