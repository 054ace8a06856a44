"""Five-stage pipeline that turns raw documents into a packed layout of training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every
stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymill.llm.line_dedup import drop_repeated_lines
from tallymill.llm.mixing import assign_cyclic_weights, mix_sources
from tallymill.llm.queries import (
    SOURCE_WEIGHTS,
    packing_layout,
    read_corpus_table,
    toxicity_model,
)
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.session import adopt_session
from tallymill.sources.scratch import release, materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. Keeps all rows; null text stays null."""
    adopt_session(spark)
    cleaned_df = drop_repeated_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and wordless texts form one cluster."""
    adopt_session(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, so every source (including null) meets its weight.

    Each copy is a row with the original document id. Documents without words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 2,048-token sequences. Null text counts as one end-of-document token."""
    adopt_session(spark)
    return packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back for
    the next stage. The previous checkpoint is then released.
    """
    docs = input_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_with_cleanup(
            lambda df, stage_fn: stage_fn(spark, df, sf_dir), docs, stage
        )
        if previous_df is not input_df:
            release(previous_df)
    return docs
