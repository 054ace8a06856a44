"""Reports that run each corpus operator with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallymill.llm.exact_dedup import exact_duplicates
from tallymill.llm.html_extraction import extract_main_text
from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.mixing import assign_cyclic_weights, plan_mix
from tallymill.llm.packing import PackingRules, tokenize_and_chunk, pack_chunks
from tallymill.llm.quality import clean_documents
from tallymill.llm.secret_scan import scan_secrets
from tallymill.llm.simhash import near_duplicates
from tallymill.llm.text import ascii_lower, coalesce_empty
from tallymill.llm.toxicity import ToxicityModel
from tallymill.llm.url_filter import apply_url_rules, url_rules
from tallymill.session import adopt_session

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from ``data_dir``."""
    return adopt_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with a checksum in place of its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    rules = PackingRules()
    chunks = tokenize_and_chunk(docs, tokenizer_file, rules.max_tokens)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication counts and a hash of the remaining text for each document."""
    docs = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, url_rules(spark, URL_RULES)).drop("url")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a hash of the strong matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, with the underlying metrics."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_documents(docs).drop("text", "cleaned_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    scored = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical id after exact deduplication and a hash of its normalised text."""
    digest = sha2(ascii_lower(coalesce_empty()), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest
    )
    return exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 2,048-token sequences."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


REPORTS = (
    page_texts,
    repeated_lines,
    url_verdicts,
    secret_spans,
    near_duplicate_groups,
    quality_verdicts,
    toxicity_scores,
    exact_duplicate_groups,
    packed_pieces,
    source_mix,
)
