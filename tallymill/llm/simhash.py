"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh64_intdigest

from tallymill.graph.components import label_connected_components
from tallymill.llm.anchors import hamming_links
from tallymill.llm.rows import filter_and_deduplicate, row_key
from tallymill.llm.text import coalesce_empty, apply_text_udf
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize, materialize_with_cleanup

_SEED = 42
# Per-batch bit counts must fit in a uint16.
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in over half of the XXH64 shingle hashes.

    Shingles are lower-cased word n-grams, including duplicates. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint", text
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row. Extra input columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are connected, and no such pair is missed.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and blank texts are matched like any others. Identical rows count as duplicates.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Identical rows are deduplicated. Distinct texts that share the smallest id are all retained.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return filter_and_deduplicate(docs, components.filter("doc_id <=> component_id"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(coalesce_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(row_key().alias("key"), fingerprint))
    clusters = materialize_with_cleanup(
        _cluster_fingerprints, fingerprints, max_distance
    )
    return join_lookup(fingerprints, clusters, "fingerprint", "left").selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "coalesce(component_id, key.doc_id) AS component_id",
    )


def _cluster_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint, component_id`` for multi-row components, deduplicating before the search."""
    vertices = prints.groupBy(col("fingerprint").alias("page")).agg(
        F.min("key.doc_id").alias("first_id"), count("*").alias("copies")
    )
    vertices = materialize(vertices)
    edges = hamming_links(
        vertices.select(col("page").alias("fingerprint")), max_distance
    )
    labelled = materialize(label_connected_components(vertices, edges))
    components = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    clusters = components.filter("size > 1").drop("size")
    return join_lookup(labelled, clusters, "label").selectExpr(
        "page AS fingerprint", "component_id"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
