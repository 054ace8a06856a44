"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). A sequence has three
capacities: tokens, documents, and attention cost, the sum of its chunks' squared lengths. Chunks are
placed longest first, each in the best-fitting sequence that has capacity in all three dimensions
(Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymill.functions.sizes import quoted
from tallymill.llm.text import coalesce_empty
from tallymill.llm.tokens import BatchEncoder
from tallymill.operators.joins import repartition_by_keys
from tallymill.operators.sampling import with_sample_keys
from tallymill.sources.scratch import materialize, row_count

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_BYTES = 4
_LONGEST_FIRST = [("row.length", "descending"), ("ticket", "ascending")]


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacity limits and the best-fit heuristic.

    ``attention_share`` is the attention budget, as a fraction of the cost of one chunk of
    ``max_tokens``. ``weights`` apply to tokens, documents and attention, each normalized by its capacity.
    ``fit`` is ``norm`` for the smallest residual norm, or ``dot`` for the largest dot product of the
    chunk's demand with the sequence's load. Each shard packs about ``shard_pieces`` chunks.
    """

    max_tokens: int = 2048
    max_documents: int = 512
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    fit: str = "dot"
    shard_pieces: int = 8192

    def __post_init__(self):
        if (
            self.fit not in ("norm", "dot")
            or min(*self.capacity, self.shard_pieces) <= 0
        ):
            raise ValueError(
                f"the fit must be norm or dot, and all limits positive: {self}"
            )

    @property
    def capacity(self) -> tuple[float, float, float]:
        return (
            self.max_tokens,
            self.max_documents,
            self.attention_share * self.max_tokens**2,
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and return chunks as ``doc_id, piece, start, length, ids``.

    Every chunk after a document's first has ``max_tokens`` tokens. ``start`` is the chunk's token offset
    in the document, and ``ids`` holds its token ids as little-endian uint32. Null or empty text yields
    only ``eos_id``. Every row is processed regardless of its id; extra columns are ignored.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_json)
            yield _build_chunk_batch(
                batch["doc_id"], encoder.encode(batch["text"]), max_tokens, eos_id
            )

    return docs.select(
        col("doc_id").cast("bigint"), coalesce_empty().alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Requires a ``length`` column.

    All columns are materialized and shuffled once, so drop ``ids`` if only the layout is needed.
    Each chunk gets a content-based sample key that determines its shard and breaks ties in length.
    This mixes sources and makes the result deterministic regardless of row order. Each duplicate row
    is packed with its own sample key, so duplicates do not skew shards, and copies of an upsampled
    document share a sequence no more often than other chunks of the same length. Null ids have no
    effect. A chunk that exceeds a capacity by itself gets its own sequence.
    """
    chunks = chunks.drop("sequence_id", "offset")
    digest = xxhash64(
        *(quoted(name) for name, dtype in chunks.dtypes if "map<" not in dtype)
    )
    materialized = materialize(
        chunks.select(struct("*").alias("row"), digest.alias("digest"))
    )
    num_shards = max(1, math.ceil(row_count(materialized) / rules.shard_pieces))

    def pack_shard(shard: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows.flatten(), _LONGEST_FIRST))["row"]
        sequence_ids, offsets = pack_best_fit(
            pc.struct_field(rows, "length").to_numpy(), rules
        )
        return pa.table(
            {
                "row": rows,
                "sequence_id": sequence_ids * num_shards + shard[0].as_py(),
                "offset": offsets,
            }
        )

    schema = (
        StructType([materialized.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = with_sample_keys(materialized, "digest").select(
        "row", "ticket", pmod("ticket", lit(num_shards)).alias("shard")
    )
    return (
        repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks with ``ids`` into one ``sequence_id, doc_ids, lengths, ids`` row per sequence."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select("sequence_id", "pieces.doc_id", "pieces.length", token_ids)
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks of the given lengths in input order and return their sequence ids and offsets."""
    capacity = np.array(rules.capacity, float)[:, None]
    scale = np.array(rules.weights) / capacity[:, 0] ** 2
    demands = np.array([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2])
    loads, num_sequences = np.zeros_like(demands), 0
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for i in range(len(lengths)):
        demand = demands[:, i : i + 1]
        max_load = capacity - demand
        candidates = np.flatnonzero((loads[:, :num_sequences] <= max_load).all(axis=0))
        if not len(candidates):
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        elif rules.fit == "dot":
            sequence_id = candidates[
                ((scale * demand[:, 0]) @ loads[:, candidates]).argmax()
            ]
        else:
            sequence_id = candidates[
                (scale @ (max_load - loads[:, candidates]) ** 2).argmin()
            ]
        sequence_ids[i], offsets[i] = sequence_id, loads[0, sequence_id]
        loads[:, sequence_id] += demand[:, 0]
    return sequence_ids, offsets


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_index = np.arange(len(doc_lengths)).repeat(chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - (chunk_counts.cumsum() - chunk_counts)[doc_index]
    )
    ends = (
        doc_lengths[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    byte_offsets = (_ID_BYTES * np.append(0, (ends - starts).cumsum())).astype(np.int32)
    token_bytes = pa.BinaryArray.from_buffers(
        pa.binary(),
        len(chunk_index),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(doc_index),
        chunk_index.astype(np.int32),
        starts,
        ends - starts,
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
