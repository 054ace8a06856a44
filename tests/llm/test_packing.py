import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.packing import (
    PackingRules,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from tallymill.llm.tokens import BatchEncoder
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    read_parquet_rows,
    tokenizer_file,
    with_conflicting_columns,
    make_documents_df_with_ids,
)
from tests.support import assert_rows, rows

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "the",
    "'s",
    "é",
    "12",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(Path(tokenizer_file()).read_text())


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(["sliced off ", *texts])[1:])
    assert encoded.to_pylist() == [token_ids(tokenizer, text) for text in texts]


def test_batch_encoder_supports_other_tokenizer_types():
    path = tokenizer_file("word_bpe_49k.json")
    encoded = BatchEncoder(Path(path).read_text()).encode(pa.array(["Two  Words", ""]))
    assert encoded.to_pylist() == [
        token_ids(Tokenizer.from_file(path), "Two  Words"),
        [],
    ]


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, medium, tokenizer
):
    expected = []
    for row in read_parquet_rows(medium, "documents"):
        ids = np.array([*token_ids(tokenizer, row["text"]), 0], "<u4")
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    report = rows(queries.packed_pieces(spark, medium))
    sequences = defaultdict(list)
    assert [row[:5] for row in report] == sorted(expected)
    for *_, length, _, sequence_id, offset in report:
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
    assert len(sequences) <= 1.01 * sum(row[3] for row in report) / 2048


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    docs = [
        *enumerate([*edge_case_texts(), "x" * 30_000]),
        (None, "no id"),
        *[(50, "a repeated row")] * 2,
    ]
    chunks = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df_with_ids(spark, docs), "ids length"),
        tokenizer_file(),
        max_tokens=64,
    )
    packed = pack_chunks(
        with_conflicting_columns(chunks, "offset shard"),
        PackingRules(64, max_documents=3, shard_pieces=500),
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 256 and len(row.doc_ids) <= 3
        for row in sequences.values()
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed.orderBy("piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        actual[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    for doc_id, text in docs:
        expected[doc_id] += [*token_ids(tokenizer, text), 0]
    assert actual == expected


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_best_fit_respects_all_capacity_limits(fit):
    lengths = np.sort(np.random.default_rng(0).geometric(0.04, 600).clip(max=60))[::-1]
    sequences, _ = pack_best_fit(
        lengths, PackingRules(100, 5, attention_share=0.4, weights=(1, 1, 1), fit=fit)
    )
    assert (
        np.bincount(sequences, lengths).max() == 100
        and np.bincount(sequences).max() == 5
    )
    assert 3600 < np.bincount(sequences, lengths**2).max() <= 4000


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_weights_determine_best_fit_sequence(fit):
    lengths = np.array([80, 30, 30, 10])
    assert pack_best_fit(lengths, PackingRules(100, 4, weights=(1, 0, 0), fit=fit))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, PackingRules(100, 4, weights=(0, 1, 0), fit=fit))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_over_capacity_chunk_gets_its_own_sequence():
    assert pack_best_fit(np.array([90, 5, 5]), PackingRules(100, attention_share=0.5))[
        0
    ].tolist() == [0, 1, 1]


def test_empty_input(spark):
    assert rows(queries.packing_layout(make_documents_df(spark, []))) == []


def test_hot_key_is_distributed_across_shards(spark):
    chunks = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "0 AS piece", "700L AS length"
    )
    packed = pack_chunks(
        chunks.withColumn("notes", expr("map('a', 1)")), PackingRules(shard_pieces=300)
    )
    shard_sizes = [
        size for _, size in rows(packed.groupBy(col("sequence_id") % 30).count())
    ]
    assert sum(shard_sizes) == 9_000 and max(shard_sizes) < 400


def test_document_copies_rarely_share_a_sequence_regardless_of_row_order(spark):
    chunks = spark.range(6_000).selectExpr(
        "id div 3 AS doc_id", "0 AS piece", "300 + id div 3 % 300 AS length"
    )
    rules = PackingRules(shard_pieces=100)
    packed = rows(pack_chunks(chunks, rules).select("doc_id", "sequence_id"))
    assert len(packed) == 6_000 and len(set(packed)) > 0.97 * 6_000
    assert_rows(
        pack_chunks(chunks.repartition(5), rules).select("doc_id", "sequence_id"),
        packed,
    )
