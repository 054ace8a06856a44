"""The corpus in this file, including the insults, is synthetic test data."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm.queries import read_corpus_table
from tallymill.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_arrow_table, rows

FOOTER_NOTICE = "This made-up notice stands at the foot of very many documents."
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write a corpus where IDs 0-39 are toxic, 40-59 end with the footer, and 300 is a near-duplicate of 299."""
    rng = random.Random(11)
    texts = [
        f"{random_text(rng, 20)} grobnik {random_text(rng, 20)} snarfle"
        for _ in range(40)
    ]
    texts += [f"{random_text(rng, 40)}\n{FOOTER_NOTICE}" for _ in range(20)] + [
        random_text(rng, 40) for _ in range(239)
    ]
    texts += [
        long_text := random_text(rng, 3000),
        f"{long_text} more",
        *edge_case_texts(),
    ]
    docs = [
        (n, text, None, [None, "a", "b", "b"][n % 4], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    labels = make_arrow_table(
        [(doc_id, int(doc_id < 40)) for doc_id in range(5, 250)], LABELS_SCHEMA
    )
    documents = make_arrow_table(
        [*docs, docs[100], (None, random_text(rng, 40), "en", "a", None)],
        DOCUMENTS_SCHEMA,
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = input_df = with_conflicting_columns(
        read_corpus_table(spark, corpus, "documents"),
        "score n_lines fingerprint size key",
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus))
        results.append(docs.collect())
    id_counts = [Counter(row.doc_id for row in result) for result in results]

    assert (
        id_counts[0]
        == Counter(row.doc_id for row in input_df.collect()) - Counter(range(40))
        == id_counts[1]
    )
    assert [row.doc_id for row in results[1] if FOOTER_NOTICE in (row.text or "")] == [
        59
    ]
    assert all(
        row.n_chars == len(row.text) for row in results[1] if row.text is not None
    )
    assert (
        set(id_counts[2].values()) == {1}
        and {None, *range(40, 300)} <= set(id_counts[2])
        and 300 not in id_counts[2]
    )
    assert set(results[3]) < set(results[2]) and max(id_counts[3].values()) == 3
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == id_counts[3]


def test_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_arrow_table([], DOCUMENTS_SCHEMA),
        labels=make_arrow_table([], LABELS_SCHEMA),
    )
    assert rows(corpus_pipeline.run(spark, data_dir)) == []


def test_end_to_end_run_packs_sequences_near_capacity(spark, small):
    sequences = rows(
        corpus_pipeline.run(spark, small).groupBy("sequence_id").sum("length")
    )
    lengths = [length for _, length in sequences]
    assert max(lengths) <= 2048 and sum(lengths) > 0.95 * 2048 * len(lengths)
