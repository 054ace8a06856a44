import random
from collections import defaultdict

import numpy as np
import pytest

from tallymill.llm import line_dedup, queries, queries_sql
from tallymill.llm.cuckoo import CuckooFilter
from tallymill.llm.line_dedup import (
    LineIndex,
    LineRule,
    dedup_lines,
    drop_repeated_lines,
)
from tests.llm.support import (
    assert_equals_sql,
    make_documents_df,
    lower,
    with_conflicting_columns,
    make_documents_df_with_ids,
)
from tests.support import assert_rows, rows

RULE = LineRule(min_length=4, min_documents=3)


def expected_rows(docs, rule=RULE):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in docs:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    keep_id_by_line = {
        line_key: max(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= rule.min_length and len(ids) >= rule.min_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_report_matches_sql(spark, medium):
    assert_equals_sql(
        queries.repeated_lines(spark, medium),
        medium,
        "documents",
        queries_sql.REPEATED_LINES,
    )


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(3)
    docs = [
        (doc_id, "\n".join(f"line {rng.randrange(150)}" for _ in range(6)))
        for doc_id in range(120)
    ]
    index = LineIndex.empty(spark, RULE, shards=2).insert(
        make_documents_df_with_ids(spark, docs[:20])
    )
    # This batch exceeds the capacity of the initial cuckoo filters.
    index.insert(make_documents_df_with_ids(spark, docs[20:110])).save(
        str(tmp_path / "index")
    )
    index = LineIndex.load(spark, str(tmp_path / "index")).insert(
        make_documents_df_with_ids(spark, docs[110:])
    )
    assert_rows(
        index.apply(make_documents_df_with_ids(spark, docs)), expected_rows(docs)
    )

    index = index.delete(
        make_documents_df_with_ids(spark, [*docs[50:], (1000, "never inserted")])
    )
    assert_rows(
        index.apply(make_documents_df_with_ids(spark, docs[:50])),
        expected_rows(docs[:50]),
    )
    fingerprint_count = sum(
        np.count_nonzero(np.frombuffer(row.slots, "<u2"))
        for row in index.filters.collect()
    )
    assert fingerprint_count == index.counts.filter("documents >= 3").count() > 0


def test_reshards_as_index_grows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(line_dedup, "MAX_KEYS_PER_SHARD", 50)
    docs = [(doc_id, f"line {doc_id // 3}\nmenu") for doc_id in range(1800)]
    index = LineIndex.empty(spark, RULE, shards=1).insert(
        make_documents_df_with_ids(spark, docs[:90])
    )
    assert index.shards == 1
    index.insert(make_documents_df_with_ids(spark, docs[90:])).save(
        str(tmp_path / "index")
    )
    index = LineIndex.load(spark, str(tmp_path / "index"))
    fingerprint_counts = [
        np.count_nonzero(np.frombuffer(row.slots, "<u2"))
        for row in index.filters.collect()
    ]
    assert (
        index.shards == 16
        and sum(fingerprint_counts) == 601
        and max(fingerprint_counts) < 75
    )

    index = index.delete(make_documents_df_with_ids(spark, docs[1000:]))
    assert_rows(
        index.apply(make_documents_df_with_ids(spark, docs[:1000])),
        expected_rows(docs[:1000]),
    )


def test_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["menu\nx"] * 3), "n_lines key row shard line_nos"
    )
    result = drop_repeated_lines(docs, RULE)
    assert result.columns == docs.columns
    assert [row[1:3] for row in rows(result)] == [
        ("x", "n_lines"),
        ("x", "n_lines"),
        ("menu\nx", "n_lines"),
    ]


def test_handles_empty_input(spark):
    assert rows(dedup_lines(make_documents_df(spark, []))) == []


def test_cuckoo_filter_removes_only_requested_hashes():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    removed, retained, never_inserted = np.split(hashes, [5_000, 10_000])
    cuckoo_filter = CuckooFilter.holding(hashes[:10_000])
    cuckoo_filter.remove(removed)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(retained).all()
    assert (
        cuckoo_filter.contains(removed).mean() < 0.002
        and cuckoo_filter.contains(never_inserted).mean() < 0.001
    )
    with pytest.raises(KeyError):
        cuckoo_filter.remove(never_inserted)


def test_cuckoo_filter_removes_colliding_fingerprints_individually():
    colliding_hashes = np.full(6, 123 << 40)
    cuckoo_filter = CuckooFilter.holding(colliding_hashes)
    cuckoo_filter.remove(colliding_hashes[:5])
    assert cuckoo_filter.contains(colliding_hashes).all()
    cuckoo_filter.remove(colliding_hashes[5:])
    assert not cuckoo_filter.contains(colliding_hashes).any()


def test_cuckoo_filter_reaches_high_load_factor_before_overflow():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 4_200)
    cuckoo_filter = CuckooFilter(bytes(2 * 4_096))
    assert (
        cuckoo_filter.add(hashes[:3_700])
        and cuckoo_filter.contains(hashes[:3_700]).all()
    )
    assert not cuckoo_filter.add(hashes[3_700:])
