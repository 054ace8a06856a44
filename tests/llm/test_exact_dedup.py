from collections import defaultdict

from tallymill.llm import queries, queries_sql
from tallymill.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    candidate_duplicate_groups,
)
from tests.llm.support import (
    assert_equals_sql,
    make_documents_df,
    lower,
    edge_case_texts,
    with_conflicting_columns,
    make_documents_df_with_ids,
)
from tests.support import assert_rows, rows

TEXTS = [
    *edge_case_texts(),
    "ONE",
    "é éé i k",
    "É ÉÉ İ k",
    "x" * 200 + "a",
    "x" * 200 + "b",
    "X" * 200 + "A",
    *["hot"] * 30,
]


def expected_rows(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lower(text)].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]


def test_report_matches_sql(spark, medium):
    report = queries.exact_duplicate_groups(spark, medium)
    assert_equals_sql(report, medium, "documents", queries_sql.EXACT_DUPLICATE_GROUPS)


def test_handles_edge_case_texts_and_shared_prefixes(spark):
    assert_rows(exact_duplicates(make_documents_df(spark, TEXTS)), expected_rows(TEXTS))


def test_candidate_groups_require_same_length_and_prefix(spark):
    docs = make_documents_df(spark, ["abcd", "ABcx", "wxyz", "abcde", "zz"])
    assert candidate_duplicate_groups(docs, prefix_length=2).count() == 1
    assert candidate_duplicate_groups(docs, prefix_length=4).count() == 0


def test_handles_null_and_duplicate_ids(spark):
    docs = make_documents_df_with_ids(
        spark, [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (1, "c")]
    )
    expected = [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
        (1, 1, 1, True),
    ]
    assert_rows(exact_duplicates(docs), expected)
    assert rows(drop_exact_duplicates(docs)) == [(None, "b"), (1, "a"), (1, "c")]


def test_preserves_extra_columns_unless_overwritten_by_output(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "A"]), "kept group key copies count"
    )
    first = exact_duplicates(docs).orderBy("doc_id").first()
    assert (first.kept, first.keep_id, first.group, first["a.`b"]) == (
        False,
        1,
        "group",
        "a.`b",
    )
    assert rows(drop_exact_duplicates(docs)) == rows(docs.filter("doc_id = 1"))


def test_handles_empty_input(spark):
    assert (
        rows(exact_duplicates(make_documents_df(spark, [])))
        == rows(drop_exact_duplicates(make_documents_df(spark, [])))
        == []
    )
