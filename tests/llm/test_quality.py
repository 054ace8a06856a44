import random
from collections import Counter

from tallymill.llm import queries
from tallymill.llm.quality import clean_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    make_documents_df_with_ids,
    split_words,
)
from tests.support import assert_rows, physical_plan, rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_implementation(spark, medium):
    rng = random.Random(4)
    texts = [
        row["text"] for row in read_parquet_rows(medium, "documents")
    ] + edge_case_texts()
    texts += [
        "".join(rng.choices(["a ", "a ", "b\n", "<é>\t", "\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    expected = [
        (doc_id, *expected_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        clean_documents(make_documents_df(spark, texts)).select(BASE_COLUMNS), expected
    )


def test_removes_low_quality_lines_and_rejects_high_loss_documents(spark):
    clean_text = random_text(random.Random(1), 60)
    # Synthetic low-quality lines: navigation menus, boilerplate and bad punctuation.
    bad_lines = [
        "Home | News | Shop",
        "Sign in",
        "All rights reserved.",
        clean_text,
        "buy buy buy buy now.",
    ]
    bad_lines += ["no sentence", "$$$ win ###.", "BUY!! NOW!!"]
    texts = [
        "\n".join([random_text(random.Random(2), 90), "", clean_text, *bad_lines]),
        "\n".join([clean_text, clean_text.replace(" ", " | ")]),
    ]
    low_loss, high_loss = (
        clean_documents(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert low_loss.cleaned_text == texts[0].split("\nHome")[0]
    assert (
        low_loss.n_navigation_lines,
        low_loss.n_boilerplate_lines,
        low_loss.n_punctuation_lines,
    ) == (2, 3, 3)
    assert (
        high_loss.cleaned_text == clean_text
        and high_loss.lost_share > 0.5
        and not high_loss.base_failed
        and not high_loss.kept
    )


def test_verdicts_agree_with_quality_labels(spark, large):
    report = {
        row.doc_id: row for row in queries.quality_verdicts(spark, large).collect()
    }
    assert not any(row.kept and row.base_failed for row in report.values())
    labels = [
        label
        for label in read_parquet_rows(large, "labels")
        if not report[label["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (label["quality"], report[label["doc_id"]].kept) for label in labels
    )
    assert (
        confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    ), confusion_matrix
    assert (
        confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
    ), confusion_matrix


def test_rows_are_evaluated_independently_in_one_pass_without_shuffle(spark):
    clean_text = random_text(random.Random(1), 30)
    docs = with_conflicting_columns(
        make_documents_df_with_ids(
            spark, [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)]
        ),
        "kept lines",
    )
    filtered_df = (
        clean_documents(docs).filter("kept").select("doc_id", "lines", "cleaned_text")
    )
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert rows(filtered_df) == [
        (None, "lines", clean_text),
        (1, "lines", clean_text),
        (1, "lines", clean_text),
    ]


def test_empty_input(spark):
    assert rows(clean_documents(make_documents_df(spark, []))) == []
