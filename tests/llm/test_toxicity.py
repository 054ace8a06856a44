"""The insults in this file are synthetic test data."""

import random
import zlib
from collections import Counter

import pytest

from tallymill.llm import queries
from tallymill.llm.toxicity import ToxicityModel, ToxicitySettings
from tallymill.llm.toxicity_features import FEATURES, STRONG, text_features
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    make_documents_df_with_ids,
    write_corpus,
)
from tests.support import make_arrow_table, physical_plan, rows, make_df

INSULTS = ["grobnik", "snarfle", "wuzzock"]
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def random_toxic_text(rng):
    return " ".join(
        f"{random_text(rng, 15)} {insult}" for insult in rng.sample(INSULTS, 2)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    duplicated_text = f"{random_toxic_text(rng)} bystander {random_text(rng, 20)}"
    toxic_texts = [random_toxic_text(rng) for _ in range(40)] + [
        f"{duplicated_text} {i}" for i in range(20)
    ]
    texts = (
        toxic_texts
        + [random_text(rng, rng.randint(1, 60)) for _ in range(300)]
        + [None, ""]
    )
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(None, 1), (70, None), (71, 7)]
    return ToxicityModel.fit(
        make_documents_df(spark, texts),
        make_df(spark, labels * 2, LABELS_SCHEMA),
        ToxicitySettings(trees=4),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large):
    report = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large).collect()
    }
    assert len(report) == len(read_parquet_rows(large, "documents"))
    for row in report.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labeled_rows = [
        (label["toxic"], report[label["doc_id"]])
        for label in read_parquet_rows(large, "labels")
    ]
    labeled_rows = [(toxic, row) for toxic, row in labeled_rows if row.held_out]
    confusion_matrix = Counter((toxic, row.predicted) for toxic, row in labeled_rows)
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1] < 0.1 * confusion_matrix[1, 1]
    ), confusion_matrix
    assert (
        sum((toxic - row.score) ** 2 for toxic, row in labeled_rows) / len(labeled_rows)
        < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        (doc_id, int(zlib.crc32(str(doc_id).encode()) % 5 == 0)) for doc_id in range(50)
    ]
    docs = make_arrow_table(
        [(doc_id, f"text {toxic}") for doc_id, toxic in labels],
        "doc_id bigint, text string",
    )
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=make_arrow_table(labels, LABELS_SCHEMA)
    )
    assert rows(
        queries.toxicity_scores(spark, data_dir).select("score").distinct()
    ) == [(0.0,)]


def test_near_duplicates_do_not_add_benign_words_to_strong_lexicon(model):
    strong_terms = {
        term.decode()
        for is_stem, term, strength in model.lexicon
        if strength >= STRONG and not is_stem
    }
    assert strong_terms == set(INSULTS)


def test_scores_obfuscated_insults_and_edge_case_texts(spark, model):
    rng = random.Random(9)
    texts = [
        random_toxic_text(rng),
        f"{random_text(rng, 30)} GR0BN1K, sn@rfle!",
        random_text(rng, 30),
        *edge_case_texts(),
    ]
    scores = [
        score
        for _, score in rows(
            model.score(make_documents_df(spark, texts)).select("doc_id", "score")
        )
    ]
    assert (
        min(scores[:2]) > 0.9
        and 0 <= min(scores)
        and max(scores[2:]) < 0.1
        and scores[3] == scores[4]
    )


def test_rows_are_scored_independently_without_shuffle(spark, model):
    docs = make_documents_df_with_ids(
        spark,
        [
            (None, "kalo"),
            (1, "kalo"),
            (1, "kalo"),
            (2, random_toxic_text(random.Random(1))),
        ],
    )
    docs = with_conflicting_columns(
        docs, "score features label prediction probability rawPrediction"
    )
    filtered_df = model.drop_toxic(docs)
    assert "Exchange" not in physical_plan(filtered_df)
    assert rows(filtered_df) == rows(docs.filter("NOT doc_id <=> 2"))
    assert rows(model.score(make_documents_df(spark, []))) == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = make_documents_df(spark, [random_toxic_text(random.Random(1)), "kalo"])
    assert rows(ToxicityModel.load(spark, str(tmp_path / "model")).score(docs)) == rows(
        model.score(docs)
    )


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_documents_df(spark, ["a"])
    assert rows(
        ToxicityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA)).score(docs)
    ) == [(0, "a", score)]


def test_text_features():
    text = b"YOU gr0bnik! a b c d e f grobnik x"
    features = dict(
        zip(
            FEATURES,
            text_features(text, {b"grobnik": 0.9, b"x": 0.5}, {b"grobn": 0.5}),
            strict=True,
        )
    )
    assert (
        features["strong_word_density"],
        features["weak_word_density"],
        features["strong_words"],
    ) == (0.2, 0.3, 1)
    assert (features["strong_stem_density"], features["weak_stem_density"]) == (0, 0.2)
    assert (features["second_person_density"], features["second_person_proximity"]) == (
        0.1,
        0.5,
    )
    assert (features["exclamation_rate"], features["obfuscation_rate"]) == (0.1, 0.1)
    assert features["capital_rate"] == 3 / len(text)
