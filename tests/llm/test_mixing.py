import random
from collections import Counter
from fractions import Fraction

import pytest

from tallymill.llm import queries
from tallymill.llm.apportion import sainte_lague
from tallymill.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    assert_built_in_only,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, rows, make_df

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets, remaining = {}, Fraction(sum(sizes.values()))
    while capped := [
        s
        for s in weights
        if remaining * weights[s] / sum(weights.values()) > 3 * sizes[s]
    ]:
        for source in capped:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan, docs):
    sizes, allocated = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in docs
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.taken <= 3 * row.size
        allocated[row.source] += row.taken
    assert all(
        abs(allocated[source] - target) <= 1 + target / 200
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(6)
    sources = (
        ["hot"] * 300
        + ["Z"] * 60
        + ["é"] * 40
        + ["😀"] * 25
        + ["\uffff"] * 9
        + [""] * 3
        + [None] * 50
    )
    return [
        (doc_id, random_text(rng, rng.randint(1, 80)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng = random.Random(7)
    party_votes = []
    expected = []
    for house in range(60):
        votes = [
            rng.choice([0, 1, 3, 9, rng.randrange(1000)])
            for _ in range(rng.randint(1, 25))
        ]
        size, seats = rng.choice([0, 1, 7, 500]), [0] * len(votes)
        for _ in range(size * any(votes)):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        party_votes += [
            (house, size, party, count) for party, count in enumerate(votes)
        ]
        expected += [(house, party, count) for party, count in enumerate(seats)]
    party_votes = make_df(
        spark,
        party_votes,
        "house bigint, house_size bigint, party bigint, votes bigint",
    )
    assert_rows(sainte_lague(party_votes).select("house", "party", "seats"), expected)


def test_source_mix_meets_targets_without_python_udfs(spark, medium, stored_tables):
    report = queries.source_mix(spark, medium)
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(medium, "documents")
    ]
    assert_meets_targets(report.collect(), docs)
    assert_built_in_only(report, stored_tables)


def test_mix_samples_whole_documents_and_is_deterministic_per_seed(spark, skewed):
    docs = with_conflicting_columns(
        make_df(spark, skewed + skewed[300:330], SOURCED_DOCUMENTS_SCHEMA), "copies key"
    )
    weights = make_df(
        spark,
        [("hot", 2), ("Z", 1), (None, 1), ("é", -1), ("", None)],
        "source string, weight bigint",
    )
    settings = MixSettings(share=0.8)
    mixed = rows(mix_sources(docs, weights, settings))
    input_counts = Counter(rows(docs))
    word_counts = Counter()
    assert all(count <= 3 * input_counts[row] for row, count in Counter(mixed).items())
    for row in mixed:
        word_counts[row[2]] += len(split_words(row[1]))
    quarter_budget = 0.2 * sum(
        len(split_words(row[1])) for row in input_counts.elements()
    )
    assert word_counts == pytest.approx(
        {"hot": 2 * quarter_budget, "Z": quarter_budget, None: quarter_budget}, abs=50
    )
    assert rows(mix_sources(docs.repartition(5), weights, settings)) == mixed
    assert rows(mix_sources(docs, weights, MixSettings(share=0.8, seed=1))) != mixed


@pytest.mark.parametrize(
    "docs, plan", [([], []), ([(1, None, None)], [(1, None, 0, 0, 0, 0.0, 0)])]
)
def test_plan_mix_handles_input_without_words(spark, docs, plan):
    docs = make_df(spark, docs, SOURCED_DOCUMENTS_SCHEMA)
    assert rows(plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))) == plan
