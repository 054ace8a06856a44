"""Test the models on held-out data and small logs with known ground truth. All names are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from tallymill.jobs.models import score_cancellations, train_cancellation_model
from tallymill.models.forecast import forecast_daily_visits
from tallymill.models.identities import person_stats, resolve_persons
from tallymill.models.segments import segment_profiles, segment_visitors
from tallymill.models.topics import fit_topics
from tallymill.sources.tables import SCHEMAS
from tests.support import make_lines_df, rows, make_df, make_visit_line


def create_visit_log_df(spark, entries: list[tuple[str, str]]):
    records = [
        (n, desk, date(2024, 1, 1), line) for n, (desk, line) in enumerate(entries)
    ]
    return make_df(spark, records, SCHEMAS["visit_lines"])


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def assert_complete_recommendations(
    recs: list[tuple], seen_by_user: dict, items: set, n: int
) -> None:
    """Assert that each user gets ``n`` unseen items ranked from 1, or all unseen items if there are fewer."""
    recommended = group_by_key((u, item) for u, _, item in recs)
    ranks = group_by_key((u, rank) for u, rank, _ in recs)
    assert recommended.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        assert recommended[user] <= items and not recommended[user] & seen
        assert len(recommended[user]) == min(n, len(items) - len(seen))
        assert ranks[user] == set(range(1, len(recommended[user]) + 1))


def recommend_by_popularity(
    seen_by_user: dict, popularity: Counter, n: int
) -> set[tuple]:
    ranked_items = sorted(
        popularity, key=lambda item: (popularity[item], item), reverse=True
    )
    return {
        (user, item)
        for user, seen in seen_by_user.items()
        for item in islice((item for item in ranked_items if item not in seen), n)
    }


def test_cancellation_score_ignores_post_booking_fields(spark, tmp_path):
    train_lines = [make_visit_line(start="1/5/2024 9:30")] * 5
    test_lines = [
        make_visit_line(start="8/1/2024 9:30", **outcome)
        for outcome in ({"cancelled": "C"}, {"badge": "7"})
    ]
    log = create_visit_log_df(
        spark, [(None, line) for line in train_lines + test_lines]
    )
    model_path = str(tmp_path / "model")
    train_cancellation_model(log, model_path, before="2024-07-01")
    (_, cancelled_score), (_, attended_score) = rows(
        score_cancellations(log, model_path, str(tmp_path / "out"), since="2024-07-01")
    )
    assert 0 < cancelled_score == attended_score < 0.5


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    starts = ["1/1/2024 9:00", "1/8/2024 9:00", "1/15/2024 9:00"] * 2 + [
        "1/23/2024 9:00"
    ] * 9
    forecast = forecast_daily_visits(
        make_lines_df(spark, [make_visit_line(start=s) for s in starts]),
        "2024-01-22",
        8,
    )
    assert [visits for _, _, visits in rows(forecast)] == [2, 0, 0, 0, 0, 0, 0, 2]


def test_forecast_weights_full_history_by_half_life(spark):
    mondays = [
        date(2024, 1, 1) - timedelta(weeks=weeks_ago) for weeks_ago in range(30, 100)
    ]
    log = make_lines_df(
        spark, [make_visit_line(start=f"{day:%m/%d/%Y} 9:00") for day in mondays]
    )
    assert (
        rows(forecast_daily_visits(log, "2024-01-01", 1, half_life_weeks=500))[0][2]
        == 1
    )
    assert rows(forecast_daily_visits(log, "2024-01-01", 1))[0][2] == 0


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def test_few_distinct_visitor_profiles_get_one_segment_each(spark):
    segmented = segment_visitors(
        make_lines_df(spark, [make_visit_line(f"{name},A,") for name in "ABCCDDD"])
    )
    assert [row[:2] for row in rows(segment_profiles(segmented))] == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]


def test_topic_model_recovers_known_topics_and_materializes_words_once(
    spark, stored_tables
):
    rng = random.Random(4)
    titles = [
        (
            page,
            "_".join(
                ["Common", *(f"t{page % 3}w{rng.randrange(12)}" for _ in range(3))]
            ),
        )
        for page in range(300)
    ]
    titles_df = make_df(
        spark,
        [*titles, (300, None), (301, "the"), (302, "unique")],
        SCHEMAS["title_lines"],
    )
    labelled = rows(fit_topics(titles_df, k=8).label(titles_df, n=3))
    assert [row[1:] for row in labelled[300:302]] == [(None, None, None)] * 2
    assert labelled[302][1] is not None and labelled[302][2] == pytest.approx(
        1 / 8, abs=1e-3
    )
    assert (
        sum("item" in table.columns and table.rows > 300 for table in stored_tables)
        == 1
    )
    for page, _, confidence, words in labelled[:300]:
        assert 0 < confidence <= 1
        assert f"t{page % 3}w" in words
    assert all(
        len(true_topics) == 1
        for true_topics in group_by_key(
            (t, p % 3) for p, t, _, _ in labelled[:300]
        ).values()
    )


def test_entity_resolution_merges_name_variants_and_separates_persons_with_same_name(
    spark,
):
    def make_visits(name: str, desks: str, num_hosts: int = 1) -> list[tuple[str, str]]:
        return [
            (
                desk,
                make_visit_line(
                    name, f"HOST{desk}{n},A", booked="x", appointment=f"{desk}{n}"
                ),
            )
            for desk in desks
            for n in range(num_hosts)
        ]

    variants = ["Vandýk,eva,M", "VAN DYK,EVA,", "VANDIK,EVA,M", '"VANDYK, JR",EVA,M']
    visits_by_person = [
        make_visits("VANDYK,EVA,M", "ab", 2)
        + [visit for name in variants for visit in make_visits(name, "a")],
        make_visits("VANDYK,EVA,Z", "x"),
        make_visits("MILLER,TOM,", "ab", 2),
        make_visits("MULLER,TOM,", "ab", 2),
        make_visits("SMITH,JOHN,", "ab", 3),
        make_visits("SMITH,JOHN,", "xy", 2),
        make_visits("SMITH,ANN,B", "ab") + make_visits("SMITH,ANN,", "a"),
        make_visits("SMITH,JOE,B", "ab"),
        make_visits("SMITH,JOE,", "x"),
        make_visits("GUEST,UNNAMED,", "a") * 2,
        make_visits("GUEST,UNNAMED,", "b"),
        *(make_visits(f"{letter * 5},LEE,", "xy") for letter in "ABCD"),
    ]
    log = create_visit_log_df(
        spark, [visit for visits in visits_by_person for visit in visits]
    )
    first_line_nos = np.cumsum([0, *map(len, visits_by_person)])
    expected = [
        line_no
        for line_no, visits in zip(first_line_nos, visits_by_person)
        for _ in visits
    ]
    assert [row[2] for row in rows(resolve_persons(log))] == expected
    person_id, canonical_name, spelling_count, _, _, visit_count = rows(
        person_stats(log)
    )[0]
    assert (person_id, canonical_name, spelling_count, visit_count) == (
        0,
        "VANDYK EVA M",
        5,
        8,
    )


def test_entity_resolution_matches_typos_without_merging_persons_on_one_ambiguous_record(
    spark,
):
    def make_visits(name: str, desk: str, count: int = 1) -> list[tuple[str, str]]:
        return [
            (desk, make_visit_line(name, f"HOST{desk},A", appointment=f"{desk}{n}"))
            for n in range(count)
        ]

    visits_by_person = [
        make_visits("MILLER,TOM,", "a", 50) + make_visits("MILLER,TOM,A", "a"),
        make_visits("MULLER,TOM,A", "b", 50),
        make_visits("KOVACS,PETER,B", "c", 50)
        + make_visits("KOVACS,PETR,B", "c")
        + make_visits("KOVASC,PETER,B", "c"),
        make_visits("KOVACS,PETRE,B", "d"),
    ]
    resolved = rows(
        resolve_persons(
            create_visit_log_df(
                spark, [visit for visits in visits_by_person for visit in visits]
            )
        )
    )
    assert list(Counter(row[2] for row in resolved).values()) == list(
        map(len, visits_by_person)
    )


def test_entity_resolution_recovers_known_persons_with_first_and_last_visit(spark):
    rng = random.Random(9)

    def generate_name(num_syllables: int) -> str:
        return "".join(
            rng.choice("BDGKLMNRSTV") + rng.choice("AEIOU")
            for _ in range(num_syllables)
        )

    def add_typo(word: str) -> str:
        pos = rng.randrange(len(word) - 1)
        typo = rng.choice(
            [
                word[pos + 1],
                "X" + word[pos + 1],
                "X" + word[pos : pos + 2],
                word[pos + 1] + word[pos],
            ]
        )
        return word[:pos] + typo + word[pos + 2 :]

    last_names = [generate_name(3) for _ in range(1_500)]
    first_names = [generate_name(2) + "N" for _ in range(200)]
    names = sorted(
        {(rng.choice(last_names), rng.choice(first_names)) for _ in range(3_000)}
    )
    entries, true_ids, visit_times = [], [], []
    for person_id, (last, first) in enumerate(names):
        initial = rng.choice("ABC")
        desk = f"desk{rng.randrange(20)}"
        spellings = [(last, first, initial)] * 28 + [
            (add_typo(last), first, initial),
            (last, add_typo(first), initial),
        ]
        spellings += [(last.lower(), first, initial), (last, first, "")]
        for spelling in rng.choices(spellings, k=rng.choice([1, 1, 2, 4, 12])):
            start = datetime(2023, 1, 1) + timedelta(hours=rng.randrange(9_000))
            line = make_visit_line(
                ",".join(spelling),
                start=f"{start:%m/%d/%Y %H:%M}",
                appointment=str(len(true_ids)),
            )
            entries.append((desk, line))
            true_ids.append(person_id)
            visit_times.append(start)
    log = create_visit_log_df(spark, entries)
    predicted_ids = [row[2] for row in rows(resolve_persons(log))]

    def count_pairs(labels) -> int:
        return sum(size * (size - 1) for size in Counter(labels).values())

    assert count_pairs(zip(predicted_ids, true_ids)) > 0.99 * max(
        count_pairs(predicted_ids), count_pairs(true_ids)
    )
    time_ranges = {
        person_id: (min(times), max(times))
        for person_id, times in group_by_key(zip(predicted_ids, visit_times)).items()
    }
    assert {row[0]: row[3:5] for row in rows(person_stats(log))} == time_ranges
