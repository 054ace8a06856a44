"""Compare approximate reports with exact results."""

import bisect
import math

import pytest

from tallymill.jobs.loads import load_visitor_sketches
from tallymill.plans import titles, visits
from tallymill.plans.folder import DataFolder
from tallymill.plans.folder_sql import LISTED_WORDS, VISITS
from tallymill.titles.vocabulary import approx_frequent_words
from tests.support import run_sql, rows

DISTINCT_VISITORS_SQL = f"""
WITH {VISITS}
SELECT desk, coalesce(m, 'all months'), count(DISTINCT visitor)
FROM (SELECT *, strftime(visit_time, '%Y-%m') AS m FROM attended)
GROUP BY GROUPING SETS ((desk, m), (desk))"""


def assert_heavy_hitters(estimates: dict[str, int], counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {
        word for word, count in counts.items() if count >= total / 1_000
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert counts[word] >= total / 2_000
        assert abs(estimate - counts[word]) <= total / 2_000


def test_approx_frequent_words_finds_heavy_hitters_in_titles(spark, large):
    counts = dict(run_sql(large, f"WITH {LISTED_WORDS} SELECT word, cnt FROM counts"))
    assert_heavy_hitters(dict(rows(titles.approx_frequent_words(spark, large))), counts)


def test_approx_frequent_words_handles_vocabulary_larger_than_sketch(spark):
    word_expr = "if(id % 2 = 0, concat('once', id), concat('w', int(sqrt(id))))"
    lines = spark.range(400_000).selectExpr(f"{word_expr} AS line")
    counts = dict(lines.groupBy("line").count().collect())
    estimates = dict(rows(approx_frequent_words(lines)))
    assert len(estimates) > 100
    assert_heavy_hitters(estimates, counts)


def test_approx_distinct_visitors_are_within_tolerance(spark, large):
    exact = {
        (desk, month): count
        for desk, month, count in run_sql(large, DISTINCT_VISITORS_SQL)
    }
    estimates = rows(visits.approx_distinct_visitors(spark, large))
    assert len(estimates) == len(exact)
    for desk, month, estimate in estimates:
        assert abs(estimate - exact[desk, month]) <= 0.05 * exact[desk, month] + 2


def test_sketches_count_each_visitor_once_across_batches(spark, messy, tmp_path):
    for batch, lines in DataFolder(spark, messy).deliveries("visit_lines").items():
        estimates = load_visitor_sketches(lines, str(tmp_path), batch=batch)
    assert set(rows(estimates)) == set(run_sql(messy, DISTINCT_VISITORS_SQL))


@pytest.mark.parametrize("tables", ["large", "messy"])
def test_lead_time_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        WITH {VISITS} SELECT desk, list(minutes ORDER BY minutes)
        FROM (SELECT desk, date_diff('minute', booking_time, visit_time) AS minutes FROM visits)
        WHERE minutes IS NOT NULL GROUP BY desk"""
    exact = dict(run_sql(data_dir, sql))
    estimates = rows(visits.approx_lead_time_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for desk, count, *quantiles in estimates:
        assert count == len(exact[desk])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in exact[desk]
            assert (
                bisect.bisect_left(exact[desk], value) <= (probability + 0.002) * count
            )
            assert (
                bisect.bisect_right(exact[desk], value) >= (probability - 0.002) * count
            )


def test_sample_confidence_intervals_cover_exact_counts(spark, large):
    exact = dict(
        run_sql(
            large, f"WITH {VISITS} SELECT visitee, count(*) FROM visits GROUP BY ALL"
        )
    )
    estimates = {
        row.visitee: row
        for row in visits.sampled_visitee_estimates(spark, large).collect()
    }
    total = sum(exact.values())
    assert sum(row.drawn for row in estimates.values()) == total // 10
    for row in estimates.values():
        assert row.est_visits == pytest.approx(row.drawn * total / (total // 10))
        assert (
            row.low
            <= row.est_visits
            <= row.high
            <= row.low + 50 * math.sqrt(row.drawn) + 50
        )
    for name, count in exact.items():
        estimate = estimates[name].est_visits if name in estimates else 0
        assert abs(estimate - count) <= 20 * math.sqrt(count) + 60
    covered = [
        estimates[name].low <= count <= estimates[name].high
        for name, count in exact.items()
        if count >= 100
    ]
    assert len(covered) >= 100 and sum(covered) >= 0.9 * len(covered)
