"""Test that samples are exactly sized, unbiased and reproducible."""

import math
from collections import Counter

import pytest

from tallymill.operators import sampling
from tallymill.operators.sampling import sample_exact, sample_exact_by, ticket
from tallymill.plans import batches, steps, streams, visits
from tallymill.plans.folder_sql import VISITS
from tests.support import run_sql, make_lines_df, sum_plan_metric, rows


def is_near_expected_count(count: int, total: int, fraction: float) -> bool:
    return abs(count - fraction * total) <= 2 * math.sqrt(total) + 6


def read_valid_lines(data_dir: str) -> dict[int, str]:
    return dict(
        run_sql(
            data_dir,
            f"WITH {VISITS} SELECT line_no, replace(line, ' ', '') FROM visits",
        )
    )


@pytest.mark.parametrize("percentage", [0, 1, 37, 99, 100])
def test_selects_rows_with_smallest_sampling_keys(spark, monkeypatch, percentage):
    monkeypatch.setattr(sampling, "MAX_ROWS_AT_CUT", 2)
    ids_df = spark.range(9_999)
    expected_df = ids_df.orderBy(ticket(3, "id")).limit(9_999 * percentage // 100)
    assert rows(sample_exact(ids_df, percentage, 3, "id")) == rows(expected_df)


def test_duplicates_are_sampled_individually_regardless_of_partitioning(
    spark, monkeypatch
):
    lines = ["hot"] * 1_000 + [None] * 500 + [f"line {n % 900}" for n in range(1_500)]
    sample = rows(sample_exact(make_lines_df(spark, lines), 30))
    counts = Counter(line for (line,) in sample)
    assert len(sample) == 900 and counts <= Counter(lines)
    assert is_near_expected_count(counts["hot"], 1_000, 0.3) and is_near_expected_count(
        counts[None], 500, 0.3
    )
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 7)
    assert (
        rows(sample_exact(make_lines_df(spark, reversed(lines)).repartition(5), 30))
        == sample
    )
    assert rows(sample_exact(make_lines_df(spark, lines), 30, seed=1)) != sample


@pytest.mark.parametrize("id_col", [None, "id"])
def test_unique_rows_are_not_shuffled_or_materialized(spark, stored_tables, id_col):
    lines_df = spark.range(5_000).selectExpr(
        "id", "repeat(md5(string(greatest(id, 9))), 30) AS line"
    )
    sample_df = sample_exact(
        lines_df if id_col else lines_df.drop("id"), 10, id_col=id_col
    )
    assert sample_df.count() == 500
    assert sum(table.rows for table in stored_tables if "line" in table.columns) == (
        0 if id_col else 1
    )
    assert sum_plan_metric(sample_df, "Exchange", "shuffleRecordsWritten") == 0


@pytest.mark.parametrize("percentage", [-1, 101, 10.5])
def test_rejects_invalid_percentages(spark, percentage):
    with pytest.raises(ValueError):
        sample_exact(spark.range(1), percentage)
    with pytest.raises(ValueError):
        sample_exact_by(spark.range(1), "id", percentage, "id")


def test_visit_sample_is_unbiased_ten_percent(spark, medium):
    population = Counter(read_valid_lines(medium).values())
    sample = Counter(line for (line,) in rows(visits.visit_sample(spark, medium)))
    assert sample.total() == population.total() // 10 and sample <= population
    for substring in ("OFFICE,TOURS", "GUEST,UNNAMED", "/2023", ",WEB,"):
        match_counts = [
            sum(n for line, n in counts.items() if substring in line)
            for counts in (sample, population)
        ]
        assert is_near_expected_count(*match_counts, 0.1)


def test_records_sampled_by_line_number_are_distinct(spark, medium):
    sample = [row.line_no for row in steps.sample_exact(spark, medium).collect()]
    population = read_valid_lines(medium)
    assert (
        len(set(sample)) == len(sample) == len(population) // 10
        and set(sample) <= population.keys()
    )


@pytest.mark.parametrize("tables", ["medium", "messy"])
def test_sampled_reports_match_stored_sample(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    output_rows = rows(batches.visitor_log_batch(spark, data_dir))
    sample = [line for job, line in output_rows if job == "visit_sample"]
    population = Counter(read_valid_lines(data_dir).values())
    assert (
        len(sample) == population.total() * 90 // 100 and Counter(sample) <= population
    )

    records = [line.split(",") + [""] * 24 for line in sample]
    pair_counts = Counter(
        " ".join([*fields[:3], "<-------", *fields[19:21]]) for fields in records
    )
    top_pairs = sorted(sorted(pair_counts.items(), key=lambda item: item[::-1])[-10:])
    assert rows(visits.top_visitor_pairs(spark, data_dir)) == top_pairs
    assert {line for job, line in output_rows if job == "top_visitor_pairs"} == {
        f"{pair}\t{n}" for pair, n in top_pairs
    }

    stats = rows(visits.visitor_stats(spark, data_dir))
    counts = Counter(" ".join(fields[:3]) for fields in records)
    assert all(count == counts[name] for name, _, _, count in stats)
    assert {line for job, line in output_rows if job == "visitor_stats"} == {
        f"{name}\t{first_visit:%m/%d/%Y %H:%M}\t{last_visit:%m/%d/%Y %H:%M}\t{count}"
        for name, first_visit, last_visit, count in stats
    }


def test_sampled_visitor_stats_are_bounded_by_full_log_stats(spark, medium):
    full_stats = {
        name: stats
        for name, *stats in run_sql(medium, f"WITH {VISITS} SELECT * FROM spans")
    }
    sample_stats = {
        name: stats for name, *stats in rows(visits.visitor_stats(spark, medium))
    }
    for name, (first_visit, last_visit, count) in sample_stats.items():
        assert full_stats[name][0] <= first_visit <= last_visit <= full_stats[name][1]
        assert count <= full_stats[name][2] and is_near_expected_count(
            count, full_stats[name][2], 0.9
        )
    one_time_visitors = {name for name, stats in full_stats.items() if stats[2] == 1}
    assert is_near_expected_count(
        len(one_time_visitors & sample_stats.keys()), len(one_time_visitors), 0.9
    )


def test_stratified_sample_is_proportional_per_visitee(spark, medium):
    expected_counts = run_sql(
        medium, f"WITH {VISITS} SELECT visitee, count(*) // 10 FROM visits GROUP BY ALL"
    )
    sample = rows(visits.visit_sample_by_visitee(spark, medium))
    population = read_valid_lines(medium)
    assert Counter(visitee for _, visitee, _ in sample) == Counter(
        dict(expected_counts)
    )
    assert len(
        {line_no for line_no, _, line in sample if population[line_no] == line}
    ) == len(sample)


def test_streaming_sample_is_not_biased_by_record_order(spark, medium):
    sample = dict(rows(streams.stream_visit_sample(spark, medium)))
    population = read_valid_lines(medium)
    assert len(sample) == 500 and sample.items() <= population.items()
    median_line_no = sorted(population)[len(population) // 2]
    assert is_near_expected_count(
        sum(line_no < median_line_no for line_no in sample), 500, 0.5
    )
