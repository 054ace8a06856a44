"""Test that streaming jobs produce correct results regardless of file order or crash point."""

import os
import random
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.plans.catalog import REPORTS
from tallymill.plans.catalog_sql import REPORT_SQL
from tallymill.plans.folder import DataFolder
from tallymill.sources.files import Location
from tallymill.sources.tables import SCHEMAS
from tallymill.streaming import links, titles, visits
from tests.costs import measure_job
from tests.messy import messy_tables
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    rows,
    run_cases,
    write_text_file,
    make_visit_line,
)

JOBS = {
    "stream_word_count": (titles.WordCountStream, "delimiter_lines", "stop_words"),
    "stream_orphan_pages": (links.OrphanPagesStream,),
    "stream_league_rank": (links.LeagueRankStream, "league_lines"),
    "stream_recrawl_in_links": (links.RecrawlInLinksStream, "link_lines"),
    "stream_visit_load": (visits.VisitLoadStream,),
    "stream_visit_sample": (visits.VisitSampleStream,),
    "stream_top_visitor_pairs": (visits.TopVisitorPairsStream,),
    "stream_hourly_visits": (visits.HourlyVisitsStream,),
    "stream_visitor_episodes": (visits.VisitorEpisodesStream,),
}


def write_stream_input(input_dir: Path, source_table: str, records: list[tuple]) -> str:
    input_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(records, SCHEMAS[source_table]), input_dir / file_name
    )
    return str(input_dir)


def run_stream_out_of_order(spark, tmp_path: Path, job_cls, **options):
    """Stream the messy rows in random order across three files, restarting the job after each simulated crash."""
    records = messy_tables()[job_cls.source]
    random.Random(2).shuffle(records)
    for file_index in range(3):
        input_dir = write_stream_input(
            tmp_path / "in", job_cls.source, records[file_index::3]
        )
        result_df = None
        while result_df is None:
            try:
                result_df = job_cls(spark, str(tmp_path / "store"), **options).catch_up(
                    input_dir
                )
            except (SimulatedCrash, StreamingQueryException) as error:
                assert "stopped on purpose" in str(error)
    return result_df


@pytest.fixture(scope="module")
def interrupted(spark, request, messy, tmp_path_factory):
    """Return each job's result, with a crash injected after every batch commit to any of its tables."""
    original_create_text = Location.create_text
    base_dir = tmp_path_factory.mktemp("streams")

    def commit_then_crash(commit_marker: Location, text: str) -> None:
        original_create_text(commit_marker, text)
        raise SimulatedCrash("stopped on purpose")

    def run_job(name: str):
        job_cls, *static_tables = JOBS[name]
        options = {
            table: DataFolder(spark, messy).table(table) for table in static_tables
        }
        return run_stream_out_of_order(spark, base_dir / name, job_cls, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", commit_then_crash)
        return run_cases(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_input_and_post_commit_crashes(
    spark, messy, interrupted, name
):
    if name in REPORT_SQL:
        assert_matches_sql(interrupted[name].result(), messy, REPORT_SQL[name])
    else:
        assert rows(interrupted[name].result()) == rows(REPORTS[name](spark, messy))


def test_crashes_before_commit_cause_no_data_loss(
    spark, messy, tmp_path, stops_once_per_receipt
):
    loaded_df = run_stream_out_of_order(spark, tmp_path, visits.VisitLoadStream)
    assert_matches_sql(loaded_df, messy, REPORT_SQL["stream_visit_load"])
    quarantined_df = visits.VisitLoadStream(
        spark, str(tmp_path / "store")
    ).quarantine.read()
    reason_counts = rows(quarantined_df.groupBy("reason").count())
    assert reason_counts == [("blank", 2), ("no_pass", 1), ("no_time", 2), ("short", 1)]


def test_loads_new_lines_without_reading_per_line_totals(spark, tmp_path):
    records = [
        (n, None, date(2024, 2, 1), make_visit_line(appointment=f"U{n % 990}"))
        for n in range(1_000)
    ]
    job = visits.VisitLoadStream(spark, str(tmp_path / "store"))
    metrics = measure_job(
        spark,
        tmp_path,
        lambda: job.catch_up(write_stream_input(tmp_path / "in", job.source, records)),
    )
    assert metrics.result.count() == 990
    assert metrics.rows_read < 5.5 * len(records)


def test_deduplicates_within_and_across_batches_and_quarantines_all_invalid_rows(
    spark, tmp_path
):
    unique, duplicate, resent, with_space = (
        make_visit_line(name)
        for name in ("A,B,C", "D,E,F", "VANDYK,G,H", "VAN DYK,G,H")
    )
    invalid = [None, None, "", "short", "short"]
    job = visits.VisitLoadStream(spark, str(tmp_path / "store"))
    for lines in (
        [unique, duplicate, duplicate, resent, *invalid],
        [duplicate, resent, resent, with_space, with_space, *invalid],
        [],
    ):
        loaded_df = job.catch_up(
            write_stream_input(
                tmp_path / "in",
                job.source,
                [(None, None, None, line) for line in lines],
            )
        )
    assert rows(loaded_df.select("line")) == sorted(
        zip([unique, duplicate, resent, with_space])
    )
    assert rows(job.quarantine.read().groupBy("line").count()) == [
        (None, 4),
        ("", 2),
        ("short", 4),
    ]


def test_orphan_is_permanently_retracted_once_linked(spark, tmp_path):
    job = links.OrphanPagesStream(spark, str(tmp_path / "store"))
    for line, expected_orphans in [
        ("1: 2", [1]),
        ("3: 1", [3]),
        ("2:", [3]),
        ("1: 4", [3]),
        ("3: 3", []),
    ]:
        input_dir = write_stream_input(tmp_path / "in", job.source, [(0, line)])
        assert rows(job.catch_up(input_dir)) == list(zip(expected_orphans))


def test_late_arriving_visit_merges_two_sessions(spark, tmp_path):
    job = visits.VisitorEpisodesStream(spark, str(tmp_path / "store"))

    def ingest_and_get_sessions(*start_times: str) -> list[tuple]:
        records = [
            (0, None, date(2024, 2, 1), make_visit_line(start=start_time))
            for start_time in start_times
        ]
        return rows(
            job.catch_up(write_stream_input(tmp_path / "in", job.source, records)).drop(
                "visitor"
            )
        )

    first_visit = datetime(2024, 1, 1, 9)
    last_visit = datetime(2024, 1, 7, 9)
    isolated_visit = datetime(2024, 1, 10, 9, 1)
    assert (
        len(ingest_and_get_sessions("1/1/2024 9:00", "1/7/2024 9:00", "1/10/2024 9:01"))
        == 3
    )
    assert ingest_and_get_sessions("1/4/2024 9:00") == [
        (first_visit, last_visit, 3),
        (isolated_visit, isolated_visit, 1),
    ]


def test_running_job_publishes_after_each_micro_batch(spark, tmp_path):
    job = titles.WordCountStream(spark, str(tmp_path / "store"))
    query = job.start(
        write_stream_input(tmp_path / "in", job.source, [(1, "war")]),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [("war", 1)]
        write_stream_input(tmp_path / "in", job.source, [(2, "War_and_Peace")])
        query.processAllAvailable()
        assert rows(job.result()) == [("peace", 1), ("war", 2)]
    finally:
        query.stop()


def test_recrawl_counts_require_initial_crawl(spark, tmp_path):
    with pytest.raises(ValueError, match="first crawl"):
        links.RecrawlInLinksStream(spark, str(tmp_path))


def test_text_format_is_supported_only_for_line_only_jobs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_text_file(tmp_path / "in" / "links.txt", ["1: 2", "2: 3"])
    job = links.OrphanPagesStream(spark, str(tmp_path / "store"))
    job.start(str(tmp_path / "in"), file_format="text").awaitTermination()
    assert rows(job.result()) == [(1,)]
    with pytest.raises(ValueError, match="cannot read text"):
        visits.HourlyVisitsStream(spark, str(tmp_path / "other")).start(
            str(tmp_path), file_format="text"
        )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = titles.WordCountStream(spark, str(tmp_path / "store"))
    job.catch_up(write_stream_input(tmp_path / "in", job.source, [(1, "war")]))
    input_dir = write_stream_input(tmp_path / "in", job.source, [(2, "war")])
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(tmp_path / "in" / "1.parquet", (one_year_ago, one_year_ago))
    assert rows(job.catch_up(input_dir)) == [("war", 2)]
