"""Test that loads and merges produce the same tables regardless of batching, reruns or interruptions."""

from contextlib import suppress
from datetime import date

import pytest

from tallymill.jobs import loads, merges
from tallymill.links.adjacency import distinct_links
from tallymill.links.history import LinkHistory
from tallymill.plans import links_sql, titles_sql, visits_sql
from tallymill.plans.batches_sql import REJECTED_LINES
from tallymill.plans.folder import DataFolder
from tallymill.sources.batch_table import quarantine
from tallymill.sources.tables import SCHEMAS
from tests.support import SimulatedCrash, run_sql, assert_matches_sql, rows, make_df


@pytest.fixture
def data(spark, messy) -> DataFolder:
    return DataFolder(spark, messy)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def retry_and_rerun(job, *args, **kwargs):
    """Retry a job after simulated crashes until it succeeds, then rerun it to exercise idempotency."""
    while True:
        with suppress(SimulatedCrash):
            job(*args, **kwargs)
            return job(*args, **kwargs)


def test_link_load_writes_edges_and_quarantines_invalid_ids(
    spark, messy, data, store, stops_once_per_receipt
):
    edges = retry_and_rerun(
        loads.load_link_edges, data.table("link_lines"), store, batch="crawl"
    )
    assert_matches_sql(edges, messy, links_sql.LINK_EDGE_LOAD)
    invalid_rows = run_sql(
        messy,
        f"SELECT line_no, line, reason FROM ({REJECTED_LINES}) WHERE reason = 'bad_id'",
    )
    assert rows(quarantine(spark, store, "link_lines").read()) == sorted(invalid_rows)


def test_visit_load_partitions_by_month_without_losing_rows(
    spark, messy, data, store, stops_once_per_receipt
):
    for batch, lines in data.deliveries("visit_lines").items():
        visits = retry_and_rerun(loads.load_visit_table, lines, store, batch=batch)
    assert_matches_sql(visits.drop("visit_month"), messy, visits_sql.VISIT_TABLE_LOAD)
    partition_dirs = {path.split("/")[-2] for path in visits.inputFiles()}
    assert {"visit_month=2024-06", "visit_month=untimed"} <= partition_dirs
    quarantined = quarantine(spark, store, "visit_lines").read().drop("reason")
    assert rows(quarantined) == rows(
        data.visit_lines.join(visits, "line_no", "left_anti")
    )


def test_both_word_merges_apply_with_same_batch_id(
    spark, messy, data, store, stops_once_per_receipt
):
    counts = data.as_text("count_lines")
    retry_and_rerun(
        merges.merge_titles, data.titles, store, batch="2024-11-04", **data.word_lists
    )
    totals = retry_and_rerun(
        merges.merge_count_files, spark, counts, store, batch="2024-11-04"
    )
    assert_matches_sql(totals, messy, titles_sql.WORD_COUNT_MERGE)


def test_both_link_merges_apply_with_same_batch_id_and_log_skipped_rerun(
    spark, store, caplog
):
    merges.merge_crawl(
        make_df(spark, [(1, "1: 2")], SCHEMAS["link_lines"]), store, batch="2024-11-04"
    )
    for line, expect_skipped in (("1: 3", False), ("1: 4", True)):
        fetches = make_df(spark, [(1, None, line)], SCHEMAS["recrawl_lines"])
        assert rows(merges.merge_refetches(fetches, store, batch="2024-11-04")) == [
            (1, [3], 1, "replaced")
        ]
        assert ("skipped batch 'refetches/2024-11-04'" in caplog.text) == expect_skipped


def test_load_and_merge_both_quarantine_rows_with_same_batch_id(spark, store):
    for line_no, job in enumerate(
        (loads.load_visit_table, merges.merge_visit_corrections)
    ):
        job(
            make_df(
                spark, [(line_no, None, date(2024, 1, 1), "")], SCHEMAS["visit_lines"]
            ),
            store,
            batch="day",
        )
    assert quarantine(spark, store, "visit_lines").read().count() == 2


def test_late_arriving_fetches_correct_link_history(
    spark, messy, data, store, stops_once_per_receipt, caplog
):
    fetches = data.table("recrawl_lines")
    is_late = "fetched_at IS NULL OR fetched_at < '2024-10-15'"
    history = retry_and_rerun(
        merges.merge_link_history,
        fetches.filter(f"NOT ({is_late})"),
        store,
        batch="first",
    )
    assert history.filter("valid_from IS NULL OR valid_to IS NOT NULL").isEmpty()
    crawl = data.table("link_lines")
    history = retry_and_rerun(
        merges.merge_link_history,
        fetches.filter(is_late),
        store,
        batch="late",
        link_lines=crawl,
    )
    assert_matches_sql(history, messy, links_sql.LINK_HISTORY)
    assert "unusable or untimed lines" in caplog.text
    assert rows(LinkHistory(spark, store).links_as_of("2024-09-30")) == rows(
        distinct_links(data.adjacency)
    )


def test_older_fetches_never_overwrite_newer_ones(
    spark, messy, data, store, stops_once_per_receipt
):
    for batch, lines in reversed(data.deliveries("recrawl_lines").items()):
        retry_and_rerun(merges.merge_refetches, lines, store, batch=batch)
    links = retry_and_rerun(
        merges.merge_crawl, data.table("link_lines"), store, batch="crawl"
    )
    assert_matches_sql(links, messy, links_sql.LINK_RECRAWL_MERGE)
    assert not quarantine(spark, store, "recrawl_lines").read().isEmpty()
    links = retry_and_rerun(
        merges.merge_refetches, data.table("recrawl_lines"), store, batch="redelivered"
    )
    assert_matches_sql(links, messy, links_sql.LINK_RECRAWL_MERGE)


def test_older_records_never_overwrite_newer_ones(
    spark, messy, data, store, stops_once_per_receipt
):
    for batch, lines in reversed(data.deliveries("visit_lines").items()):
        records = retry_and_rerun(
            merges.merge_visit_corrections, lines, store, batch=batch
        )
    assert_matches_sql(
        records.drop("file_date"), messy, visits_sql.VISIT_CORRECTIONS_MERGE
    )
    merged_count = sum(row.deliveries for row in records.collect())
    assert (
        merged_count + quarantine(spark, store, "visit_lines").read().count()
        == data.visit_lines.count()
    )


def test_visitor_stats_include_records_merged_before_first_attended_visit(
    messy, data, store
):
    cancelled_lines = data.visit_lines.filter("contains(line, ',C,')")
    assert merges.merge_visitor_stats(
        cancelled_lines, store, batch="cancelled"
    ).isEmpty()
    stats = merges.merge_visitor_stats(
        data.visit_lines.exceptAll(cancelled_lines), store, batch="others"
    )
    assert_matches_sql(stats, messy, visits_sql.VISITOR_STATS_MERGE)
