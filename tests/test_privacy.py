"""Tests for visit log pseudonymization and retention purges. All names and secrets are synthetic."""

import hmac
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, lit

from tallymill.jobs import loads, privacy
from tallymill.plans.folder import DataFolder
from tallymill.plans.visits_sql import RELEASED_DETAILS, VISITOR_RETENTION_PURGE
from tallymill.sources.files import Location
from tallymill.visits.archive import VisitArchive
from tallymill.visits.release import pseudonymize, release_visits
from tests.costs import measure_job
from tests.support import (
    SimulatedCrash,
    run_sql,
    assert_matches_sql,
    assert_rows,
    rows,
    make_df,
    make_visit_line,
)

LOG_SCHEMA = "line_no bigint, line string"


@pytest.mark.parametrize("tables", ["medium", "messy"])
def test_release_suppresses_details_shared_by_fewer_than_five_visitors(
    spark, request, tables, tmp_path, caplog
):
    data_dir = request.getfixturevalue(tables)
    output_path = str(tmp_path / "out")
    lines_df = DataFolder(spark, data_dir).visit_lines
    expected = [
        (
            line_no,
            hmac.digest(b"made up", name.encode(), "sha256").hex(),
            *released_fields,
        )
        for line_no, name, *released_fields in run_sql(data_dir, RELEASED_DETAILS)
    ]
    assert_rows(
        privacy.write_pseudonymized_visits(lines_df, output_path, b"made up"), expected
    )
    assert_rows(spark.read.parquet(output_path), [row[1:] for row in expected])
    suppressed_count = sum(row[3] is None for row in expected)
    assert (
        f"withheld {suppressed_count}; left out {lines_df.count() - len(expected)}"
        in caplog.text
    )


@pytest.mark.parametrize("records", [[], [(1, None), (2, "short")]])
def test_release_without_valid_visits_is_empty_and_logs_summary(
    spark, records, tmp_path, caplog
):
    assert privacy.write_pseudonymized_visits(
        make_df(spark, records, LOG_SCHEMA), str(tmp_path / "out"), b"made up"
    ).isEmpty()
    assert f"withheld 0; left out {len(records)}" in caplog.text


@pytest.mark.parametrize("visitors, period", [(1, None), (24_000, "2024-01-05")])
def test_release_avoids_task_skew_on_high_volume_day(
    spark, tmp_path, configure, visitors, period
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    line_col = format_string(make_visit_line("DOE%d,JOHN,A"), col("id") % visitors)
    lines_df = spark.range(24_000).select(
        col("id").alias("line_no"), line_col.alias("line")
    )
    metrics = measure_job(spark, tmp_path, lambda: release_visits(lines_df, b"made up"))
    assert rows(metrics.result.groupBy("period").count()) == [(period, 24_000)]
    assert metrics.most_rows_in_a_task < 24_000 / 2


def test_pseudonymize_accepts_long_secret_and_rejects_empty_secret(spark):
    secret = b"made up " * 20
    assert rows(spark.range(1).select(pseudonymize(lit("É"), secret))) == [
        (hmac.digest(secret, "É".encode(), "sha256").hex(),)
    ]
    with pytest.raises(ValueError):
        pseudonymize(lit("A"), b"")


def test_purge_recovers_from_crash_and_removes_purged_names_from_all_files(
    spark, small, tmp_path, monkeypatch
):
    archive = VisitArchive(spark, str(tmp_path))
    original_create_text = Location.create_text
    archive.add("log", DataFolder(spark, small).visit_lines)
    assert archive.purge("2023-06-01") > 0
    totals_before_crash = rows(archive.monthly_visits())

    def crash_after_totals_commit(commit_marker: Location, text: str) -> None:
        if "/visits/" in str(commit_marker):
            raise SimulatedCrash("stopped on purpose")
        original_create_text(commit_marker, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "create_text", crash_after_totals_commit)
        archive.purge("2024-09-01")
    assert rows(archive.monthly_visits()) == totals_before_crash
    assert archive.purge("2024-01-01") > 0 == archive.purge("2024-01-01")
    assert_matches_sql(archive.monthly_visits(), small, VISITOR_RETENTION_PURGE)
    all_files_df = spark.read.parquet(
        str(tmp_path / "visits" / "data"), recursiveFileLookup=True
    )
    assert all_files_df.join(archive.visits(), "visitor", "left_anti").isEmpty()


def test_purge_logs_directories_from_previous_runs_without_deleting_them(
    spark, small, tmp_path, caplog
):
    loads.load_visit_table(
        DataFolder(spark, small).visit_lines, str(tmp_path), batch="log"
    )
    (previous_run_dir,) = Path(tmp_path, "visits", "data").iterdir()
    assert privacy.purge_visitors(spark, str(tmp_path), cut_off="2024-01-01") > 0
    assert (
        previous_run_dir.exists()
        and f"{previous_run_dir} to complete the purge" in caplog.text
    )
