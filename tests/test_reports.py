"""Check the built-in reports against their reference SQL and validate their physical plans."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.plans.catalog import REPORTS
from tallymill.plans.catalog_sql import REPORT_SQL
from tallymill.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    physical_plan,
    run_cases,
    make_visit_line,
    write_tables,
)

FORBIDDEN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

REPORTS_WITH_LARGE_INPUT_PATH = (
    "backlink_lines",
    "co_visitors",
    "duplicate_page_merge",
    "frequent_visitee_sets",
    "league_edges",
    "league_rank",
    "link_recrawl_merge",
    "orphan_adopters",
    "page_triangles",
    "recrawl_popularity_changes",
    "related_pages",
    "similar_link_pages",
    "similar_visitor_names",
    "sorted_vocabulary",
    "stream_recrawl_in_links",
    "stream_word_count",
    "title_autocomplete",
    "title_phrases",
    "visitee_monthly_league",
    "visitor_retention_purge",
)


def run_reports(spark, request, data_dir: str):
    return run_cases(request, lambda name: materialize(REPORTS[name](spark, data_dir)))


@pytest.fixture(scope="module")
def on_sample(spark, request, medium):
    return run_reports(spark, request, medium)


@pytest.fixture(scope="module")
def on_empty(spark, request, empty):
    return run_reports(spark, request, empty)


@pytest.fixture(scope="module")
def on_messy(spark, request, messy):
    """Run reports on messy data, failing any whose final or intermediate writes use a forbidden plan node."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        plan = physical_plan(df)
        assert not [node for node in FORBIDDEN_NODES if node in plan], plan
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        return run_reports(spark, request, messy)


@pytest.mark.parametrize("name", REPORT_SQL)
def test_matches_sql_on_sample_tables(on_sample, medium, name):
    assert_matches_sql(on_sample[name].result(), medium, REPORT_SQL[name])


@pytest.mark.parametrize("name", REPORTS)
def test_handles_messy_rows_without_cross_joins_or_python_udfs(on_messy, messy, name):
    result_df = on_messy[name].result()
    if name in REPORT_SQL:
        assert_matches_sql(result_df, messy, REPORT_SQL[name])
    assert not result_df.isEmpty()


@pytest.mark.parametrize("name", REPORTS)
def test_returns_no_rows_for_empty_tables(on_empty, name):
    assert on_empty[name].result().collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "visitor_report",
        "visitor_stats_legacy",
        "stream_hourly_visits",
        "visitor_cohorts",
        "peak_occupancy",
    ],
)
def test_timestamps_are_independent_of_session_time_zone(spark, messy, configure, name):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert_matches_sql(REPORTS[name](spark, messy), messy, REPORT_SQL[name])


def test_legacy_timestamp_can_roll_past_year_9999(spark, tmp_path):
    records = [(1, None, date(2024, 1, 1), make_visit_line(start="12/31/9999 23:59"))]
    report_df = REPORTS["visitor_stats_legacy"](
        spark, write_tables(tmp_path, visit_lines=records)
    )
    assert (
        report_df.selectExpr("string(last_visit)").first()[0] == "+10000-01-02 11:23:00"
    )


def test_splits_log_lines_once_and_prunes_unused_columns(spark, small):
    plan = physical_plan(REPORTS["visitor_return_gaps"](spark, small))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, small):
    assert "TakeOrderedAndProject" in physical_plan(REPORTS["top_k"](spark, small))
    assert "10, Partial" in physical_plan(
        REPORTS["top_visitors_per_visitee"](spark, small)
    )


@pytest.mark.parametrize(
    "name", ["page_flags", "page_degrees", "mutual_links", "count_by"]
)
def test_plan_has_one_scan_and_one_shuffle(spark, small, name):
    plan = physical_plan(REPORTS[name](spark, small))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
