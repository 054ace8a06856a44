"""Test the text jobs through the CLI. All titles, links and visitors are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tallymill.cli import COMMANDS, build_parser, run
from tallymill.jobs import links as link_jobs
from tallymill.jobs import titles as title_jobs
from tests.support import (
    rows,
    write_text_file,
    make_visit_line,
    write_tables,
    read_output_lines,
)

TITLES = [
    "The_Lord_of_the_Rings",
    "Lord_of_War_(film)",
    "War_and_Peace",
    "A_Ring,_a_Lord;_a_WAR!",
    "Peace-Film",
    "",
    "Rock'n'Roll_&_War",
]
LINKS = ["1: 2 3 3", "2: 3 4", "3: 4", "5: 5", "6:", "", "7 2 10", "8: 9"]
VISIT_LOG = [
    make_visit_line("DOE,JOHN,A", "KIM,LEE", "1/5/2010 9:30"),
    make_visit_line("DOE,JOHN,A", "KIM,LEE", "1/5/2010 14:00"),
    make_visit_line("DOE,JOHN,A", "RAY,ANN", "3/1/2010 10:00", cancelled="C"),
    make_visit_line("VAN DYK,EVA,", "KIM,LEE", "2/2/2010 8:15"),
    make_visit_line("VANDYK,EVA,", "KIM,LEE", "n/a", issued=" "),
    make_visit_line("ROE,SAM,B", "RAY,ANN", "4/4/2010 11:00", cancelled="C"),
    make_visit_line("POE,MAX,C", "RAY,ANN", "5/5/2010 12:00", issued=""),
    make_visit_line("POE,MAX,C", "RAY,ANN", ""),
]
EXPECTED_TOP_PAIRS = [
    "VANDYK EVA  <------- KIM LEE\t2",
    "DOE JOHN A <------- KIM LEE\t2",
    "ROE SAM B <------- RAY ANN\t1",
    "DOE JOHN A <------- RAY ANN\t1",
]
EXPECTED_VISITOR_REPORT = [
    "DOE JOHN A\t01/05/2010 09:30\t01/05/2010 14:00\t3",
    "VANDYK EVA \t02/02/2010 08:15\t02/02/2010 08:15\t2",
]


@pytest.fixture
def command(spark):
    return lambda *args: run(spark, build_parser().parse_args(list(map(str, args))))


@pytest.fixture
def titles(tmp_path):
    return write_text_file(tmp_path / "titles", TITLES)


@pytest.fixture
def links(tmp_path):
    return write_text_file(tmp_path / "links", LINKS)


@pytest.fixture
def log(tmp_path):
    return write_text_file(tmp_path / "log", VISIT_LOG)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0
    assert f"tallymill {name}" in capsys.readouterr().out


def test_delimiter_and_stop_word_files_override_defaults(command, tmp_path, out):
    titles = write_text_file(tmp_path / "titles", ['The a]b^"c" \\War'])
    delimiters = write_text_file(tmp_path / "delimiters", ["]^", "\\"])
    stop_words = write_text_file(tmp_path / "stop", ["b", "War"])
    command(
        "word-count",
        titles,
        out,
        "--delimiters",
        delimiters,
        "--stop-words",
        stop_words,
    )
    assert sorted(read_output_lines(out)) == ['"c" \t1', "the a\t1", "war\t1"]


def test_top_words_breaks_ties_by_word_descending(command, titles, out):
    command("top-words", titles, out, "--n", 3)
    assert read_output_lines(out) == ["war\t4", "lord\t3", "peace\t2"]


def test_top_word_stats_are_written_in_fixed_order(command, titles, out):
    command("top-word-stats", titles, out, "--n", 5)
    assert read_output_lines(out) == [
        "Mean\t2",
        "Sum\t12",
        "Min\t1",
        "Max\t4",
        "Var\t1",
    ]


def test_top_words_from_counts_returns_skipped_line_count(spark, tmp_path, out):
    counts = write_text_file(
        tmp_path / "counts", ["a\t1", "b\t5", "a\t9", "a\t1\t1", "c"]
    )
    assert title_jobs.top_words_from_counts(spark, counts, str(out)) == 2
    assert read_output_lines(out) == ["a\t10", "b\t5"]


def test_orphans_include_isolated_pages_and_exclude_self_linked_pages(
    command, links, out
):
    command("orphan-pages", links, out)
    assert read_output_lines(out) == ["1", "6", "7", "8"]


def test_top_links_writes_count_first_and_sorts_ids_numerically(command, links, out):
    command("top-links", links, out, "--n", 4)
    assert read_output_lines(out) == ["3\t3", "2\t4", "2\t2", "1\t10"]


@pytest.mark.parametrize(
    "league, ranks",
    [
        ("2 3 4 5 6", ["2\t1", "3\t3", "4\t1", "5\t0"]),
        ("3 6", ["3\t0"]),
        ("9 10", ["9\t0", "10\t0"]),
        ("", []),
    ],
)
def test_league_rank(spark, links, tmp_path, out, league, ranks):
    league = write_text_file(tmp_path / "league", league.split())
    assert link_jobs.league_rank(spark, links, str(out), league=league) == 1
    assert read_output_lines(out) == ranks


@pytest.mark.parametrize("job", [link_jobs.orphan_pages, link_jobs.top_links])
@pytest.mark.parametrize("good", [[], ["1: 1"], ["1: 2"]])
def test_skipped_link_lines_are_reported(spark, tmp_path, out, caplog, job, good):
    links = write_text_file(tmp_path / "links", [*good, "1: x", "", "# note"])
    assert job(spark, links, str(out)) == 3
    assert "skipped 3 unusable lines" in caplog.text


def test_strict_mode_rejects_invalid_ids_but_allows_blank_lines(
    command, links, tmp_path, out, caplog
):
    assert command("top-links", links, out, "--strict") == 0
    invalid_links = write_text_file(tmp_path / "bad", ["1: 2", "3: 4.0"])
    assert command("top-links", invalid_links, tmp_path / "other", "--strict") == 1
    assert "3: 4.0" in caplog.text


def test_reversing_graph_twice_returns_distinct_links(command, links, tmp_path, out):
    command("backlink-lines", links, tmp_path / "reversed", "--block-size", 1)
    command("backlink-lines", tmp_path / "reversed", out)
    assert sorted(read_output_lines(out)) == [
        "1: 2 3",
        "2: 3 4",
        "3: 4",
        "5: 5",
        "7: 2 10",
        "8: 9",
    ]


@pytest.mark.parametrize(
    "percentage, size", [(0, 0), (10, 0), (50, 3), (90, 5), (100, 6)]
)
def test_visit_sample_contains_only_valid_records(command, log, out, percentage, size):
    command("visit-sample", log, out, "--percentage", percentage)
    assert len(read_output_lines(out)) == size
    assert Counter(read_output_lines(out)) <= Counter(
        line.replace(" ", "") for line in VISIT_LOG[:6]
    )


@pytest.mark.parametrize(
    "job", ["visit-sample", "top-visitor-pairs", "visitor-stats", "visitor-log-batch"]
)
@pytest.mark.parametrize("percentage", [-1, 101])
def test_out_of_range_percentage_is_rejected(command, log, out, job, percentage):
    assert command(job, log, out, "--percentage", percentage) == 1
    assert not out.exists()


def test_top_visitor_pairs(command, log, out):
    command("top-visitor-pairs", log, out, "--percentage", 100)
    assert read_output_lines(out) == EXPECTED_TOP_PAIRS
    command(
        "top-visitor-pairs", log, out, "--percentage", 100, "--keep-spaces", "--replace"
    )
    assert "VAN DYK EVA  <------- KIM LEE\t1" in read_output_lines(out)


def test_visitor_stats_in_both_time_modes(command, log, out):
    command("visitor-stats", log, out, "--percentage", 100)
    assert read_output_lines(out) == EXPECTED_VISITOR_REPORT
    command(
        "visitor-stats",
        log,
        out,
        "--percentage",
        100,
        "--time-mode",
        "legacy",
        "--replace",
    )
    assert read_output_lines(out) == [
        "DOE JOHN A\t01/05/2010 14:00\t01/06/2010 09:06\t3",
        "VANDYK EVA \t02/02/2010 08:15\t02/02/2010 08:15\t2",
    ]


def test_overwrite_requires_replace_flag_and_keeps_backup(
    command, titles, tmp_path, out
):
    command("top-words", titles, out, "--n", 1)
    assert command("top-words", titles, out, "--n", 2) == 1
    assert read_output_lines(out) == ["war\t4"]
    assert command("top-words", titles, out, "--n", 2, "--replace") == 0
    assert read_output_lines(out) == ["war\t4", "lord\t3"]
    (backup_dir,) = tmp_path.glob("_out.replaced-*")
    assert read_output_lines(backup_dir) == ["war\t4"]


def test_failed_overwrite_preserves_existing_output(command, links, tmp_path, out):
    command("orphan-pages", links, out)
    invalid_links = write_text_file(tmp_path / "bad", ["1: x"])
    assert command("orphan-pages", invalid_links, out, "--strict", "--replace") == 1
    assert read_output_lines(out) == ["1", "6", "7", "8"]


def test_batch_stops_on_failure_and_completes_on_rerun(
    command, titles, links, tmp_path, out
):
    options = (
        out,
        "--league",
        write_text_file(tmp_path / "league", ["3"]),
        "--strict",
        "--n",
        1,
    )
    invalid_links = write_text_file(tmp_path / "bad", ["1: x"])
    assert command("title-and-link-batch", titles, invalid_links, *options) == 1
    assert read_output_lines(out / "top_words") == ["war\t4"]
    assert not (out / "top_links").exists()
    (out / "top_links").mkdir()
    write_text_file(out / "top_links" / "part-left-by-a-stopped-run", ["0\t0"])
    assert command("title-and-link-batch", titles, links, *options) == 0
    assert read_output_lines(out / "top_words") == ["war\t4"]
    assert read_output_lines(out / "top_links") == ["3\t3"]
    assert read_output_lines(out / "league_rank") == ["3\t0"]


def test_batch_can_run_single_named_job(command, titles, links, out):
    assert (
        command(
            "title-and-link-batch", titles, links, out, "--league", links, "--only", "x"
        )
        == 1
    )
    command(
        "title-and-link-batch",
        titles,
        links,
        out,
        "--league",
        links,
        "--only",
        "top_links",
    )
    assert [folder.name for folder in out.iterdir()] == ["top_links"]


def test_visitor_batch_does_not_revalidate_sample(command, log, out):
    for _ in range(2):
        assert command("visitor-log-batch", log, out, "--percentage", 100) == 0
        assert len(read_output_lines(out / "visit_sample")) == 6
        assert read_output_lines(out / "top_visitor_pairs") == EXPECTED_TOP_PAIRS
        assert read_output_lines(out / "visitor_stats") == EXPECTED_VISITOR_REPORT


def test_standalone_visitor_jobs_use_same_sample_as_batch(command, tmp_path, out):
    log = write_text_file(
        tmp_path / "log",
        [
            make_visit_line(f"N{n % 30},A,", appointment=f"U{n % 70}")
            for n in range(400)
        ],
    )
    options = ("--percentage", 40, "--seed", 5)
    command("visitor-log-batch", log, out, *options)
    for job in ("top_visitor_pairs", "visitor_stats"):
        command(job.replace("_", "-"), log, tmp_path / job, *options)
        assert read_output_lines(tmp_path / job) == read_output_lines(out / job)


def test_built_in_report_is_written_as_parquet(spark, command, messy, out):
    assert command("report", "top_links", messy, out) == 0
    assert rows(spark.read.parquet(str(out)))[-1][1] == 3


def test_table_and_stream_commands_read_parquet(spark, command, messy, tmp_path, out):
    spark.read.parquet(f"{messy}/link_lines.parquet").write.parquet(
        str(tmp_path / "arrivals")
    )
    assert command("load-link-edges", tmp_path / "arrivals", out, "--batch", "one") == 0
    league = f"{messy}/league_lines.parquet"
    assert (
        command(
            "stream-league-rank", tmp_path / "arrivals", out, "--league-lines", league
        )
        == 0
    )
    assert {"edges", "sources", "quarantine", "ranking"} <= {
        folder.name for folder in out.iterdir()
    }


def test_invalid_league_ids_are_counted_or_rejected(
    command, links, tmp_path, out, caplog
):
    league = write_text_file(
        tmp_path / "league", ["3", "03", "", "1", "#4", "4x", "99"]
    )
    assert command("league-rank", links, out, "--league", league) == 0
    assert f"2 lines of {league} hold no page id" in caplog.text
    assert (
        command(
            "audit-league", links, tmp_path / "audit", "--league", league, "--strict"
        )
        == 1
    )
    assert command("audit-league", links, tmp_path / "audit", "--league", league) == 0
    expected_counts = {"bad_id": 2, "blank": 1, "orphan": 1, "ranked": 2, "unknown": 1}
    assert all(
        f"status {status}: {count}" in caplog.text
        for status, count in expected_counts.items()
    )


def test_table_commands_read_imported_text(
    spark, command, titles, links, log, tmp_path, out
):
    desk_dir = tmp_path / "logs" / "desk=north"
    desk_dir.mkdir(parents=True)
    write_text_file(desk_dir / "2010-06-01.txt", VISIT_LOG)
    assert (
        command(
            "import-text",
            out,
            "--titles",
            titles,
            "--links",
            links,
            "--log",
            tmp_path / "logs",
        )
        == 0
    )
    assert command("import-text", out, "--titles", titles) == 1
    assert command("import-text", tmp_path / "undated", "--log", log) == 1
    first_visit = rows(spark.read.parquet(str(out / "visit_lines.parquet")))[0]
    assert first_visit == (1, "north", date(2010, 6, 1), VISIT_LOG[0])
    assert (
        command(
            "load-visit-table",
            out / "visit_lines.parquet",
            tmp_path / "store",
            "--batch",
            "one",
        )
        == 0
    )
    assert command("report", "orphan_report", out, tmp_path / "orphans") == 0
    assert rows(spark.read.parquet(str(tmp_path / "orphans")))[0][:2] == (1, TITLES[0])


def test_merge_duplicate_pages_writes_redirects_and_link_lines(
    spark, command, tmp_path, out
):
    titles = [
        (1, "War_and_Peace"),
        (2, "war and peace!"),
        (3, "WAR-AND-PEACE"),
        (4, None),
        (5, ""),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        title_lines=titles,
        link_lines=[(1, "1: 4 2 5"), (2, "4: 3 2"), (3, "3:")],
    )
    command(
        "merge-duplicate-pages",
        f"{data_dir}/title_lines.parquet",
        f"{data_dir}/link_lines.parquet",
        out,
    )
    assert rows(spark.read.parquet(str(out / "redirects"))) == [(1, 2), (3, 2)]
    assert sorted(read_output_lines(out / "links")) == ["2:", "2: 4 2 5", "4: 2 2"]
