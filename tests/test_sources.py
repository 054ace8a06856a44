"""Tests for text file I/O, intermediate tables and batch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.links.recrawl import crawled_rows, link_table
from tallymill.operators.screening import filter_by_keys
from tallymill.sources import scratch, text
from tallymill.sources.batch_table import BatchTable
from tallymill.sources.files import Location
from tests.support import (
    make_lines_df,
    sum_plan_metric,
    rows,
    make_df,
    write_text_file,
    read_output_lines,
)

WORD_COUNT_SCHEMA = "word string, cnt bigint"


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def add_up(counts):
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        "\ufeffmark",
        "\ufeffagain",
        "",
        ' "quoted", \\ ',
        "tab\t",
        "\U0001f600\x00",
    ]
    text.write_lines(
        make_lines_df(spark, [None, *lines]).coalesce(1), str(tmp_path / "out")
    )
    assert rows(text.read_lines(spark, str(tmp_path / "out"))) == sorted(zip(lines))


def test_embedded_newlines_require_custom_line_separator(spark, tmp_path):
    lines = ["one\ntwo", "three\r"]
    text_folder = text.TextFolder(str(tmp_path / "own"), "\x1e\n")
    text.write_lines(make_lines_df(spark, lines), text_folder)
    assert rows(text.read_lines(spark, text_folder)) == sorted(zip(lines))
    with pytest.raises(PySparkException, match="its own line ending"):
        text.write_lines(make_lines_df(spark, lines), str(tmp_path / "plain"))


def test_tsv_values_are_not_quoted_or_trimmed(spark, tmp_path):
    counts = [(' "a" ', 1), ("b\tc", 2)]
    output_path = tmp_path / "out"
    text.write_tsv(make_df(spark, counts, WORD_COUNT_SCHEMA), str(output_path))
    assert read_output_lines(output_path) == [' "a" \t1', "b\tc\t2"]
    assert (
        rows(text.read_tsv(spark, str(output_path), word="string", cnt="bigint"))
        == counts
    )


def test_records_keep_trailing_empty_fields(spark, tmp_path):
    text.write_records(
        spark.sql("SELECT array('a', '', ' b', '') AS fields"), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out") == ["a,, b,"]


def test_count_and_list_readers_support_numeric_keys(spark, tmp_path):
    path = write_text_file(tmp_path / "counts", ["007\t2", "x\t3", "8"])
    assert rows(text.read_counts(spark, path, "bigint")) == [(7, 2)]
    assert rows(text.read_list(spark, path, "page", "bigint")) == [(8,)]
    with pytest.raises(ValueError):
        text.read_list(spark, path, "page", "float")


def test_intermediate_tables_stay_in_checkpoint_dir_until_released(spark):
    df = scratch.materialize(spark.range(3))
    checkpoint_dir = urlparse(scratch.get_checkpoint_dir(spark)).path
    files = list_input_files(df)
    assert files and all(path.is_relative_to(checkpoint_dir) for path in files)
    assert scratch.materialize(df) is df
    scratch.release(df)
    assert not any(path.exists() for path in files)
    assert Path(checkpoint_dir).exists()


def test_short_lived_deletes_only_tables_created_in_scope(spark):
    existing_files = list_input_files(scratch.materialize(spark.range(3)))
    with scratch.short_lived(spark):
        scoped_files = list_input_files(scratch.materialize(spark.range(3)))
    assert all(path.exists() for path in existing_files)
    assert not any(path.exists() for path in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)
    batch_df = make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)
    assert rows(table.read()) == []
    assert [
        table.add(batch_id, batch_df) for batch_id in ("day/1*", "day 2", "day/1*")
    ] == [True, True, False]
    assert rows(BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA).read()) == [
        ("a", 1),
        ("a", 1),
    ]


def test_upserts_are_compacted_and_stale_directories_deleted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA, add_up)
    for batch_id in range(1, 9):
        table.add(
            batch_id,
            make_df(
                spark, [("a", 1), ("a", 1), (f"w{batch_id}", 5)], WORD_COUNT_SCHEMA
            ),
        )
        assert rows(table.read()) == [
            ("a", 2 * batch_id),
            *((f"w{n + 1}", 5) for n in range(batch_id)),
        ]
    assert len(list((tmp_path / "data").iterdir())) <= 3
    assert not table.add(1, make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA))


def test_small_batch_does_not_rewrite_large_table(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA, add_up)
    table.add(
        "base", spark.range(20_000).selectExpr("md5(string(id)) AS word", "id AS cnt")
    )
    base_files = set(list_input_files(table.read()))
    for batch_id in range(3):
        table.add(batch_id, make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA))
    assert base_files < set(list_input_files(table.read()))
    assert rows(table.read(lambda df: df.filter("word = 'a'"))) == [("a", 3)]


@pytest.mark.parametrize("partition_by", [None, "word"])
def test_small_appends_are_compacted(spark, tmp_path, partition_by):
    table = BatchTable(
        spark, str(tmp_path), WORD_COUNT_SCHEMA, partition_by=partition_by
    )
    table.add("nothing", make_df(spark, [], WORD_COUNT_SCHEMA))
    for batch_id in range(14):
        table.add(batch_id, make_df(spark, [("a", batch_id)], WORD_COUNT_SCHEMA))
    assert rows(table.read()) == [("a", batch_id) for batch_id in range(14)]
    assert len(list((tmp_path / "data").iterdir())) < 10


def test_directories_from_previous_runs_are_preserved(spark, tmp_path):
    BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA).publish(
        "first", make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)
    )
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA)
    for batch_id in range(3):
        table.publish(batch_id, make_df(spark, [("b", batch_id)], WORD_COUNT_SCHEMA))
    assert previous_run_dir.exists()
    assert any(
        path.endswith(previous_run_dir.name) for path in table.outdated_folders()
    )
    assert rows(table.read()) == [("b", 2)]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA, add_up)
    batch_df = make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)
    table.add("first", batch_df)

    def fail_move(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_move)
        table.add("second", batch_df)
    assert rows(table.read()) == [("a", 1)]
    assert table.add("second", batch_df)
    assert rows(table.read()) == [("a", 2)]


def test_adding_batches_does_not_list_commit_markers(spark, tmp_path, monkeypatch):
    batch_df = make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)
    BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA).add(0, batch_df)
    monkeypatch.delattr(Location, "matches")
    applied = [
        BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA).add(i % 6, batch_df)
        for i in range(1, 12)
    ]
    assert applied == [True] * 5 + [False] * 6


def test_key_lookup_avoids_full_scan_of_link_table(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = link_table(spark, str(tmp_path))
    adjacency_df = spark.range(80_000).selectExpr(
        "id * 7919 % 80000 AS src", "array(id) AS targets"
    )
    table.publish("crawl", crawled_rows(adjacency_df))
    filtered_df = table.read(
        lambda df: filter_by_keys(
            df, make_df(spark, [(0,), (79_999,)], "src bigint"), "src"
        )
    )
    assert [row[0] for row in rows(filtered_df)] == [0, 79_999]
    assert sum_plan_metric(filtered_df, "Scan", "numOutputRows") < 80_000 / 3


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    for file_name, line_numbers in (
        ("a b", range(1, 4)),
        ("a!", range(4, 900)),
        ("a+", range(900, 905)),
    ):
        write_text_file(tmp_path / file_name, map(str, line_numbers))
    numbered_df = text.read_numbered_lines(spark, str(tmp_path)).drop("path")
    assert rows(numbered_df) == [(line_no, str(line_no)) for line_no in range(1, 905)]


def test_detects_concurrent_writer(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1)], WORD_COUNT_SCHEMA)

    def simulate_concurrent_write(counts):
        BatchTable(spark, str(tmp_path), WORD_COUNT_SCHEMA).add("other", batch_df)
        return counts

    with pytest.raises(RuntimeError, match="another job"):
        BatchTable(
            spark, str(tmp_path), WORD_COUNT_SCHEMA, simulate_concurrent_write
        ).add("mine", batch_df)
