"""Tests for importing text directories. All input lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.jobs.imports import import_text
from tallymill.sources.text import fixed_splits, read_numbered_lines
from tests.costs import measure_job
from tests.support import rows, write_text_file


def test_import_scans_input_twice_without_materializing_a_copy(
    spark, tmp_path, stored_tables
):
    log = write_text_file(tmp_path / "2024-01-05.txt", map(str, range(1_000)))

    def run_import():
        import_text(spark, str(tmp_path / "out"), log=log)
        return spark.range(0)

    assert measure_job(spark, tmp_path, run_import).rows_read < 2_100
    assert max(table.rows for table in stored_tables) < 10


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_edge_case_lines_keep_line_number_desk_and_date(
    spark, tmp_path, configure, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    configure("spark.sql.files.maxPartitionBytes", "100")
    files = {
        "desk=a b/2024-01-06.txt": (
            "a b",
            date(2024, 1, 6),
            ["", "", " x ", '"', *["same"] * 60],
        ),
        "desk_07/2024-01-05.txt": ("desk_07", date(2024, 1, 5), ["same"]),
        "other/2023-12-31.txt": (None, date(2023, 12, 31), ["", "last"]),
        "other/empty and undated.txt": (None, None, []),
    }
    for name, (_, _, lines) in files.items():
        (tmp_path / "log" / name).parent.mkdir(parents=True, exist_ok=True)
        write_text_file(tmp_path / "log" / name, lines)
    import_text(spark, str(tmp_path / "out"), log=str(tmp_path / "log"))
    expected = [
        (desk, file_date, line)
        for desk, file_date, lines in files.values()
        for line in lines
    ]
    imported = spark.read.parquet(str(tmp_path / "out" / "visit_lines.parquet"))
    assert rows(imported) == [
        (line_no, *row) for line_no, row in enumerate(expected, 1)
    ]


def test_line_numbering_fails_when_input_splits_change(spark, tmp_path, configure):
    numbered = read_numbered_lines(
        spark, write_text_file(tmp_path / "lines", map(str, range(100)))
    )
    configure("spark.sql.files.maxPartitionBytes", "100")
    with pytest.raises(SparkRuntimeException, match="splits changed"):
        numbered.collect()


def test_fixed_splits_are_stable_when_parallelism_changes(spark, tmp_path, configure):
    configure("spark.sql.files.openCostInBytes", "10")
    with fixed_splits(spark):
        numbered = read_numbered_lines(
            spark, write_text_file(tmp_path / "lines", map(str, range(1, 100))), []
        )
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
        try:
            assert rows(numbered) == [
                (line_no, str(line_no)) for line_no in range(1, 100)
            ]
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
