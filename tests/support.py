"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymill.graph import chains
from tallymill.sources.tables import SCHEMAS
from tallymill.titles import words
from tallymill.visits import names

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the physical plan nodes whose name starts with ``node_prefix``."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    total, stack = 0, [execution.executedPlan()]
    while stack:
        plan = stack.pop()
        stack += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName().startswith(node_prefix):
            total += plan.metrics().apply(metric).value()
    return total


def run_cases(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``compute`` concurrently on the ``name`` parameter of each selected test that uses the calling fixture.

    Small Spark jobs spend most of their time waiting, so this is much faster than running them sequentially.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = sorted({test.callspec.params["name"] for test in dependent_tests})
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compute, name) for name in cases}


def make_visit_line(
    visitor: str = "DOE,JOHN,A",
    visitee: str = "KIM,LEE",
    start: str = "1/5/2024 9:30",
    *,
    end: str = "",
    booked: str = "",
    appointment: str = "U1",
    badge: str = "",
    issued: str = "x",
    cancelled: str = "",
    building: str = "MAIN HALL",
) -> str:
    """Build a synthetic visitor log line."""
    return (
        f"{visitor},{appointment},{badge},MEET,{issued},,,,{booked},{start},{end},{cancelled},"
        f"1,AB,WEB,,,{visitee},{building},101,"
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(pa.table({"line": pa.array(list(lines), pa.string())}))


def make_df(spark: SparkSession, records: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, ddl), ddl)


def make_arrow_table(records: Iterable[tuple], ddl: str) -> pa.Table:
    columns = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_files(folder: Path) -> list[list[str]]:
    """Return the lines of each part file, ordered by file name."""
    parts = sorted(folder.glob("part-*"))
    return [part.read_text(encoding="utf-8").split("\n")[:-1] for part in parts]


def read_output_lines(folder: Path) -> list[str]:
    return [line for lines in read_output_files(folder) for line in lines]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables to ``folder`` as Parquet; all other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that ``df`` matches the expected tuples in any order, using a relative tolerance for floats."""
    actual = rows(df)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            is_close = isinstance(actual_value, float) and math.isclose(
                actual_value, expected_value, rel_tol=tolerance
            )
            assert (
                is_close or actual_value == expected_value
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
        assert_rows(df, expected.fetchall())
