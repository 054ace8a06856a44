import os
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tallymill.session import build_session
from tallymill.sources import scratch
from tallymill.sources.files import Location
from tallymill.sources.scratch import release_all
from tests.messy import messy_tables
from tests.support import SimulatedCrash, physical_plan, setting, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Reduce per-query overhead, since the tests run thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("tallymill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_all(session)
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def stops_once_per_receipt(monkeypatch):
    """Simulate a crash on each batch's first attempt, after its data is written but before it is committed."""
    attempted_paths = set()
    original_create_text = Location.create_text

    def fail_first_attempt(commit_marker: Location, text: str) -> None:
        if str(commit_marker) not in attempted_paths:
            attempted_paths.add(str(commit_marker))
            raise SimulatedCrash("stopped on purpose")
        original_create_text(commit_marker, text)

    monkeypatch.setattr(Location, "create_text", fail_first_attempt)


@pytest.fixture
def stored_tables(monkeypatch) -> list[SimpleNamespace]:
    """Record metadata for each intermediate table that a test materializes, in order."""
    tables, original_store = [], scratch._store

    def store_and_record(df, folder):
        plan = physical_plan(df)
        table = original_store(df, folder)
        sizes = {"rows": scratch.row_count(table), "bytes": scratch.memory_bytes(table)}
        tables.append(
            SimpleNamespace(columns=df.columns, plan=plan, folder=folder, **sizes)
        )
        return table

    monkeypatch.setattr(scratch, "_store", store_and_record)
    return tables
