"""Helpers for small test corpora. All texts, addresses and credentials here are synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.llm.queries import TOKENIZER_FILE
from tests.support import assert_rows, physical_plan, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "ka lo mi tré vun sha ör pel dy nu bex ño".split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def edge_case_texts() -> list[str | None]:
    long_text = random_text(random.Random(1), 70_000)
    return [
        None,
        "",
        " ",
        "\n",
        "\t\r\x0b\x0c",
        "one",
        "É ÉÉ İ K",
        "a\xa0b\x1cc\x85d",
        "😀 \x00 😀",
        long_text,
        long_text,
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add the columns in ``names``, plus one whose name needs escaping. Each holds its own name."""
    return df.withColumns({name: lit(name) for name in [*names.split(), "a.`b"]})


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(data_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_equals_sql(result: DataFrame, data_dir: str, table: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def assert_built_in_only(result: DataFrame, stored_tables: list) -> None:
    """Assert that the plans of the result and all intermediate tables have no Python UDFs or cross joins."""
    for plan in (physical_plan(result), *(table.plan for table in stored_tables)):
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan), plan
