"""Column expressions for document text. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def coalesce_empty(col_name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col_name, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def apply_text_udf(
    func: Callable[..., object], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(text, *extra_cols)`` to each row in an Arrow UDF, passing ``text`` as UTF-8 bytes.

    On bytes, ``split``, ``strip`` and ``lower`` are ASCII-only, matching how words are defined here.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into filters and evaluate it twice.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(
        text.cast("binary"), *extra_cols
    )
