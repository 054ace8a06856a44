"""Read and write line-oriented text files without quoting, escaping or trimming."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    shiftleft,
    spark_partition_id,
    split,
    url_decode,
    when,
    xxhash64,
)

from tallymill.functions.expressions import evaluate_once, parse_bigint
from tallymill.operators.joins import join_lookup
from tallymill.sources.files import output_folder
from tallymill.sources.scratch import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class TextFolder:
    """A text path with a custom line ``terminator``, so that lines may contain line breaks."""

    path: str
    terminator: str

    def __str__(self) -> str:
        return self.path


TextPath = str | TextFolder


def subfolder(parent: TextPath, name: str) -> TextPath:
    """Return the subfolder ``name`` of ``parent``, with the same line terminator."""
    path = f"{parent}/{name}"
    return (
        TextFolder(path, parent.terminator) if isinstance(parent, TextFolder) else path
    )


def _terminator(path: TextPath) -> str | None:
    return path.terminator if isinstance(path, TextFolder) else None


def read_lines(spark: SparkSession, path: TextPath) -> DataFrame:
    """Read a file, folder or glob, optionally compressed, into a single ``line`` column."""
    return spark.read.text(str(path), lineSep=_terminator(path)).toDF("line")


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input splits stable within the block, even if executors are added or removed."""
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is not None:
        yield
        return
    parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    spark.conf.set(
        _MIN_PARTITIONS_KEY, parallelism or spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_KEY)


def read_numbered_lines(
    spark: SparkSession, path: TextPath, file_cols: Sequence[str | Column] = ("path",)
) -> DataFrame:
    """Read ``path`` recursively as ``line_no, *file_cols, line``, numbered from 1 in path order.

    ``file_cols`` are columns derived from a file's ``path``, evaluated per split rather than per line.

    The lines are not sorted. A task reads each input split in order, so a line's number is derived from
    its position in the split and the line counts of preceding splits. The counts are computed eagerly,
    and the result rescans the files. It fails if the splits have changed by then, so on an autoscaling
    cluster call this and save the result inside :func:`fixed_splits`.
    """
    raw = spark.read.text(
        str(path), lineSep=_terminator(path), recursiveFileLookup=True
    )
    lines = raw.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "value",
    )
    lines = lines.toDF("file", "start", "place", "line")
    splits = lines.groupBy("file", "start").agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    splits_with_path = splits.withColumn(
        "path", url_decode(F.replace("file", lit("+"), lit("%2B")))
    )
    last_line_no = F.sum("lines").over(Window.orderBy("path", "start"))
    # Join on a hash instead of the long path to keep the split lookup table small enough to broadcast.
    split_key = xxhash64("file", "start").alias("split")
    split_lookup = materialize(
        splits_with_path.select(
            split_key,
            "lines",
            "last_place",
            last_line_no.alias("last_number"),
            *file_cols,
        )
    )
    keyed_lines = lines.select(split_key, "place", "line")
    lines_after = col("last_place") - col("place")
    line_no = when(
        lines_after.between(0, col("lines") - 1), col("last_number") - lines_after
    ).otherwise(
        raise_error(
            lit(
                f"the files at {path} or their splits changed while their lines were numbered"
            )
        )
    )
    joined = join_lookup(
        keyed_lines, split_lookup, "split", "left", keys_from=keyed_lines
    )
    return joined.select(
        line_no.alias("line_no"), *splits_with_path.select(*file_cols).columns, "line"
    )


def parse_list(lines: DataFrame, name: str, dtype: str = "string") -> DataFrame:
    """Parse each whole line as a ``string`` or ``bigint`` into column ``name``, dropping invalid lines."""
    return lines.select(_cast_text(col("line"), dtype).alias(name)).filter(
        col(name).isNotNull()
    )


def read_list(
    spark: SparkSession, path: TextPath, name: str, dtype: str = "string"
) -> DataFrame:
    """Read a lookup file with one entry per line, such as stop words or a league's page IDs."""
    return parse_list(read_lines(spark, path), name, dtype)


def split_counts(lines: DataFrame, key_type: str = "string") -> DataFrame:
    """Split each line at its first tab into ``key, cnt``; ``cnt`` is null for malformed lines."""
    parts = split("line", "\t", 2)
    key = _cast_text(get(parts, 0), key_type)
    count = when(key.isNotNull(), parse_bigint(get(parts, 1)))
    return lines.select(key.alias("key"), evaluate_once(count).alias("cnt"))


def read_counts(
    spark: SparkSession, path: TextPath, key_type: str = "string"
) -> DataFrame:
    """Read the ``key<TAB>count`` lines at ``path`` as ``key, cnt``, dropping malformed lines."""
    return split_counts(read_lines(spark, path), key_type).filter(
        col("cnt").isNotNull()
    )


def split_tsv(lines: DataFrame, **column_types: str) -> DataFrame:
    """Add named, typed columns parsed from tab-separated lines. Only the first may contain tabs."""
    pattern = r"(?s)\A(.*)" + r"\t([^\t]*)" * (len(column_types) - 1) + r"\z"
    return lines.withColumns(
        {
            name: regexp_extract("line", pattern, group_index).cast(dtype)
            for group_index, (name, dtype) in enumerate(column_types.items(), start=1)
        }
    )


def read_tsv(spark: SparkSession, path: TextPath, **column_types: str) -> DataFrame:
    """Read the output of :func:`write_tsv`, given each column's name and type."""
    return split_tsv(read_lines(spark, path), **column_types).select(*column_types)


def write_lines(lines: DataFrame, path: TextPath, replace: bool = False) -> None:
    """Write each non-null ``line`` verbatim, preserving order within each partition."""
    line = col("line")
    terminator = _terminator(path)
    # Readers strip a file's leading byte order mark (BOM), so double it if the first line starts with one.
    first_row_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    needs_bom = (monotonically_increasing_id() == first_row_id) & line.startswith(
        _BYTE_ORDER_MARK
    )
    text = when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    has_terminator = (
        line.contains(terminator)
        if terminator
        else line.contains("\n") | line.contains("\r")
    )
    text = when(
        has_terminator, raise_error("a line holds its own line ending")
    ).otherwise(text)
    with output_folder(lines.sparkSession, str(path), replace) as target:
        lines.filter(line.isNotNull()).select(text.alias("line")).write.text(
            target, lineSep=terminator
        )


def write_tsv(df: DataFrame, path: TextPath, replace: bool = False) -> None:
    """Write rows as tab-separated values, with nulls as empty fields."""
    values = (coalesce(col(name).cast("string"), lit("")) for name in df.columns)
    write_lines(df.select(concat_ws("\t", *values).alias("line")), path, replace)


def write_records(records: DataFrame, path: TextPath, replace: bool = False) -> None:
    """Write each record's ``fields`` as a comma-separated line."""
    write_lines(records.select(concat_ws(",", "fields").alias("line")), path, replace)


def _cast_text(text: Column, dtype: str) -> Column:
    if dtype not in ("string", "bigint"):
        raise ValueError(f"the type must be string or bigint, not {dtype!r}")
    return text if dtype == "string" else parse_bigint(text)
