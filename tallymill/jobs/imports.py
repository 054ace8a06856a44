"""Ingestion of text files into the tables read by the load, merge, model and report jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_extract,
)

from tallymill.sources.files import output_folder
from tallymill.sources.text import TextPath, fixed_splits, read_numbered_lines

# Match the last date and the last desk (e.g. desk=north or desk_07) in a file path.
_DATE_IN_PATH = r".*(\d{4}-\d{2}-\d{2})"
_DESK_IN_PATH = r".*((?<=/desk=)[^/]+|desk_\d+)"


def import_text(
    spark: SparkSession,
    output: str,
    *,
    titles: TextPath | None = None,
    links: TextPath | None = None,
    log: TextPath | None = None,
    league: TextPath | None = None,
    counts: TextPath | None = None,
    stop_words: TextPath | None = None,
    delimiters: TextPath | None = None,
    replace: bool = False,
) -> None:
    """Import text files as the Parquet tables that the other jobs read.

    Writes one <table>.parquet per input. Lines are stored unchanged, with a 1-based line_no assigned
    across files in path order; a title's line number is its page id. Log file paths must contain a
    yyyy-mm-dd date and may specify a desk as desk=<name> or desk_<number>.
    """
    input_paths = {
        "title_lines": titles,
        "link_lines": links,
        "visit_lines": log,
        "league_lines": league,
        "count_lines": counts,
        "stop_words": stop_words,
        "delimiter_lines": delimiters,
    }
    if not any(input_paths.values()):
        raise ValueError("name at least one text input")
    with output_folder(spark, output, replace) as output_dir, fixed_splits(spark):
        for table_name, path in input_paths.items():
            if path:
                _read_as_table(spark, path, table_name).write.parquet(
                    f"{output_dir}/{table_name}.parquet"
                )


def _read_as_table(spark: SparkSession, path: TextPath, table_name: str) -> DataFrame:
    desk = nullif(_extract_from_path(_DESK_IN_PATH), lit("")).alias("desk")
    lines = read_numbered_lines(
        spark, path, [desk, _file_date()] if table_name == "visit_lines" else []
    )
    columns_by_table = {
        "title_lines": [col("line_no").alias("page_id"), "line"],
        "stop_words": [col("line").alias("word")],
        "visit_lines": ["desk", "file_date", "line"],
    }
    return lines.select("line_no", *columns_by_table.get(table_name, ["line"]))


def _extract_from_path(pattern: str) -> Column:
    return regexp_extract("path", rf"\A{pattern}", 1)


def _file_date() -> Column:
    error = raise_error(
        concat(lit("no yyyy-mm-dd date in the path of log file "), "path")
    )
    return coalesce(_extract_from_path(_DATE_IN_PATH).try_cast("date"), error).alias(
        "file_date"
    )
