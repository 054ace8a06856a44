"""Schemas of the raw input tables, and Parquet read and write helpers."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import output_folder

SCHEMAS = {
    "title_lines": "page_id bigint, line string",
    "link_lines": "line_no bigint, line string",
    "recrawl_lines": "fetch_id bigint, fetched_at timestamp_ntz, line string",
    "league_lines": "line string",
    "count_lines": "line string",
    "visit_lines": "line_no bigint, desk string, file_date date, line string",
    "stop_words": "word string",
    "delimiter_lines": "line string",
    "documents": "doc_id bigint, text string, lang string",
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    with output_folder(df.sparkSession, path, replace) as target:
        df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(path)
