"""Built-in reports over a directory of Parquet tables.

Every public function in the report modules takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that write files use the shared checkpoint directory. Each ``*_sql`` module is an independent
DuckDB SQL reference implementation of the corresponding report module.
"""
