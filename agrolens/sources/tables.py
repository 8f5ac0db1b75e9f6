"""Named Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table (``<source_dir>/<name>.parquet``); Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(source_dir, name))
