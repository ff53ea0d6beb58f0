"""Parquet tables stored as ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_glob(folder: str, name: str) -> str:
    """Path that a file-stream source accepts for a single-file table.

    A streaming file source needs a directory or a glob; the one-character
    class makes the path a glob that matches exactly the table's file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path[:-1] + "[" + path[-1] + "]"
