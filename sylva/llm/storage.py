"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sylva.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so the
    loss of an executor never repeats the work before this point.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by the columns of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
