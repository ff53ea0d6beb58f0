"""Calendar helpers that give the same answer whatever the session time zone.

Timestamps may arrive as ``TIMESTAMP`` (an instant) or ``TIMESTAMP_NTZ`` (a
wall-clock reading, which Parquet files without a zone annotation produce).
For an instant the UTC reading is used; a wall-clock reading is taken as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def _is_wall_clock(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.TimestampNTZType)


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    if _is_wall_clock(df, name):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, F.col(name))
    return F.unix_micros(F.col(name))


def utc_day(df: DataFrame, name: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(epoch_micros(df, name) / MICROS_PER_DAY).cast("int"))
