"""From raw lines and raw transaction rows to clean, typed records.

Two inputs feed the learner:

* text lines in the wire format (watched files or Kafka values), parsed by
  :func:`parse_lines` into accepted records and quarantined rejects;
* the typed ``tx_records`` table, cleaned by :func:`valid_transactions`.

Both are single-pass column expressions plus, for the typed table, one
partially-aggregated ``groupBy(record_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.time import epoch_micros, utc_day
from sylva.functions.wire import PREDICT, PURPOSES, TEST, TRAIN, with_parsed_line

RECORD_COLUMNS = ("record_id", "purpose", "label", "features")


def parse_lines(lines: DataFrame, value: str = "value", n_features: int = 8) -> DataFrame:
    """Add a ``parsed`` struct (reason, record_id, purpose, label, features)."""
    return with_parsed_line(lines, value, n_features)


def accepted(parsed: DataFrame, *keep: str) -> DataFrame:
    """Accepted lines as typed records, keeping the given identifying columns."""
    return parsed.filter(F.col("parsed.reason").isNull()).select(
        *keep, *(F.col(f"parsed.{c}").alias(c) for c in RECORD_COLUMNS)
    )


def rejected(parsed: DataFrame, *keep: str, value: str = "value") -> DataFrame:
    """Rejected lines, unchanged, with the first reason they fail."""
    return parsed.filter(F.col("parsed.reason").isNotNull()).select(
        *keep, F.col(value), F.col("parsed.reason").alias("reason")
    )


def parse_feed(feed_lines: DataFrame, n_features: int = 8) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into (records, rejects); together they partition the input."""
    parsed = parse_lines(feed_lines, "value", n_features)
    records = accepted(parsed, "file_name", "line_no")
    rejects = rejected(parsed, "file_name", "line_no")
    return records, rejects


def reject_reason_summary(feed_lines: DataFrame, n_features: int = 8) -> DataFrame:
    """Rejected lines and distinct files per UTC arrival day and reason."""
    days = parse_lines(feed_lines, "value", n_features).filter(F.col("parsed.reason").isNotNull())
    return (
        days.groupBy(utc_day(days, "modified_at").alias("day"), F.col("parsed.reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_name").alias("n_files"))
    )


def finite_features(features: Column, n_features: int) -> Column:
    """Exactly ``n_features`` non-null, finite values."""
    return (
        features.isNotNull()
        & (F.size(features) == n_features)
        & F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )


def unsigned_zero(features: Column) -> Column:
    """Replace -0.0 by 0.0 element-wise (IEEE: -0.0 + 0.0 is +0.0)."""
    return F.transform(features, lambda x: x + F.lit(0.0))


def usable_rows(tx: DataFrame, n_features: int = 8) -> DataFrame:
    """Rows that pass the row-level checks (purpose, features, label), before
    re-sends of a key are settled."""
    return tx.filter(
        F.col("purpose").isin(*PURPOSES)
        & finite_features(F.col("features"), n_features)
        & ((F.col("purpose") == PREDICT) | F.col("label").isin(0, 1))
    )


def valid_transactions(tx: DataFrame, n_features: int = 8) -> DataFrame:
    """Clean ``tx_records``: one row per usable ``record_id``.

    A row is usable when its purpose is 5, -5 or -10, it has exactly
    ``n_features`` finite features, and (unless it is a predict row) a label
    of 0 or 1.  Per ``record_id`` the usable rows with the latest
    ``event_time`` count; if those latest rows disagree the key is dropped,
    because there is no way to tell which re-send is right.

    One hash aggregation on ``record_id`` does it: the largest and the
    smallest row content at the latest time are compared, so a key with any
    number of copies is settled map-side without collecting its rows.
    """
    usable = usable_rows(tx, n_features)
    content = F.struct(
        F.col("purpose"),
        F.coalesce(F.col("label"), F.lit(-1)).alias("label_key"),
        F.col("merchant_id"),
        unsigned_zero(F.col("features")).alias("features"),
    )
    newest = usable.groupBy("record_id").agg(
        F.max(F.struct(F.col("event_time"), content.alias("c"))).alias("hi"),
        F.min(F.struct((-epoch_micros(usable, "event_time")).alias("t"), content.alias("c"))).alias("lo"),
    )
    return newest.filter(F.col("hi.c") == F.col("lo.c")).select(
        "record_id",
        F.col("hi.event_time").alias("event_time"),
        F.col("hi.c.merchant_id").alias("merchant_id"),
        F.col("hi.c.purpose").alias("purpose"),
        F.when(F.col("hi.c.purpose") != PREDICT, F.col("hi.c.label_key")).alias("label"),
        F.col("hi.c.features").alias("features"),
    )


def role_of(purpose: Column) -> Column:
    return (
        F.when(purpose == TRAIN, F.lit("train"))
        .when(purpose == TEST, F.lit("test"))
        .when(purpose == PREDICT, F.lit("predict"))
    )


def route_purpose(records: DataFrame) -> DataFrame:
    """Tag each valid record with its role: train (5), test (-5) or predict (-10)."""
    return records.select("record_id", "purpose", role_of(F.col("purpose")).alias("role"), "label")


def training(records: DataFrame) -> DataFrame:
    return records.filter(F.col("purpose") == TRAIN)


def scored(records: DataFrame) -> DataFrame:
    """Test and predict rows: those that receive votes."""
    return records.filter(F.col("purpose").isin(TEST, PREDICT))


def output_label(purpose: Column, label: Column) -> Column:
    """The label carried on votes: the true label for tests, -1 for predictions."""
    return F.when(purpose == TEST, label).otherwise(F.lit(-1)).cast("int")


def validate_record_keys(tx: DataFrame) -> DataFrame:
    """Keys occurring in two or more rows, with their count of distinct rows.

    Rows are compared whole; NULLs equal each other, NaN equals NaN and -0.0
    equals 0.0 (Spark's grouping normalises floating keys that way).
    """
    whole = F.struct(*(F.col(c) for c in tx.columns))
    per_content = tx.groupBy("record_id", whole.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_content.groupBy("record_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .filter(F.col("n_rows") >= 2)
        .withColumn("conflict", F.col("n_distinct") > 1)
    )
