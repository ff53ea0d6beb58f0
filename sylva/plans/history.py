"""Jobs over the history of transactions and votes: features, exports, losses and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.time import utc_day
from sylva.functions.wire import PREDICT, TEST
from sylva.operators import records as rec
from sylva.operators.history import merchant_history
from sylva.operators.metrics import decisions_from_log
from sylva.plans.saved_forest import tree_votes_of
from sylva.plans.transactions import VALID_TX_CTE, newest_forest
from sylva.plans.vote_reports import COUNTED_VOTES_SQL
from sylva.session import fresh_folder, job
from sylva.sources.tables import read_table

VOTE_SCHEMA = "record_id bigint, prediction int, label int, purpose int, tree_id int, weight double"


@job
def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return rec.valid_transactions(read_table(spark, folder, "tx_records"))


@job
def merchant_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid transaction with its merchant's history up to that moment, for training and scoring."""
    return merchant_history(_valid(spark, folder))


@job
def export_feed_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the valid transactions as wire-format text files, one folder per day, and read the lines back.

    ``target`` is a new folder, by default one under the checkpoint folder.  A
    forest stream can be trained on it.
    """
    target = target or fresh_folder(spark, "feed_export")
    valid = _valid(spark, folder)
    features = F.array_join(F.transform("features", lambda x: x.cast("string")), ",")
    label = F.when(F.col("purpose") != PREDICT, F.col("label"))  # left out of the line when null
    line = F.concat_ws(",", features, label.cast("string"), F.col("purpose").cast("string"), F.col("record_id").cast("string"))
    valid.select(line.alias("value"), utc_day(valid, "event_time").alias("day")).write.partitionBy("day").text(target)
    written = spark.read.schema("value string, day date").text(target)
    return written.select("day", F.substring_index("value", ",", -1).cast("long").alias("record_id"), F.col("value").alias("line"))


@job
def merchant_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant the money in test records that the votes stopped, missed or blocked wrongly."""
    flagged = decisions_from_log(read_table(spark, folder, "vote_log")).select(
        "record_id", (F.round("score", 12) >= 0.5).alias("flagged")
    )
    tests = _valid(spark, folder).where(F.col("purpose") == TEST)
    rows = tests.select("record_id", "merchant_id", F.col("label") == 1, F.col("features")[0]).toDF(
        "record_id", "merchant_id", "fraud", "amount"
    ).join(flagged, "record_id")

    def amount(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("amount")).otherwise(0.0))

    return rows.groupBy("merchant_id").agg(
        F.count("*").alias("n_records"), F.count_if("fraud").alias("n_fraud"),
        amount("fraud and flagged").alias("stopped_amount"), amount("fraud and not flagged").alias("missed_amount"),
        amount("not fraud and flagged").alias("blocked_amount"),
    )


@job
def backfill_missing_votes(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the votes that the log lacks to a vote table, supplied by the newest saved forest, and return the table.

    A vote that the log or the table has, whatever its content, is not missing,
    so a repeated run appends nothing.  Only records with a gap are scored.
    """
    table = table or fresh_folder(spark, "backfilled_votes")
    forest = newest_forest(spark, folder)
    spark.createDataFrame([], VOTE_SCHEMA).write.mode("append").parquet(table)
    filled = spark.read.schema(VOTE_SCHEMA).parquet(table)
    emitted = read_table(spark, folder, "vote_log").select("record_id", "tree_id").unionByName(filled.select("record_id", "tree_id"))
    known = emitted.groupBy("record_id").agg(F.collect_set("tree_id").alias("voted"))  # one entry per tree
    trees = F.array(*map(F.lit, forest.tree_ids)).cast("array<int>")
    gaps = rec.scored(_valid(spark, folder)).join(known, "record_id", "left").withColumn(
        "missing", F.array_except(trees, F.coalesce("voted", F.array().cast("array<int>")))
    ).where(F.size("missing") > 0)
    votes = tree_votes_of(gaps, forest).join(gaps.select("record_id", F.explode("missing").alias("tree_id")), ["record_id", "tree_id"])
    votes.select("record_id", "prediction", "label", "purpose", "tree_id", "weight").write.mode("append").parquet(table)
    return spark.read.schema(VOTE_SCHEMA).parquet(table)


# Reference SQL (DuckDB) used by the tests.
MERCHANT_HISTORY_SQL = "WITH " + VALID_TX_CTE + """
SELECT v.record_id, v.merchant_id,
       count(e.record_id) FILTER (e.event_time >= v.event_time - INTERVAL 24 HOUR) AS n_24h,
       avg(e.features[1]) FILTER (e.event_time >= v.event_time - INTERVAL 24 HOUR) AS mean_amount_24h,
       (epoch_us(v.event_time) - epoch_us(max(e.event_time))) / 1e6 AS seconds_since_previous,
       avg(e.label) FILTER (e.purpose = 5) AS fraud_rate
FROM valid v LEFT JOIN valid e ON e.merchant_id = v.merchant_id AND e.event_time < v.event_time
GROUP BY v.record_id, v.merchant_id, v.event_time"""

MERCHANT_LOSS_SQL = "WITH " + VALID_TX_CTE + ", counted AS (" + COUNTED_VOTES_SQL + """),
flags AS (
  SELECT record_id, round(coalesce(sum(weight * prediction) / nullif(sum(weight), 0), avg(prediction)), 12) >= 0.5 AS flagged
  FROM counted GROUP BY record_id
)
SELECT merchant_id, count(*) AS n_records, count(*) FILTER (label = 1) AS n_fraud,
       coalesce(sum(features[1]) FILTER (label = 1 AND flagged), 0) AS stopped_amount,
       coalesce(sum(features[1]) FILTER (label = 1 AND NOT flagged), 0) AS missed_amount,
       coalesce(sum(features[1]) FILTER (label = 0 AND flagged), 0) AS blocked_amount
FROM valid JOIN flags USING (record_id) WHERE purpose = -5 GROUP BY merchant_id"""
