"""Downstream jobs over the vote log: decisions, alerts, output lines and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.time import utc_day
from sylva.operators import metrics
from sylva.operators import votes as vt
from sylva.session import fresh_folder, job
from sylva.sources.kafka import write_kafka
from sylva.sources.sinks import read_vote_csv, write_votes_csv
from sylva.sources.tables import read_table

OUTPUT_TOPIC = "fraud-votes"


@job
def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vote_log")


@job
def dedupe_votes(spark: SparkSession, folder: str) -> DataFrame:
    """One counted vote per record and tree from the at-least-once log."""
    return vt.dedupe_votes(_log(spark, folder))


@job
def forest_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's counted votes combined into a weighted fraud score and decision."""
    return vt.forest_vote(_log(spark, folder))


@job
def format_vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged vote rendered as a six-field output line."""
    return vt.format_vote_lines(_log(spark, folder))


@job
def publish_vote_frames(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Counted votes as unkeyed messages for the output topic, sent there if Kafka ``servers`` are given."""
    frames = vt.vote_frames(vt.dedupe_votes(_log(spark, folder)), OUTPUT_TOPIC)
    if servers:
        write_kafka(frames, servers)
    return frames


@job
def write_vote_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Counted votes written as six-column CSV files, one folder per batch; read back."""
    target = out or fresh_folder(spark, "vote_csv")
    write_votes_csv(vt.dedupe_votes(_log(spark, folder)), target)
    return read_vote_csv(spark, target)


@job
def fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """A JSON alert for every record whose weighted score reaches 0.5."""
    return vt.alerts(vt.forest_vote(_log(spark, folder)))


@job
def _decisions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.decisions_from_log(_log(spark, folder), F.max("emitted_at").alias("emitted_at"))


@job
def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the decisions on labelled test records."""
    return metrics.confusion_matrix(_decisions(spark, folder))


@job
def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, sensitivity, specificity, precision and F1 of the decisions."""
    return metrics.classification_metrics(_decisions(spark, folder))


@job
def tree_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tree confusion counts, accuracy and mean weight of counted votes."""
    return metrics.tree_confusion(vt.dedupe_votes(_log(spark, folder)))


@job
def daily_fraud_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 per UTC day of a decision's last vote."""
    d = _decisions(spark, folder)
    d = d.withColumn("day", utc_day(d, "emitted_at"))
    return metrics.daily_metrics(d)


@job
def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score threshold."""
    return metrics.threshold_curve(_decisions(spark, folder))


@job
def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The score threshold with the best F1."""
    return metrics.best_threshold(metrics.threshold_curve(_decisions(spark, folder)))


@job
def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision of the scores on labelled test records."""
    return metrics.average_precision(_decisions(spark, folder))


@job
def batch_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch decisions, as a database sink keyed by batch stores them."""
    return vt.decisions_by_batch(_log(spark, folder))


# Reference SQL (DuckDB) used by the tests.
COUNTED_VOTES_CTE = """
counted AS (
  SELECT * FROM vote_log
  QUALIFY row_number() OVER (
    PARTITION BY record_id, tree_id
    ORDER BY batch_id DESC, weight DESC, prediction DESC, label DESC, purpose DESC, emitted_at DESC) = 1
), decisions AS (
  SELECT record_id,
         arg_min(purpose, tree_id) AS purpose, arg_min(label, tree_id) AS label,
         count(*) AS n_votes,
         CASE WHEN list_reduce(list(weight ORDER BY tree_id), lambda a, b: a + b) > 0
              THEN list_reduce(list(weight * prediction ORDER BY tree_id), lambda a, b: a + b)
                   / list_reduce(list(weight ORDER BY tree_id), lambda a, b: a + b)
              ELSE avg(prediction) END AS score,
         max(emitted_at) AS emitted_at
  FROM counted GROUP BY record_id
), tests AS (
  SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM decisions WHERE label IN (0, 1)
)"""

COUNTED_VOTES_SQL = "WITH " + COUNTED_VOTES_CTE + """
SELECT record_id, tree_id, prediction, label, purpose, weight, batch_id FROM counted"""

WEIGHTED_VOTE_SQL = "WITH " + COUNTED_VOTES_CTE + """
SELECT record_id, purpose, label, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction, n_votes
FROM decisions"""

VOTE_CSV_ROWS_SQL = "WITH " + COUNTED_VOTES_CTE + """
SELECT record_id, prediction, label, purpose, tree_id, weight FROM counted"""

CONFUSION_SQL = "WITH " + COUNTED_VOTES_CTE + """
SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
FROM tests"""

RATIOS_SQL = "WITH " + COUNTED_VOTES_CTE + """, c AS (
  SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0)::DOUBLE AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1)::DOUBLE AS fn,
         count(*) FILTER (WHERE prediction = 0 AND label = 0)::DOUBLE AS tn
  FROM tests
), r AS (
  SELECT (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
         tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS precision
  FROM c
)
SELECT *, 2 * precision * sensitivity / nullif(precision + sensitivity, 0) AS f1 FROM r"""

PER_TREE_CONFUSION_SQL = "WITH " + COUNTED_VOTES_CTE + """
SELECT tree_id,
       count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
       count(*) AS n_votes,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy,
       avg(weight) AS mean_weight
FROM counted WHERE label IN (0, 1) GROUP BY tree_id"""

DAILY_QUALITY_SQL = "WITH " + COUNTED_VOTES_CTE + """, c AS (
  SELECT CAST(emitted_at AS DATE) AS day,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
  FROM tests GROUP BY ALL
), r AS (
  SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c
)
SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r"""

CURVE_CTE = """, curve AS (
  SELECT s.score AS threshold,
         count(*) FILTER (WHERE t.score >= s.score AND t.label = 1) AS tp,
         count(*) FILTER (WHERE t.score >= s.score AND t.label = 0) AS fp,
         count(*) FILTER (WHERE t.score < s.score AND t.label = 1) AS fn
  FROM (SELECT DISTINCT score FROM tests) s, tests t GROUP BY s.score
), pr AS (
  SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM curve
), f AS (
  SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM pr
)"""

PRECISION_RECALL_CURVE_SQL = "WITH " + COUNTED_VOTES_CTE + CURVE_CTE + """
SELECT threshold, tp, fp, fn, precision, recall, f1 FROM f"""

BEST_F1_THRESHOLD_SQL = "WITH " + COUNTED_VOTES_CTE + CURVE_CTE + """
SELECT threshold, precision, recall, f1 FROM f WHERE f1 IS NOT NULL
ORDER BY f1 DESC, threshold DESC LIMIT 1"""

AVERAGE_PRECISION_SQL = "WITH " + COUNTED_VOTES_CTE + CURVE_CTE + """,
steps AS (
  SELECT recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0) AS d_recall, precision FROM pr
)
SELECT (SELECT sum(d_recall * precision) FROM steps WHERE (SELECT count(*) FILTER (WHERE label = 1) FROM tests) > 0)
         AS area,
       (SELECT count(*) FROM tests) AS n_test,
       (SELECT count(*) FILTER (WHERE label = 1) FROM tests) AS n_fraud"""

BATCH_DECISIONS_SQL = """
WITH counted AS (
  SELECT * FROM vote_log
  QUALIFY row_number() OVER (
    PARTITION BY batch_id, record_id, tree_id ORDER BY weight DESC, prediction DESC, label DESC, purpose DESC) = 1
), d AS (
  SELECT batch_id, record_id, arg_min(label, tree_id) AS label, arg_min(purpose, tree_id) AS purpose,
         count(*) AS n_votes,
         CASE WHEN list_reduce(list(weight ORDER BY tree_id), lambda a, b: a + b) > 0
              THEN list_reduce(list(weight * prediction ORDER BY tree_id), lambda a, b: a + b)
                   / list_reduce(list(weight ORDER BY tree_id), lambda a, b: a + b)
              ELSE avg(prediction) END AS score
  FROM counted GROUP BY batch_id, record_id
)
SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM d"""
