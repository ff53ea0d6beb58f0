"""Jobs that read the saved forest: routing, per-tree votes, decisions and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.time import utc_day
from sylva.operators import metrics
from sylva.operators import model as mdl
from sylva.operators import records as rec
from sylva.operators.votes import combine_votes
from sylva.plans.transactions import NEWEST_TREES_CTE, VALID_TX_CTE
from sylva.session import fresh_folder, job, stored
from sylva.sources.model_store import ModelStore
from sylva.sources.tables import read_table


@job
def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, mdl.Forest]:
    valid = rec.valid_transactions(read_table(spark, folder, "tx_records"))
    forest = mdl.forest_at(read_table(spark, folder, "forest_trees"), read_table(spark, folder, "forest_nodes"))
    return valid, forest


@job
def assign_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """The node where every valid transaction stops in every tree of the newest forest."""
    valid, forest = _inputs(spark, folder)
    return mdl.assign_leaves(valid, forest)


def tree_votes_of(records: DataFrame, forest: mdl.Forest) -> DataFrame:
    """Per-tree votes ``(record_id, prediction, label, purpose, tree_id, weight)``."""
    votes = mdl.tree_votes(records.select("record_id", "purpose", "label", "features"), forest)
    return votes.select(
        "record_id",
        F.col("vote").alias("prediction"),
        rec.output_label(F.col("purpose"), F.col("label")).alias("label"),
        "purpose",
        "tree_id",
        F.col("tree_weight").alias("weight"),
    )


@job
def score_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Votes of each tree of the newest forest for every valid test and predict transaction."""
    valid, forest = _inputs(spark, folder)
    return tree_votes_of(rec.scored(valid), forest)


def decide(records: DataFrame, forest: mdl.Forest, threshold: float = 0.5) -> DataFrame:
    """Weighted-vote decision per record.

    The votes of one record are produced side by side in one task, so the
    partial aggregation folds them before the shuffle: one row per record
    crosses the network, not one per tree.
    """
    votes = tree_votes_of(records, forest)
    return combine_votes(votes, ("record_id",), threshold).select(
        "record_id", "purpose", "label", "score", "prediction", "n_votes"
    )


@job
def score_saved_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted-vote fraud decision for every valid test and predict transaction."""
    valid, forest = _inputs(spark, folder)
    return decide(rec.scored(valid), forest)


@job
def compare_forest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud metrics of every saved forest version on the labelled test transactions, to choose the one to serve."""
    trees, nodes = read_table(spark, folder, "forest_trees"), read_table(spark, folder, "forest_nodes")
    valid = rec.valid_transactions(read_table(spark, folder, "tx_records"))
    tests = stored(valid.where("purpose = -5"), "tests")
    columns = ("tp", "fp", "fn", "tn", "precision", "recall", "f1", "pr_auc")
    reports = spark.createDataFrame([], "version long, tp long, fp long, fn long, tn long, precision double, "
                                        "recall double, f1 double, pr_auc double")
    for row in trees.select("version").distinct().orderBy("version").collect():
        report = metrics.fraud_report(decide(tests, mdl.forest_at(trees, nodes, row.version)))
        reports = reports.unionByName(report.select(F.lit(row.version).cast("long").alias("version"), *columns))
    return reports


@job
def leaf_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and majority label (ties to fraud) of each reached leaf over training rows."""
    valid, forest = _inputs(spark, folder)
    routed = mdl.route(mdl.attach_trees(rec.training(valid).select("record_id", "label", "features"), forest), forest)
    counts = routed.groupBy("tree_id", "node_id").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    )
    return counts.withColumn("prediction", F.when(F.col("n0") > F.col("n1"), 0).otherwise(1))


@job
def describe_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved version and tree: features, weight, node and leaf counts, height, training weight."""
    return mdl.describe_forest(read_table(spark, folder, "forest_trees"), read_table(spark, folder, "forest_nodes"))


@job
def reset_trees(spark: SparkSession, folder: str, tree_ids: tuple[int, ...] = (2,), store: str | None = None) -> DataFrame:
    """Reset chosen trees of the newest forest to an empty root with weight 0.

    Writes version ``v + 1`` (trees and nodes) to a model store and returns
    its nodes; version ``v`` is left as it is.
    """
    trees_tbl = read_table(spark, folder, "forest_trees")
    nodes_tbl = read_table(spark, folder, "forest_nodes")
    forest = mdl.forest_at(trees_tbl, nodes_tbl)
    trees, nodes = mdl.reset_trees(forest, list(tree_ids))
    model_store = ModelStore(spark, store or fresh_folder(spark, "reset_trees"))
    model_store.write(forest.version + 1, trees, nodes)
    _, written, _ = model_store.read(forest.version + 1)
    return written.select(*mdl.NODE_COLUMNS)


@job
def tree_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Prequential accuracy of each tree on training transactions, cumulated per UTC day."""
    valid, forest = _inputs(spark, folder)
    train = rec.training(valid)
    train = train.select("record_id", "label", "features", utc_day(train, "event_time").alias("day"))
    votes = mdl.tree_votes(train, forest)
    scored = votes.select("tree_id", "day", (F.col("vote") == F.col("label")).alias("correct"))
    return metrics.prequential_accuracy(scored)


# Reference SQL (DuckDB) used by the tests: a recursive walk of every
# (record, tree) pair down the newest version's nodes.

ROUTED_CTE = VALID_TX_CTE + ", " + NEWEST_TREES_CTE + """,
newest_nodes AS (
  SELECT * FROM forest_nodes WHERE version = (SELECT max(version) FROM forest_trees)
), walk AS (
  WITH RECURSIVE w(record_id, tree_id, node_id) AS (
    SELECT v.record_id, t.tree_id, 1::BIGINT FROM valid v, newest_trees t
    UNION ALL
    SELECT w.record_id, w.tree_id,
           CASE WHEN v.features[n.feature_id + 1] >= n.threshold THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
    FROM w
    JOIN newest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature_id IS NOT NULL
    JOIN valid v ON v.record_id = w.record_id
    WHERE EXISTS (
      SELECT 1 FROM newest_nodes c WHERE c.tree_id = w.tree_id AND c.node_id =
        CASE WHEN v.features[n.feature_id + 1] >= n.threshold THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END)
  )
  SELECT record_id, tree_id, max(node_id) AS node_id FROM w GROUP BY ALL
), routed AS (
  SELECT w.record_id, w.tree_id, w.node_id, n.depth, coalesce(n.prediction, 0) AS vote, t.weight,
         v.purpose, v.label, v.event_time
  FROM walk w JOIN valid v USING (record_id) JOIN newest_trees t USING (tree_id)
  LEFT JOIN newest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
)"""

LEAF_OF_EACH_TREE_SQL = "WITH " + ROUTED_CTE + """
SELECT record_id, tree_id, node_id, depth FROM routed"""

VOTES_PER_TREE_SQL = "WITH " + ROUTED_CTE + """
SELECT record_id, vote AS prediction, CASE WHEN purpose = -5 THEN label ELSE -1 END AS label,
       purpose, tree_id, weight
FROM routed WHERE purpose IN (-5, -10)"""

WEIGHTED_DECISIONS_SQL = "WITH " + ROUTED_CTE + """, d AS (
SELECT record_id, purpose, CASE WHEN purpose = -5 THEN any_value(label) ELSE -1 END AS label,
       CASE WHEN list_reduce(list(weight ORDER BY tree_id), lambda a, b: a + b) > 0
            THEN list_reduce(list(weight * vote ORDER BY tree_id), lambda a, b: a + b)
                 / list_reduce(list(weight ORDER BY tree_id), lambda a, b: a + b)
            ELSE avg(vote) END AS score,
       count(*) AS n_votes
FROM routed WHERE purpose IN (-5, -10) GROUP BY record_id, purpose
)
SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM d"""

LEAF_CLASS_COUNTS_SQL = "WITH " + ROUTED_CTE + """
SELECT tree_id, node_id, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
       CASE WHEN count(*) FILTER (WHERE label = 0) > count(*) FILTER (WHERE label = 1) THEN 0 ELSE 1 END
         AS prediction
FROM routed WHERE purpose = 5 GROUP BY tree_id, node_id"""

DAILY_PREQUENTIAL_SQL = "WITH " + ROUTED_CTE + """,
daily AS (
  SELECT tree_id, CAST(event_time AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE vote = label) AS k
  FROM routed WHERE purpose = 5 GROUP BY ALL
)
SELECT tree_id, day,
       sum(n) OVER w AS n_scored, sum(k) OVER w AS n_correct, (sum(k) OVER w) / (sum(n) OVER w) AS weight
FROM daily WINDOW w AS (PARTITION BY tree_id ORDER BY day ROWS UNBOUNDED PRECEDING)"""

FOREST_SUMMARY_SQL = """
SELECT t.version, t.tree_id, t.feature_ids, t.weight,
       count(n.node_id) AS n_nodes, count(n.node_id) FILTER (WHERE n.feature_id IS NULL) AS n_leaves,
       CAST(coalesce(max(n.depth) + 1, 0) AS INTEGER) AS height,
       coalesce(max(CASE WHEN n.node_id = 1 THEN n.n0 + n.n1 END), 0) AS n_train
FROM forest_trees t LEFT JOIN forest_nodes n ON n.version = t.version AND n.tree_id = t.tree_id
GROUP BY t.version, t.tree_id, t.feature_ids, t.weight"""

RESET_TREE_NODES_SQL = """
WITH v AS (SELECT max(version) AS v FROM forest_trees)
SELECT (SELECT v FROM v) + 1 AS version, tree_id, node_id, depth, feature_id, threshold, gain, n0, n1, prediction
FROM forest_nodes WHERE version = (SELECT v FROM v) AND tree_id <> 2
UNION ALL
SELECT (SELECT v FROM v) + 1, tree_id, 1, 0, NULL, NULL, NULL, 0, 0, 0
FROM forest_trees WHERE version = (SELECT v FROM v) AND tree_id = 2"""

VERSION_METRICS_SQL = "WITH " + VALID_TX_CTE + """, tests AS (
  SELECT * FROM valid WHERE purpose = -5
), walk AS (
  WITH RECURSIVE w(version, record_id, tree_id, node_id) AS (
    SELECT t.version, v.record_id, t.tree_id, 1::BIGINT FROM tests v, forest_trees t
    UNION ALL
    SELECT w.version, w.record_id, w.tree_id, c.node_id
    FROM w
    JOIN forest_nodes n ON n.version = w.version AND n.tree_id = w.tree_id AND n.node_id = w.node_id
    JOIN tests v ON v.record_id = w.record_id
    JOIN forest_nodes c ON c.version = w.version AND c.tree_id = w.tree_id
      AND c.node_id = 2 * w.node_id + CASE WHEN v.features[n.feature_id + 1] >= n.threshold THEN 0 ELSE 1 END
    WHERE n.feature_id IS NOT NULL
  )
  SELECT version, record_id, tree_id, max(node_id) AS node_id FROM w GROUP BY ALL
), d AS (
  SELECT w.version, w.record_id, any_value(v.label) AS label,
         round(CASE WHEN sum(t.weight) > 0 THEN sum(t.weight * coalesce(n.prediction, 0)) / sum(t.weight)
                    ELSE avg(coalesce(n.prediction, 0)) END, 12) AS score
  FROM walk w JOIN tests v USING (record_id) JOIN forest_trees t USING (version, tree_id)
  LEFT JOIN forest_nodes n USING (version, tree_id, node_id)
  GROUP BY w.version, w.record_id
), c AS (
  SELECT version, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
         count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn
  FROM d GROUP BY version
), flagged AS (
  SELECT version, label,
         avg(label) OVER (PARTITION BY version ORDER BY score DESC RANGE UNBOUNDED PRECEDING) AS precision_here
  FROM d
), area AS (
  SELECT version, avg(precision_here) FILTER (WHERE label = 1) AS pr_auc FROM flagged GROUP BY version
)
SELECT version, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1, pr_auc
FROM (SELECT DISTINCT version FROM forest_trees) LEFT JOIN c USING (version) LEFT JOIN area USING (version)"""
