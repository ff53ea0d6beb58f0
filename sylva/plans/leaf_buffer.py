"""Jobs over the buffered leaf samples of the current forest: split search and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import growth
from sylva.operators import model as mdl
from sylva.operators import splits as sp
from sylva.session import fresh_folder, job, stored
from sylva.sources.model_store import ModelStore
from sylva.sources.tables import read_table

N_MIN, DELTA, TAU, MAX_DEPTH = 5, 0.9, 0.15, 12


@job
def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return sp.leaf_statistics(read_table(spark, folder, "leaf_samples"))


@job
def leaf_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts per leaf, feature and distinct buffered value."""
    return _stats(spark, folder)


@job
def splittable_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves with at least five buffered samples of both classes."""
    return sp.splittable_leaves(_stats(spark, folder), N_MIN)


@job
def quartile_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Three quartile thresholds per leaf and feature by the averaging rule.

    The statistics are written once: the size check and the running sums of
    the rank pass both read them.
    """
    return sp.quartile_candidates(stored(_stats(spark, folder), "stats"))


@job
def information_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Information gain of every quartile candidate of every leaf and feature.

    The statistics are written once for the rank pass and the gain pass.
    """
    stats = stored(_stats(spark, folder), "stats")
    gains = sp.information_gain(stats, sp.quartile_candidates(stats))
    return gains.select(*sp.LEAF_FEATURE, "q", "threshold", "n_left", "n_right", "entropy", "gain")


@job
def _decided(spark: SparkSession, folder: str) -> DataFrame:
    return sp.search_splits(_stats(spark, folder), N_MIN, DELTA, TAU)


@job
def best_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Best and runner-up split of every splittable leaf."""
    return _decided(spark, folder).select(*sp.LEAF, "feature_id", "threshold", "g1", "g2")


@job
def hoeffding_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Hoeffding margin of every leaf from its sample count (δ = 0.9)."""
    counts = sp.leaf_counts(_stats(spark, folder))
    return counts.select(*sp.LEAF, "n", sp.hoeffding_bound(F.col("n"), DELTA).alias("epsilon"))


@job
def decide_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each splittable leaf's best split is certain enough to apply now."""
    return _decided(spark, folder).select(
        *sp.LEAF, "feature_id", "threshold", "g1", "g2", "epsilon", "should_split"
    )


@job
def apply_splits(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Grow the newest forest by one level from its leaf buffers.

    Writes version ``v + 1`` (trees unchanged, nodes grown, the statistics of
    split leaves dropped) to a model store and returns its nodes.  A stream can
    go on learning from there.
    """
    forest = mdl.forest_at(read_table(spark, folder, "forest_trees"), read_table(spark, folder, "forest_nodes"))
    stats = stored(_stats(spark, folder), "stats")
    decided = stored(sp.search_splits(stats, N_MIN, DELTA, TAU), "splits")
    nodes, split_leaves = growth.grow(forest, decided, MAX_DEPTH)
    trees = forest.trees.withColumn("version", F.lit(forest.version + 1).cast("bigint"))
    # Split leaves are at most the model's nodes; broadcast them only within the node limit.
    split_side = F.broadcast(split_leaves) if forest.n_nodes <= mdl.BROADCAST_NODE_LIMIT else split_leaves
    remaining = stats.join(split_side, list(sp.LEAF), "left_anti")
    model_store = ModelStore(spark, store or fresh_folder(spark, "apply_splits"))
    model_store.write(forest.version + 1, trees, nodes, remaining)
    _, written, _ = model_store.read(forest.version + 1)
    return written.select(*mdl.NODE_COLUMNS)


@job
def approx_quartile_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartile thresholds from mergeable sketches, for very large buffers."""
    return sp.approx_quartile_candidates(read_table(spark, folder, "leaf_samples"))


# Reference SQL (DuckDB) used by the tests.  The search is built on a
# ``stats(tree_id, node_id, feature_id, value, n0, n1)`` CTE.
SAMPLE_STATS_CTE = """
stats AS (
  SELECT tree_id, node_id, feature_id, value + 0.0 AS value,
         count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM leaf_samples GROUP BY ALL
)"""

LEAF_COUNTS_CTE = """,
leaf_counts AS (
  SELECT tree_id, node_id, arg_min(n0, feature_id) AS n0, arg_min(n1, feature_id) AS n1,
         arg_min(n0 + n1, feature_id) AS n
  FROM (SELECT tree_id, node_id, feature_id, sum(n0) AS n0, sum(n1) AS n1 FROM stats GROUP BY ALL)
  GROUP BY tree_id, node_id
)"""


def _entropy_sql(a: str, b: str) -> str:
    def part(k: str) -> str:
        return f"CASE WHEN {k} > 0 THEN -({k} / ({a} + {b})) * log2({k} / ({a} + {b})) ELSE 0 END"

    return f"(CASE WHEN {a} + {b} > 0 THEN {part(a)} + {part(b)} ELSE 0 END)"


SEARCH_CTE = """,
ranked AS (
  SELECT *, sum(n0 + n1) OVER (PARTITION BY tree_id, node_id, feature_id ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
            sum(n0 + n1) OVER (PARTITION BY tree_id, node_id, feature_id) AS n
  FROM stats
), ranks AS (
  SELECT DISTINCT tree_id, node_id, feature_id, n, q,
         least(greatest(floor((n + 1) * q / 4.0), 1), n) AS lo, least(greatest(ceil((n + 1) * q / 4.0), 1), n) AS hi
  FROM ranked, (VALUES (1), (2), (3)) t(q)
), candidates AS (
  SELECT r.tree_id, r.node_id, r.feature_id, r.q,
         (min(k.value) FILTER (WHERE k.cum >= r.lo) + min(k.value) FILTER (WHERE k.cum >= r.hi)) / 2 AS threshold
  FROM ranks r JOIN ranked k USING (tree_id, node_id, feature_id) GROUP BY ALL
), sides AS (
  SELECT c.tree_id, c.node_id, c.feature_id, c.q, c.threshold,
         sum(s.n0) FILTER (WHERE s.value >= c.threshold) AS l0, sum(s.n1) FILTER (WHERE s.value >= c.threshold) AS l1,
         sum(s.n0) AS t0, sum(s.n1) AS t1
  FROM candidates c JOIN stats s USING (tree_id, node_id, feature_id) GROUP BY ALL
), gains AS (
  SELECT tree_id, node_id, feature_id, q, threshold,
         coalesce(l0, 0) + coalesce(l1, 0) AS n_left, t0 + t1 - coalesce(l0, 0) - coalesce(l1, 0) AS n_right,
         coalesce(l0, 0) AS ln0, coalesce(l1, 0) AS ln1, t0 - coalesce(l0, 0) AS rn0, t1 - coalesce(l1, 0) AS rn1,
         t0, t1
  FROM sides
), scored AS (
  SELECT *, @H_ALL AS entropy,
         greatest(@H_ALL - (n_left / (t0 + t1)) * @H_LEFT - (n_right / (t0 + t1)) * @H_RIGHT, 0) AS gain
  FROM gains
), per_feature AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY tree_id, node_id, feature_id ORDER BY round(gain, 12) DESC, q) = 1
), per_leaf AS (
  SELECT *, row_number() OVER (PARTITION BY tree_id, node_id ORDER BY round(gain, 12) DESC, feature_id) AS rank
  FROM per_feature
), best AS (
  SELECT a.tree_id, a.node_id, a.feature_id, a.threshold, a.gain AS g1, coalesce(b.gain, 0) AS g2,
         a.ln0, a.ln1, a.rn0, a.rn1
  FROM per_leaf a LEFT JOIN per_leaf b ON a.tree_id = b.tree_id AND a.node_id = b.node_id AND b.rank = 2
  WHERE a.rank = 1
)""".replace("@H_ALL", _entropy_sql("t0", "t1")).replace("@H_LEFT", _entropy_sql("ln0", "ln1")).replace(
    "@H_RIGHT", _entropy_sql("rn0", "rn1")
)

_SPLITTABLE = "SELECT tree_id, node_id FROM leaf_counts WHERE n >= 5 AND n0 > 0 AND n1 > 0"

BUFFER_COUNTS_SQL = "WITH " + SAMPLE_STATS_CTE + """
SELECT tree_id, node_id, feature_id, value, n0, n1 FROM stats"""

SPLITTABLE_LEAVES_SQL = "WITH " + SAMPLE_STATS_CTE + LEAF_COUNTS_CTE + """
SELECT tree_id, node_id, n0, n1, n FROM leaf_counts WHERE n >= 5 AND n0 > 0 AND n1 > 0"""

QUARTILE_THRESHOLDS_SQL = "WITH " + SAMPLE_STATS_CTE + SEARCH_CTE + """
SELECT tree_id, node_id, feature_id, q, threshold FROM candidates"""

CANDIDATE_GAINS_SQL = "WITH " + SAMPLE_STATS_CTE + SEARCH_CTE + """
SELECT tree_id, node_id, feature_id, q, threshold, n_left, n_right, entropy, gain FROM scored"""

BEST_LEAF_SPLITS_SQL = "WITH " + SAMPLE_STATS_CTE + LEAF_COUNTS_CTE + SEARCH_CTE + """
SELECT tree_id, node_id, feature_id, threshold, g1, g2 FROM best
WHERE (tree_id, node_id) IN (""" + _SPLITTABLE + ")"

LEAF_MARGINS_SQL = "WITH " + SAMPLE_STATS_CTE + LEAF_COUNTS_CTE + """
SELECT tree_id, node_id, n, sqrt(ln(1 / 0.9) / (2 * n)) AS epsilon FROM leaf_counts"""

SPLIT_DECISIONS_CTE = """,
decided AS (
  SELECT b.*, sqrt(ln(1 / 0.9) / (2 * c.n)) AS epsilon,
         round(b.g1, 12) > 0 AND (b.g1 - b.g2 > sqrt(ln(1 / 0.9) / (2 * c.n)) OR sqrt(ln(1 / 0.9) / (2 * c.n)) < 0.15)
           AS should_split
  FROM best b JOIN leaf_counts c USING (tree_id, node_id)
  WHERE c.n >= 5 AND c.n0 > 0 AND c.n1 > 0
)"""

SPLIT_DECISIONS_SQL = "WITH " + SAMPLE_STATS_CTE + LEAF_COUNTS_CTE + SEARCH_CTE + SPLIT_DECISIONS_CTE + """
SELECT tree_id, node_id, feature_id, threshold, g1, g2, epsilon, should_split FROM decided"""

GROWN_NODES_SQL = "WITH " + SAMPLE_STATS_CTE + LEAF_COUNTS_CTE + SEARCH_CTE + SPLIT_DECISIONS_CTE + """,
v AS (SELECT max(version) AS v FROM forest_trees),
nodes AS (SELECT * FROM forest_nodes WHERE version = (SELECT v FROM v)),
splits AS (
  SELECT d.*, n.depth FROM decided d JOIN nodes n USING (tree_id, node_id)
  WHERE d.should_split AND n.feature_id IS NULL AND n.depth < 12
)
SELECT (SELECT v FROM v) + 1 AS version, n.tree_id, n.node_id, n.depth,
       coalesce(s.feature_id, n.feature_id) AS feature_id, coalesce(s.threshold, n.threshold) AS threshold,
       coalesce(s.g1, n.gain) AS gain, n.n0, n.n1, n.prediction
FROM nodes n LEFT JOIN splits s USING (tree_id, node_id)
UNION ALL
SELECT (SELECT v FROM v) + 1, tree_id, 2 * node_id, depth + 1, NULL, NULL, NULL, 0, 0,
       CASE WHEN ln0 > ln1 THEN 0 ELSE 1 END FROM splits
UNION ALL
SELECT (SELECT v FROM v) + 1, tree_id, 2 * node_id + 1, depth + 1, NULL, NULL, NULL, 0, 0,
       CASE WHEN rn0 > rn1 THEN 0 ELSE 1 END FROM splits"""
