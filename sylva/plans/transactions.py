"""Jobs over the valid transactions: roles, fan-out, bagging and feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.time import utc_day
from sylva.operators import model as mdl
from sylva.operators import records as rec
from sylva.operators import sampling, scaling
from sylva.session import job
from sylva.sources.tables import read_table


@job
def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return rec.valid_transactions(read_table(spark, folder, "tx_records"))


@job
def newest_forest(spark: SparkSession, folder: str) -> mdl.Forest:
    return mdl.forest_at(read_table(spark, folder, "forest_trees"), read_table(spark, folder, "forest_nodes"))


@job
def route_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions tagged train, test or predict by purpose code."""
    return rec.route_purpose(_valid(spark, folder))


@job
def fan_out_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid transaction copied to every tree of the newest saved forest."""
    forest = newest_forest(spark, folder)
    rows = mdl.attach_trees(_valid(spark, folder).select("record_id", "purpose"), forest)
    return rows.select("record_id", "tree_id", "purpose")


@job
def project_subspace(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid transaction and tree, the values of the tree's own feature subset."""
    forest = newest_forest(spark, folder)
    rows = mdl.attach_trees(_valid(spark, folder).select("record_id", "features", "label"), forest, True)
    values = F.transform("feature_ids", lambda i: F.element_at(F.col("features"), i + 1))
    return rows.select("record_id", "tree_id", values.alias("values"), "label")


@job
def poisson_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded online-bagging weights of each training transaction in each of five trees."""
    return sampling.poisson_bag(rec.training(_valid(spark, folder)))


@job
def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from the valid training transactions."""
    return sampling.class_weights(rec.training(_valid(spark, folder)))


@job
def class_weighted_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Bagging weights with the Poisson mean scaled by the record's class weight."""
    return sampling.class_weighted_bag(rec.training(_valid(spark, folder)))


@job
def fit_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population deviation, min and max per feature of the training rows."""
    return scaling.fit_feature_stats(rec.training(_valid(spark, folder)))


@job
def normalize_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with z-scored features (statistics from training rows)."""
    valid = _valid(spark, folder)
    return scaling.normalize_zscore(valid, scaling.fit_feature_stats(rec.training(valid)))


@job
def normalize_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with min-max scaled features (ranges from training rows)."""
    valid = _valid(spark, folder)
    return scaling.normalize_minmax(valid, scaling.fit_feature_stats(rec.training(valid)))


@job
def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and feature, how far the scored transactions have moved from the training ones (0 to 1)."""
    valid = _valid(spark, folder)
    scored = rec.scored(valid).select(utc_day(valid, "event_time").alias("day"), "features")
    return scaling.feature_drift(rec.training(valid), scored)


@job
def feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """255 approximate quantile edges per feature, to bin values for the learner."""
    return scaling.feature_bin_edges(rec.training(_valid(spark, folder)))


# Reference SQL (DuckDB) used by the tests.  ``VALID_TX_CTE`` defines
# ``valid``: one row per usable record_id, as ``valid_transactions`` keeps.
VALID_TX_CTE = """
usable AS (
  SELECT record_id, event_time, merchant_id, purpose, label,
         list_transform(features, lambda x: x + 0.0) AS features
  FROM tx_records
  WHERE purpose IN (5, -5, -10)
    AND features IS NOT NULL AND len(features) = 8
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
    AND (purpose = -10 OR label IN (0, 1))
), newest AS (
  SELECT * FROM usable QUALIFY event_time = max(event_time) OVER (PARTITION BY record_id)
), agreeing AS (
  SELECT record_id FROM newest GROUP BY record_id
  HAVING count(DISTINCT {'p': purpose, 'l': coalesce(label, -1), 'm': merchant_id, 'f': features}) = 1
), valid AS (
  SELECT DISTINCT n.record_id, n.event_time, n.merchant_id, n.purpose,
         CASE WHEN n.purpose <> -10 THEN n.label END AS label, n.features
  FROM newest n SEMI JOIN agreeing a ON n.record_id = a.record_id
), train AS (
  SELECT * FROM valid WHERE purpose = 5
)"""

NEWEST_TREES_CTE = """
newest_trees AS (
  SELECT * FROM forest_trees WHERE version = (SELECT max(version) FROM forest_trees)
)"""


def poisson_cuts_cte(name: str, lam_sql: str, by: str = "") -> str:
    """Recursive CTE of Poisson CDF cut points floor(F(k) * 2^52), per ``by`` group."""
    key = f"{by}, " if by else ""
    return f"""
{name} AS (
  WITH RECURSIVE steps({key}lam, k, term, cdf) AS (
    SELECT {key}lam, 0, exp(-lam), exp(-lam) FROM ({lam_sql})
    UNION ALL
    SELECT {key}lam, k + 1, term * lam / (k + 1), cdf + term * lam / (k + 1) FROM steps WHERE k < 400
  )
  SELECT {key}k, CAST(floor(cdf * 4503599627370496) AS BIGINT) AS cut FROM steps
)"""


HASH_SQL = "CAST(concat('0x', substr(md5({s}), 1, 13)) AS BIGINT)"

ROLES_SQL = "WITH " + VALID_TX_CTE + """
SELECT record_id, purpose,
       CASE purpose WHEN 5 THEN 'train' WHEN -5 THEN 'test' ELSE 'predict' END AS role, label
FROM valid"""

RECORDS_PER_TREE_SQL = "WITH " + VALID_TX_CTE + ", " + NEWEST_TREES_CTE + """
SELECT v.record_id, t.tree_id, v.purpose FROM valid v, newest_trees t"""

SUBSPACE_VALUES_SQL = "WITH " + VALID_TX_CTE + ", " + NEWEST_TREES_CTE + """
SELECT v.record_id, t.tree_id, list_transform(t.feature_ids, lambda i: v.features[i + 1]) AS "values", v.label
FROM valid v, newest_trees t"""

POISSON_WEIGHTS_SQL = "WITH " + VALID_TX_CTE + ", " + poisson_cuts_cte("cuts", "SELECT 6.0::DOUBLE AS lam") + """,
draws AS (
  SELECT record_id, t AS tree_id,
         """ + HASH_SQL.format(s="concat('42:bag:', t, ':', record_id)") + """ AS h
  FROM train, range(5) r(t)
)
SELECT record_id, CAST(tree_id AS INTEGER) AS tree_id, CAST(w AS INTEGER) AS w FROM (
  SELECT d.record_id, d.tree_id, (SELECT count(*) FROM cuts c WHERE c.cut <= d.h) AS w FROM draws d
) WHERE w > 0"""

BALANCED_CLASS_WEIGHTS_SQL = "WITH " + VALID_TX_CTE + """
SELECT label, count(*) AS n_rows, (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY label"""

CLASS_WEIGHTED_BAG_SQL = "WITH " + VALID_TX_CTE + """,
weights AS (
  SELECT label, 6.0 * (SELECT count(*) FROM train) / (2.0 * count(*)) AS lam FROM train GROUP BY label
), """ + poisson_cuts_cte("cuts", "SELECT label, lam FROM weights", "label") + """,
draws AS (
  SELECT record_id, label, t AS tree_id,
         """ + HASH_SQL.format(s="concat('42:bag:', t, ':', record_id)") + """ AS h
  FROM train, range(5) r(t)
)
SELECT record_id, CAST(tree_id AS INTEGER) AS tree_id, label, CAST(w AS INTEGER) AS w FROM (
  SELECT d.record_id, d.tree_id, d.label,
         (SELECT count(*) FROM cuts c WHERE c.label = d.label AND c.cut <= d.h) AS w FROM draws d
) WHERE w > 0"""

FEATURE_STATS_SQL = "WITH " + VALID_TX_CTE + """
SELECT CAST(i AS INTEGER) AS feature_id, count(*) AS n, avg(features[i + 1]) AS mean,
       stddev_pop(features[i + 1]) AS stddev, min(features[i + 1]) AS min, max(features[i + 1]) AS max
FROM train, range(8) r(i) GROUP BY i"""

ZSCORE_SQL = "WITH " + VALID_TX_CTE + """,
stats AS (
  SELECT i, avg(features[i + 1]) AS mean, stddev_pop(features[i + 1]) AS sd FROM train, range(8) r(i) GROUP BY i
), scaled AS (
  SELECT v.record_id, v.purpose, v.label,
         list(CASE WHEN s.sd = 0 THEN 0.0 ELSE (v.features[s.i + 1] - s.mean) / s.sd END ORDER BY s.i) AS features
  FROM valid v, stats s GROUP BY v.record_id, v.purpose, v.label
)
SELECT * FROM scaled"""

MINMAX_SQL = "WITH " + VALID_TX_CTE + """,
stats AS (
  SELECT i, min(features[i + 1]) AS lo, max(features[i + 1]) AS hi FROM train, range(8) r(i) GROUP BY i
), scaled AS (
  SELECT v.record_id, v.purpose, v.label,
         list(CASE WHEN s.hi = s.lo THEN 0.0 ELSE (v.features[s.i + 1] - s.lo) / (s.hi - s.lo) END ORDER BY s.i)
           AS features
  FROM valid v, stats s GROUP BY v.record_id, v.purpose, v.label
)
SELECT * FROM scaled"""

FEATURE_DRIFT_SQL = "WITH " + VALID_TX_CTE + """,
long AS (
  SELECT purpose, CAST(event_time AS DATE) AS day, CAST(i AS INTEGER) AS feature_id, features[i + 1] AS x
  FROM valid, range(8) r(i)
), steps AS (
  SELECT day, feature_id, x, 1 AS scored, 0 AS trained FROM long WHERE purpose <> 5
  UNION ALL
  SELECT d.day, feature_id, t.x, 0, 1
  FROM (SELECT DISTINCT day, feature_id FROM long WHERE purpose <> 5) d
  JOIN (SELECT feature_id, x FROM long WHERE purpose = 5) t USING (feature_id)
), shares AS (
  SELECT day, feature_id, scored, sum(scored) OVER up_to_x / sum(scored) OVER every_x AS scored_share,
         sum(trained) OVER up_to_x / nullif(sum(trained) OVER every_x, 0) AS trained_share
  FROM steps
  WINDOW up_to_x AS (PARTITION BY day, feature_id ORDER BY x RANGE UNBOUNDED PRECEDING),
         every_x AS (PARTITION BY day, feature_id)
)
SELECT day, feature_id, CAST(sum(scored) AS BIGINT) AS n_scored, max(abs(scored_share - trained_share)) AS drift
FROM shares GROUP BY day, feature_id"""
