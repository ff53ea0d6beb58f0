"""Split search for Hoeffding trees over leaf statistics.

A leaf is ``(tree_id, node_id)``.  Its buffered samples are rows
``(tree_id, node_id, feature_id, value, label, w)``, where ``w`` is how many
copies the row stands for (1 for a buffered sample, the bagging weight for a
routed record).  The search:

1. aggregates samples into class counts per leaf, feature and distinct value
   (:func:`leaf_statistics`; map-side combined);
2. keeps leaves with enough mixed samples (:func:`splittable_leaves`);
3. takes three quartile thresholds per leaf and feature from exact weighted
   ranks (:func:`quartile_candidates`, using distributed running totals);
4. scores each threshold by information gain in bits, left being
   ``value >= threshold`` (:func:`information_gain`);
5. picks the best and runner-up feature per leaf (:func:`best_splits`) and
   applies the Hoeffding test (:func:`decide_splits`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.ordered import running_totals
from sylva.session import stored

LEAF = ("tree_id", "node_id")
LEAF_FEATURE = ("tree_id", "node_id", "feature_id")
QUARTILES = (1, 2, 3)
GAIN_DIGITS = 12

#: Row limit for broadcasting per-(leaf, feature) candidate rows back onto
#: the statistics.  It is bounded by trees x leaves x features per tree.
BROADCAST_CANDIDATE_LIMIT = 2_000_000


def leaf_statistics(samples: DataFrame, weight: str | None = None) -> DataFrame:
    """``(tree_id, node_id, feature_id, value, n0, n1)``: weighted class counts
    per distinct value; -0.0 and 0.0 are one value, reported as 0.0."""
    w = F.col(weight) if weight else F.lit(1)
    return samples.groupBy(*LEAF_FEATURE, (F.col("value") + F.lit(0.0)).alias("value")).agg(
        F.sum(F.when(F.col("label") == 0, w).otherwise(0)).cast("bigint").alias("n0"),
        F.sum(F.when(F.col("label") == 1, w).otherwise(0)).cast("bigint").alias("n1"),
    )


def merge_statistics(*stats: DataFrame) -> DataFrame:
    """Add counts of several statistics tables (e.g. stored state and a new batch)."""
    union = stats[0]
    for s in stats[1:]:
        union = union.unionByName(s)
    return union.groupBy(*LEAF_FEATURE, "value").agg(
        F.sum("n0").cast("bigint").alias("n0"), F.sum("n1").cast("bigint").alias("n1")
    )


def leaf_counts(stats: DataFrame) -> DataFrame:
    """Per leaf: ``n0, n1, n`` counted on its smallest feature_id."""
    per_feature = stats.groupBy(*LEAF_FEATURE).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    first = per_feature.groupBy(*LEAF).agg(F.min(F.struct("feature_id", "n0", "n1")).alias("f"))
    return first.select(
        *LEAF,
        F.col("f.n0").cast("bigint").alias("n0"),
        F.col("f.n1").cast("bigint").alias("n1"),
        (F.col("f.n0") + F.col("f.n1")).cast("bigint").alias("n"),
    )


def splittable_leaves(stats: DataFrame, n_min: int = 5) -> DataFrame:
    """Leaves with at least ``n_min`` samples of both classes mixed."""
    return leaf_counts(stats).filter((F.col("n") >= n_min) & (F.col("n0") > 0) & (F.col("n1") > 0))


def _entropy(n0: Column, n1: Column) -> Column:
    """Binary entropy in bits of counts ``n0, n1``; 0·log 0 = 0, empty is 0."""
    n = (n0 + n1).cast("double")

    def part(k: Column) -> Column:
        p = k.cast("double") / n
        return F.when(k > 0, -p * F.log2(p)).otherwise(F.lit(0.0))

    return F.when(n > 0, part(n0) + part(n1)).otherwise(F.lit(0.0))


def quartile_candidates(stats: DataFrame) -> DataFrame:
    """Per leaf and feature: ``q`` = 1..3 and the threshold
    ``(v[floor p] + v[ceil p]) / 2`` with ``p = (n + 1) q / 4`` over the
    weighted, sorted values, ranks clamped to ``1..n``."""
    s = stats.withColumn("c", (F.col("n0") + F.col("n1")).cast("bigint"))
    ranked = running_totals(s, LEAF_FEATURE, "value", ["c"])
    n = F.col("tot_c")

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("cum_c") >= rank, F.col("value")))

    aggs = []
    for q in QUARTILES:
        p = (n + 1).cast("double") * q / 4.0
        lo = F.least(F.greatest(F.floor(p), F.lit(1)), n)
        hi = F.least(F.greatest(F.ceil(p), F.lit(1)), n)
        aggs += [value_at(lo).alias(f"lo{q}"), value_at(hi).alias(f"hi{q}")]
    per_group = ranked.groupBy(*LEAF_FEATURE).agg(*aggs)
    thresholds = F.array(
        *[F.struct(F.lit(q).alias("q"), ((F.col(f"lo{q}") + F.col(f"hi{q}")) / 2.0).alias("threshold")) for q in QUARTILES]
    )
    return per_group.select(*LEAF_FEATURE, F.inline(thresholds))


def _broadcast_if_small(df: DataFrame, limit: int) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder, then broadcast it if its rows are within ``limit``.

    The count and the join both read the stored table, so the plan behind
    ``df`` runs once.
    """
    df = stored(df, "candidates")
    return F.broadcast(df) if df.count() <= limit else df


def information_gain(stats: DataFrame, candidates: DataFrame) -> DataFrame:
    """Gain of every candidate threshold, with the side counts.

    Columns: leaf, feature, ``q``, ``threshold``, ``n_left``, ``n_right``,
    ``entropy``, ``gain`` and the class counts of each side
    (``left_n0``, ``left_n1``, ``right_n0``, ``right_n1``).
    """
    wide = candidates.groupBy(*LEAF_FEATURE).agg(
        *[F.max(F.when(F.col("q") == q, F.col("threshold"))).alias(f"t{q}") for q in QUARTILES]
    )
    wide = _broadcast_if_small(wide, BROADCAST_CANDIDATE_LIMIT)
    joined = stats.join(wide, list(LEAF_FEATURE))
    aggs = [F.sum("n0").alias("N0"), F.sum("n1").alias("N1")]
    for q in QUARTILES:
        left = F.col("value") >= F.col(f"t{q}")
        aggs += [
            F.sum(F.when(left, F.col("n0")).otherwise(0)).alias(f"l0_{q}"),
            F.sum(F.when(left, F.col("n1")).otherwise(0)).alias(f"l1_{q}"),
            F.first(F.col(f"t{q}")).alias(f"t{q}"),
        ]
    sums = joined.groupBy(*LEAF_FEATURE).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(q).alias("q"),
                F.col(f"t{q}").alias("threshold"),
                F.col(f"l0_{q}").alias("left_n0"),
                F.col(f"l1_{q}").alias("left_n1"),
            )
            for q in QUARTILES
        ]
    )
    long = sums.select(*LEAF_FEATURE, "N0", "N1", F.inline(rows))
    long = long.withColumn("right_n0", F.col("N0") - F.col("left_n0")).withColumn(
        "right_n1", F.col("N1") - F.col("left_n1")
    )
    n = (F.col("N0") + F.col("N1")).cast("double")
    n_left = F.col("left_n0") + F.col("left_n1")
    n_right = F.col("right_n0") + F.col("right_n1")
    h = _entropy(F.col("N0"), F.col("N1"))
    gain = (
        h
        - (n_left / n) * _entropy(F.col("left_n0"), F.col("left_n1"))
        - (n_right / n) * _entropy(F.col("right_n0"), F.col("right_n1"))
    )
    return long.select(
        *LEAF_FEATURE,
        "q",
        "threshold",
        n_left.cast("bigint").alias("n_left"),
        n_right.cast("bigint").alias("n_right"),
        h.alias("entropy"),
        F.greatest(gain, F.lit(0.0)).alias("gain"),
        F.col("left_n0").cast("bigint").alias("left_n0"),
        F.col("left_n1").cast("bigint").alias("left_n1"),
        F.col("right_n0").cast("bigint").alias("right_n0"),
        F.col("right_n1").cast("bigint").alias("right_n1"),
    )


def best_splits(gains: DataFrame, leaves: DataFrame | None) -> DataFrame:
    """Best feature and threshold per leaf of ``leaves`` (all when None), with ``g1`` and ``g2``.

    Per leaf and feature the best threshold wins (ties to the
    lower ``q``); features are then ranked by that gain rounded to 12 places,
    ties to the lower ``feature_id``; ``g2`` is the runner-up feature's gain or 0.

    The side class counts of the winning threshold and the leaf's entropy ride along.
    """
    g = gains if leaves is None else gains.join(leaves.select(*LEAF), list(LEAF), "left_semi")
    rg = F.round(F.col("gain"), GAIN_DIGITS)
    payload = F.struct(
        rg.alias("rg"),
        (-F.col("q")).alias("nq"),
        F.col("threshold"),
        F.col("gain"),
        F.col("entropy"),
        F.col("left_n0"),
        F.col("left_n1"),
        F.col("right_n0"),
        F.col("right_n1"),
    )
    per_feature = g.groupBy(*LEAF_FEATURE).agg(F.max(payload).alias("b"))
    order = [F.col("b.rg").desc(), F.col("feature_id").asc()]
    # At most features-per-tree rows in each leaf window.
    w = Window.partitionBy(*LEAF).orderBy(*order)
    ranked = per_feature.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 2)
    top = ranked.groupBy(*LEAF).agg(
        F.max(F.when(F.col("rank") == 1, F.struct("feature_id", "b"))).alias("t"),
        F.max(F.when(F.col("rank") == 2, F.col("b.gain"))).alias("g2"),
    )
    return top.select(
        *LEAF,
        F.col("t.feature_id").alias("feature_id"),
        F.col("t.b.threshold").alias("threshold"),
        F.col("t.b.gain").alias("g1"),
        F.coalesce(F.col("g2"), F.lit(0.0)).alias("g2"),
        F.col("t.b.entropy").alias("entropy"),
        F.col("t.b.left_n0").alias("left_n0"),
        F.col("t.b.left_n1").alias("left_n1"),
        F.col("t.b.right_n0").alias("right_n0"),
        F.col("t.b.right_n1").alias("right_n1"),
    )


def hoeffding_bound(n: Column, delta: float) -> Column:
    """Hoeffding margin ``sqrt(ln(1/δ) / (2n))`` of a leaf with ``n`` samples, for gains in bits (range 1)."""
    return F.sqrt(F.lit(math.log(1.0 / delta)) / (2.0 * n.cast("double")))


def decide_splits(best: DataFrame, counts: DataFrame, delta: float = 0.9, tau: float = 0.15) -> DataFrame:
    """Add ``epsilon`` and ``should_split``.

    A leaf splits if ``g1 > 0 and (g1 - g2 > ε or ε < τ)``, with ``g1`` rounded
    to 12 places so that rounding noise is no gain.
    """
    eps = hoeffding_bound(F.col("n"), delta)
    gap = F.col("g1") - F.col("g2")
    split = (F.round(F.col("g1"), GAIN_DIGITS) > 0) & ((gap > F.col("epsilon")) | (F.col("epsilon") < F.lit(tau)))
    return best.join(counts.select(*LEAF, "n"), list(LEAF)).withColumn("epsilon", eps).withColumn("should_split", split)


def search_splits(stats: DataFrame, n_min: int = 5, delta: float = 0.9, tau: float = 0.15) -> DataFrame:
    """The whole search over statistics: decided splits of splittable leaves.

    The statistics of the splittable leaves are stored once: the rank
    pass, the gain pass and the size checks all read them.
    """
    leaves = stored(splittable_leaves(stats, n_min), "leaves")
    s = stored(stats.join(leaves.select(*LEAF), list(LEAF), "left_semi"), "stats")
    gains = information_gain(s, quartile_candidates(s))
    return decide_splits(best_splits(gains, leaves), leaves, delta, tau)


def approx_quartile_candidates(samples: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartile thresholds from ``percentile_approx`` sketches.

    The sketch is a mergeable aggregate, so the work and memory per leaf and
    feature stay bounded however large the buffer grows; the rank error is at
    most ``n / accuracy``.
    """
    qs = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    per_group = samples.groupBy(*LEAF_FEATURE).agg(qs.alias("qs"))
    return per_group.select(*LEAF_FEATURE, F.posexplode("qs").alias("q", "threshold")).withColumn(
        "q", (F.col("q") + 1).cast("int")
    )
