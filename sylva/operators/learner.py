"""Training the forest: online steps over micro-batches and batch fits.

Both learners keep the model as tables and the data distributed:

* :func:`learn_batch` folds one batch of training records into a model
  version (test-then-train accuracy, bagging, path counts, buffered leaf
  statistics, growth until no leaf splits) and returns the next version;
* :func:`fit` grows trees from their roots on a static table.

Features are binned once, by edges that stay with the model, so a leaf's
statistics have at most one row per bin.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import model as mdl
from sylva.operators import splits as sp
from sylva.operators.growth import LearnerParams, grow_until_settled, path_counts, path_leaves
from sylva.operators.histograms import bagged_rows, bin_edges
from sylva.operators.sampling import bag_weights, with_bag_weight
from sylva.operators.walk import walked
from sylva.session import stored

LEAF = sp.LEAF


def _next_nodes(forest: mdl.Forest, reached: DataFrame, grown: DataFrame, balanced: bool, version: int) -> DataFrame:
    """The grown node table with its class counts and leaf labels.

    ``reached`` are the counts to add to the nodes of ``forest``, ``grown``
    holds the splits and the new leaves.  A leaf predicts fraud unless
    legitimate samples outnumber fraud.  With ``balanced`` it predicts fraud
    when its fraud share is at least the share at its tree's root: with 3% fraud
    a raw majority would rarely flag anything.
    """
    facts = grown.where("kind = 0").select(*LEAF, "feature_id", F.col("value").alias("threshold"), "gain", "n0", "n1")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("feature_id", "int"), ("threshold", "double"), ("gain", "double"))]
    facts = facts.unionByName(reached.select(*LEAF, *nothing, F.col("a0").alias("n0"), F.col("a1").alias("n1")))
    facts = facts.groupBy(*LEAF).agg(*[F.max(c).alias(f"new_{c}") for c in ("feature_id", "threshold", "gain", "n0", "n1")])
    every = forest.nodes.join(facts, list(LEAF), "full_outer").select(
        *LEAF,
        *[F.coalesce(c, f"new_{c}").alias(c) for c in ("feature_id", "threshold", "gain")],
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"new_{c}", F.lit(0))).alias(c) for c in ("n0", "n1")],
        F.coalesce("prediction", F.lit(0)).alias("prediction"),
    )
    if balanced:
        roots = every.where("node_id = 1").select("tree_id", F.col("n0").alias("r0"), F.col("n1").alias("r1"))
        every = every.join(F.broadcast(roots), "tree_id", "left")  # one row per tree
        fraud = F.col("n1") * F.col("r0") >= F.col("n0") * F.col("r1")
    else:
        fraud = F.col("n1") >= F.col("n0")
    label = F.when(F.col("feature_id").isNull() & (F.col("n0") + F.col("n1") > 0), fraud.cast("int"))
    return every.select(
        F.lit(version).cast("long").alias("version"), *LEAF, (F.length(F.bin("node_id")) - 1).alias("depth"),
        "feature_id", "threshold", "gain", "n0", "n1", F.coalesce(label, "prediction").cast("int").alias("prediction"),
    )


def _scored_trees(trees: DataFrame, votes: DataFrame, trained: DataFrame | None, version: int) -> DataFrame:
    """Trees with their scored/correct counters advanced and the weight recomputed.

    ``votes`` has one row per (training record, tree) with ``vote`` and
    ``label``.  Only trees in ``trained`` (when given) count the batch.
    """
    acc = votes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("s"), F.count_if(F.col("vote") == F.col("label")).alias("c")
    )
    t = trees.join(acc, "tree_id", "left")
    counts = F.lit(True)
    if trained is not None:
        t = t.join(trained, "tree_id", "left")
        counts = F.coalesce(F.col("trained"), F.lit(False))
    s = F.when(counts, F.coalesce("s", F.lit(0))).otherwise(F.lit(0))
    c = F.when(counts, F.coalesce("c", F.lit(0))).otherwise(F.lit(0))
    t = t.withColumn("n_scored", (F.col("n_scored") + s).cast("bigint")).withColumn(
        "n_correct", (F.col("n_correct") + c).cast("bigint")
    )
    return t.select(
        F.lit(version).cast("bigint").alias("version"),
        "tree_id",
        "feature_ids",
        "n_scored",
        "n_correct",
        F.when(F.col("n_scored") > 0, F.col("n_correct") / F.col("n_scored")).otherwise(F.col("weight")).alias("weight"),
    )


def learn_batch(
    forest: mdl.Forest, stats: DataFrame | None, train: DataFrame, params: LearnerParams,
    edges: list[np.ndarray] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """One online step: ``(trees, nodes, stats)`` of version ``forest.version + 1``.

    Each training record is first scored by the current trees (a tree counts
    it only once it has seen training data), then inserted into every tree
    with its Poisson weight; leaves whose statistics justify it split, and the
    batch's rows move on into the children until no leaf splits.  A child starts
    with the class counts of its side.  ``edges`` are the bin edges of the
    features, by default those of this batch.  A batch without training records
    changes nothing but the version.
    """
    v1 = forest.version + 1
    edges = edges or bin_edges(train, params.n_features)
    if edges is None:
        return (forest.trees.withColumn("version", F.lit(v1).cast("long")).select(*mdl.TREE_COLUMNS),
                forest.nodes.withColumn("version", F.lit(v1).cast("long")).select(*mdl.NODE_COLUMNS), stats)
    weights = bag_weights(F.array(*map(F.lit, forest.tree_ids)), params.lam, params.seed)
    scored = stored(bagged_rows(train, forest, edges, weights), "routed")
    trained = forest.nodes.filter(F.col("node_id") == 1).select(
        "tree_id", ((F.col("n0") + F.col("n1")) > 0).alias("trained")
    )
    trees = _scored_trees(forest.trees, scored, trained, v1)
    rows = scored.where("w > 0").drop("vote")
    grown = grow_until_settled(rows, forest, edges, params, stats)
    nodes = _next_nodes(forest, path_counts(rows), grown, params.balanced, v1)
    buffers = grown.where("kind = 1").select(*sp.LEAF_FEATURE, "value", "n0", "n1")
    if stats is not None:
        buffers = buffers.unionByName(stats.join(path_leaves(rows), list(LEAF), "left_anti").select(*buffers.columns))
    return trees, nodes, buffers


def fit(
    spark: SparkSession, train: DataFrame, params: LearnerParams, version: int = 1, classes: dict[int, float] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Grow a forest on a training table; returns ``(trees, nodes)``.

    A tree's weight is its accuracy on the training records (each record
    counted once).  ``classes`` multiply the bagging weights of their records.
    """
    # Written once: the bin edges, the trees and their accuracy all read it.
    train = stored(train.select("record_id", "label", "features"), "train")
    trees, nodes = mdl.init_forest(spark, params.n_trees, params.n_features, params.m, params.seed, version)
    forest = mdl.forest_at(trees, nodes, version)
    edges = bin_edges(train, params.n_features)
    if edges is None:
        return trees, nodes
    weights = bag_weights(F.array(*map(F.lit, forest.tree_ids)), params.lam, params.seed, classes)
    nodes = fit_rows(forest, bagged_rows(train, forest, edges, weights), edges, params)
    fitted = mdl.forest_at(trees, nodes, version)
    return _scored_trees(trees, walked(train, fitted, "label"), None, version), nodes


def fit_rows(forest: mdl.Forest, rows: DataFrame, edges: list[np.ndarray], params: LearnerParams) -> DataFrame:
    """The nodes of an untrained ``forest`` grown on training rows ``(tree_id, node_id, label, w, codes)``."""
    rows = stored(rows.where("w > 0").select("tree_id", "node_id", "label", "w", "codes"), "bagged")
    grown = grow_until_settled(rows, forest, edges, params, keep_statistics=False)
    return stored(_next_nodes(forest, path_counts(rows), grown, params.balanced, forest.version), "nodes")


def root_splits(train: DataFrame, params: LearnerParams, spark: SparkSession) -> DataFrame:
    """The best root split of each tree of a seeded forest over weighted training rows.

    ``(tree_id, feature_id, threshold, gain)``: quartile thresholds over the
    bagging-weighted values, the highest gain (12 places) wins, ties to the
    lower feature and then the lower quartile.

    Equal values of a record's feature are summed for all trees at once, one
    pair of counts per tree, so a record adds one row per feature.
    """
    trees, nodes = mdl.init_forest(spark, params.n_trees, params.n_features, params.m, params.seed, 0)
    forest = mdl.forest_at(trees, nodes, 0)
    bagged = train.select("record_id", "label", "features")
    for tree in forest.tree_ids:
        bagged = with_bag_weight(bagged.withColumn("tree_id", F.lit(tree)), params.lam, params.seed, f"w{tree}").drop("tree_id")
    weights = [f"w{tree}" for tree in forest.tree_ids]
    long = bagged.select("label", *weights, F.posexplode("features").alias("feature_id", "value"))
    sums = long.groupBy("feature_id", (F.col("value") + F.lit(0.0)).alias("value")).agg(*[
        F.sum(F.when(F.col("label") == c, F.col(w)).otherwise(0)).cast("bigint").alias(f"{w}_{c}") for w in weights for c in (0, 1)
    ])
    per_tree = F.inline(F.array(*[
        F.struct(F.lit(r["tree_id"]).alias("tree_id"), F.array(*map(F.lit, r["feature_ids"])).alias("subset"),
                 F.col(f"w{r['tree_id']}_0").alias("n0"), F.col(f"w{r['tree_id']}_1").alias("n1"))
        for r in forest.tree_rows
    ]))
    stats = sums.select("feature_id", "value", per_tree).where("n0 + n1 > 0 and array_contains(subset, feature_id)")
    # Written once: the rank pass, its size check and the gain pass all read it.
    stats = stored(stats.select("tree_id", F.lit(1).cast("long").alias("node_id"), "feature_id", "value", "n0", "n1"), "stats")
    gains = sp.information_gain(stats, sp.quartile_candidates(stats))
    best = sp.best_splits(gains, None)
    return best.select("tree_id", "feature_id", "threshold", F.col("g1").alias("gain"))
