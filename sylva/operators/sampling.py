"""Seeded sampling: feature subspaces per tree and online-bagging weights.

Online bagging gives each (record, tree) pair a Poisson-distributed weight
``w``: the record counts ``w`` times in that tree, and ``w = 0`` leaves it out.
The draw is a hash of the seed, tree and record id, so it is the same on every
executor, on every retry and in every replay of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.hashing import inverse_cdf, keyed_hash, poisson_cuts

DEFAULT_SEED = 42
DEFAULT_TREES = 5
DEFAULT_LAMBDA = 6.0


def tree_ids_column(n_trees: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n_trees - 1))


def sample_subspaces(spark, n_trees: int, n_features: int, m: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``trees(tree_id, feature_ids)``: ``m`` distinct features per tree.

    Tree ``t`` takes the ``m`` features ``f`` with the smallest
    ``h('{seed}:feat:{t}:{f}')``, ties to the lower ``f``; the ids are sorted.
    The grid has ``n_trees * n_features`` rows, a model-size parameter.
    """
    grid = (
        spark.range(n_trees)
        .select(F.col("id").cast("int").alias("tree_id"))
        .withColumn("feature_id", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1))))
        .withColumn("draw", keyed_hash(seed, "feat", F.col("tree_id"), F.col("feature_id")))
    )
    ranked = grid.groupBy("tree_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("draw", "feature_id"))), 1, m).alias("chosen")
    )
    return ranked.select(
        "tree_id", F.array_sort(F.transform("chosen", lambda s: s["feature_id"])).alias("feature_ids")
    )


def bag_draw(record_id: Column, tree_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """The hash behind a record's bagging weight in a tree."""
    return keyed_hash(seed, "bag", tree_id, record_id)


def with_bag_weight(rows: DataFrame, lam: float = DEFAULT_LAMBDA, seed: int = DEFAULT_SEED, name: str = "w") -> DataFrame:
    """Add the Poisson(``lam``) weight ``name`` of each (record_id, tree_id) row.

    The hash is computed once as its own column before the inverse CDF reads it.
    """
    drawn = rows.withColumn("_draw", bag_draw(F.col("record_id"), F.col("tree_id"), seed))
    return drawn.withColumn(name, inverse_cdf(F.col("_draw"), poisson_cuts(lam))).drop("_draw")


def bag_weights(
    trees: Column, lam: float = DEFAULT_LAMBDA, seed: int = DEFAULT_SEED, classes: dict[int, float] | None = None
) -> Column:
    """The bagging weights of a record in each of ``trees``, an array of tree ids.

    They equal those of :func:`with_bag_weight`, or with the weights of ``classes`` those of
    :func:`with_class_bag_weight`, without a row per tree.
    """
    def weights(mean: float) -> Column:
        cuts = poisson_cuts(mean)
        return F.transform(draws, lambda d: inverse_cdf(d, cuts))

    draws = F.transform(trees, lambda tree: bag_draw(F.col("record_id"), tree, seed))
    if classes is None:
        return weights(lam)
    found = F.transform(draws, lambda d: F.lit(0))
    for label, c in sorted(classes.items()):
        found = F.when(F.col("label") == label, weights(lam * c)).otherwise(found)
    return found


def poisson_bag(
    train: DataFrame, n_trees: int = DEFAULT_TREES, lam: float = DEFAULT_LAMBDA, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``(record_id, tree_id, w)`` for every training record and tree with ``w > 0``."""
    return (
        train.select("record_id", F.explode(tree_ids_column(n_trees)).alias("tree_id"))
        .withColumn("_draw", keyed_hash(seed, "bag", F.col("tree_id"), F.col("record_id")))
        .withColumn("w", inverse_cdf(F.col("_draw"), poisson_cuts(lam)))
        .filter(F.col("w") > 0)
        .drop("_draw")
    )


def class_weights(train: DataFrame) -> DataFrame:
    """``(label, n_rows, weight)`` with ``weight = n / (2 * n_rows)``.

    Balanced weights: each class contributes ``n / 2`` in total, so the rare
    fraud class is scaled up and the common class down.
    """
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per class label, so a window over the whole aggregate is tiny.
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        "label",
        "n_rows",
        (F.sum("n_rows").over(everything) / (2.0 * F.col("n_rows"))).alias("weight"),
    )


def fitted_class_weights(train: DataFrame) -> dict[int, float]:
    """The balanced class weights as a ``{label: weight}`` dict: a two-row aggregate."""
    return {int(r["label"]): float(r["weight"]) for r in class_weights(train).collect()}


def with_class_bag_weight(
    rows: DataFrame, weights: dict[int, float], lam: float = DEFAULT_LAMBDA, seed: int = DEFAULT_SEED, name: str = "w"
) -> DataFrame:
    """Add the Poisson(``lam * weights[label]``) weight ``name`` of each (record_id, tree_id, label) row.

    The same hash as :func:`with_bag_weight` is read through the cut table of
    the row's class, so it needs no join and keeps every row.
    """
    draw = F.col("_draw")
    w = F.lit(0)
    for label, c in sorted(weights.items()):
        w = F.when(F.col("label") == label, inverse_cdf(draw, poisson_cuts(lam * c))).otherwise(w)
    drawn = rows.withColumn("_draw", bag_draw(F.col("record_id"), F.col("tree_id"), seed))
    return drawn.withColumn(name, w.cast("int")).drop("_draw")


def class_weighted_bag(
    train: DataFrame, n_trees: int = DEFAULT_TREES, lam: float = DEFAULT_LAMBDA, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bagging whose Poisson mean is ``lam * class_weight`` of the record's label.

    The class weights are a two-row aggregate; their cut tables are built on
    the driver, like any other model parameter, and applied per row.
    """
    rows = train.select("record_id", "label", F.explode(tree_ids_column(n_trees)).alias("tree_id"))
    return (
        with_class_bag_weight(rows, fitted_class_weights(train), lam, seed)
        .filter(F.col("w") > 0)
        .select("record_id", "tree_id", "label", "w")
    )
