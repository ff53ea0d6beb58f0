"""The forest as tables, and the operators that read it.

A model version is two small tables:

* ``trees(version, tree_id, feature_ids, n_scored, n_correct, weight)``;
* ``nodes(version, tree_id, node_id, depth, feature_id, threshold, gain, n0,
  n1, prediction)``.  The root is node 1; node ``i`` has children ``2i``
  (``x >= threshold``) and ``2i + 1``.  Leaves have a NULL ``feature_id``.

Routing walks every (record, tree) pair down one level per step with a
broadcast hash join on ``(tree_id, node_id)``, so the records never shuffle.
The node table is broadcast only after its row count is checked against
:data:`BROADCAST_NODE_LIMIT`; bigger models fall back to a shuffled join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators.sampling import sample_subspaces
from sylva.session import stored

#: Largest node table that is broadcast to every executor (about 60 bytes a
#: row, so roughly 120 MB); five trees of depth 12 need 40,955 rows.
BROADCAST_NODE_LIMIT = 2_000_000

TREE_COLUMNS = ("version", "tree_id", "feature_ids", "n_scored", "n_correct", "weight")
NODE_COLUMNS = (
    "version", "tree_id", "node_id", "depth", "feature_id", "threshold", "gain", "n0", "n1", "prediction",
)


@dataclass
class Forest:
    """One version of the model: its trees and nodes plus a few scalars.

    ``tree_rows`` holds the ``(tree_id, feature_ids, weight)`` of each tree;
    it has one entry per tree, a model parameter bounded by the forest size.
    """

    version: int
    trees: DataFrame
    nodes: DataFrame
    tree_rows: list
    n_nodes: int
    max_depth: int
    _side: DataFrame | None = field(default=None, repr=False)
    #: The trees as arrays on the executors, sent by the first walk.
    walk_arrays: Broadcast | None = field(default=None, repr=False)

    @property
    def tree_ids(self) -> list[int]:
        return [r["tree_id"] for r in self.tree_rows]

    def node_side(self) -> DataFrame:
        """The node table prepared for routing, broadcast when small enough.

        It is built and stored once per model version, so every level of
        a walk reuses one broadcast of the same small table.
        """
        if self._side is None:
            self._side = stored(routing_table(self.nodes), "routing")
        return F.broadcast(self._side) if self.n_nodes <= BROADCAST_NODE_LIMIT else self._side


def newest_version(trees: DataFrame) -> int | None:
    return trees.agg(F.max("version")).first()[0]


def forest_at(trees: DataFrame, nodes: DataFrame, version: int | None = None) -> Forest:
    """Load one model version (the newest when ``version`` is None)."""
    if version is None:
        version = newest_version(trees)
    t = trees.filter(F.col("version") == F.lit(version))
    n = nodes.filter(F.col("version") == F.lit(version))
    tree_rows = sorted(
        (r.asDict() for r in t.select("tree_id", "feature_ids", "weight").collect()), key=lambda r: r["tree_id"]
    )
    stats = n.agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("d")).first()
    return Forest(int(version), t, n, tree_rows, int(stats["n"]), int(stats["d"] or 0))


def routing_table(nodes: DataFrame) -> DataFrame:
    """``(tree_id, node_id, feature_id, threshold, next_ge, next_lt)``.

    ``next_ge``/``next_lt`` are the child a record moves to, or the node itself
    when that child is absent, so a missing child stops the walk there.
    """
    base = nodes.select("tree_id", "node_id", "feature_id", "threshold")
    kids = nodes.select(
        "tree_id",
        F.shiftright("node_id", 1).alias("parent"),
        (F.col("node_id") % 2 == 0).alias("is_ge"),
    ).groupBy("tree_id", "parent").agg(
        F.max(F.col("is_ge").cast("int")).alias("has_ge"), F.max((~F.col("is_ge")).cast("int")).alias("has_lt")
    )
    joined = base.join(
        kids.withColumnRenamed("parent", "node_id"), ["tree_id", "node_id"], "left"
    )
    return joined.select(
        "tree_id",
        "node_id",
        "feature_id",
        "threshold",
        F.when(F.col("has_ge") == 1, F.col("node_id") * 2).otherwise(F.col("node_id")).alias("next_ge"),
        F.when(F.col("has_lt") == 1, F.col("node_id") * 2 + 1).otherwise(F.col("node_id")).alias("next_lt"),
    )


def attach_trees(records: DataFrame, forest: Forest, with_features: bool = False) -> DataFrame:
    """One row per record and tree of ``forest`` (adds ``tree_id``, ``tree_weight``).

    The trees are a literal array from the model, exploded in place: no join
    and no shuffle.
    """
    items = [
        F.struct(
            F.lit(r["tree_id"]).cast("int").alias("tree_id"),
            F.lit(float(r["weight"])).alias("tree_weight"),
            F.array(*[F.lit(int(i)) for i in r["feature_ids"]]).cast("array<int>").alias("feature_ids"),
        )
        for r in forest.tree_rows
    ]
    if not items:
        empty = F.array().cast("array<struct<tree_id:int,tree_weight:double,feature_ids:array<int>>>")
        exploded = records.withColumn("_t", F.explode(empty))
    else:
        exploded = records.withColumn("_t", F.explode(F.array(*items)))
    cols = ["_t.tree_id", "_t.tree_weight"] + (["_t.feature_ids"] if with_features else [])
    return exploded.select(*[c for c in records.columns], *[F.col(c) for c in cols])


def subset_of(forest: Forest, tree_id) -> object:
    """The tree's ``feature_ids`` looked up in a literal map (one entry per tree)."""
    pairs = []
    for r in forest.tree_rows:
        pairs += [F.lit(int(r["tree_id"])), F.array(*[F.lit(int(i)) for i in r["feature_ids"]]).cast("array<int>")]
    if not pairs:
        return F.lit(None).cast("array<int>")
    return F.element_at(F.create_map(*pairs), tree_id)


def project_values(features, feature_ids) -> object:
    """The tree's own feature values, in ``feature_ids`` order."""
    return F.transform(feature_ids, lambda i: F.element_at(features, i + 1))


def route(rows: DataFrame, forest: Forest, features: str = "features") -> DataFrame:
    """Add ``node_id``: the node where each (record, tree) row stops.

    From node 1, a node with a ``feature_id`` sends the row to ``2i`` when
    ``features[feature_id] >= threshold`` and to ``2i + 1`` otherwise; the walk
    stops at a leaf or where the next node is absent.
    """
    side = forest.node_side()
    cur = rows.withColumn("node_id", F.lit(1).cast("bigint"))
    for _ in range(forest.max_depth):
        step = cur.join(side, ["tree_id", "node_id"], "left")
        x = F.try_element_at(F.col(features), (F.col("feature_id") + 1).cast("int"))
        nxt = F.when(F.col("feature_id").isNull(), F.col("node_id")).when(
            x >= F.col("threshold"), F.col("next_ge")
        ).otherwise(F.coalesce(F.col("next_lt"), F.col("node_id")))
        cur = step.withColumn("node_id", F.coalesce(nxt, F.col("node_id"))).select(*cur.columns)
    return cur


def with_node_facts(routed: DataFrame, forest: Forest, *facts: str) -> DataFrame:
    """Join facts (depth, prediction, ...) of the node each row stopped at."""
    side = forest.nodes.select("tree_id", "node_id", *facts)
    side = F.broadcast(side) if forest.n_nodes <= BROADCAST_NODE_LIMIT else side
    return routed.join(side, ["tree_id", "node_id"], "left")


def assign_leaves(records: DataFrame, forest: Forest) -> DataFrame:
    """``(record_id, tree_id, node_id, depth)`` for every record and tree."""
    rows = attach_trees(records.select("record_id", "features"), forest)
    routed = route(rows, forest)
    return with_node_facts(routed, forest, "depth").select("record_id", "tree_id", "node_id", "depth")


def tree_votes(records: DataFrame, forest: Forest) -> DataFrame:
    """Every record's vote from every tree, with the tree's weight.

    Keeps all record columns and adds ``tree_id``, ``tree_weight``, ``node_id``
    and ``vote`` (the stop node's prediction; an absent node votes 0).
    """
    rows = attach_trees(records, forest)
    routed = route(rows, forest)
    voted = with_node_facts(routed, forest, "prediction")
    return voted.withColumn("vote", F.coalesce(F.col("prediction"), F.lit(0)).cast("int")).drop("prediction")


def describe_forest(trees: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per saved version and tree: features, weight, size, height and training weight."""
    shape = nodes.groupBy("version", "tree_id").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("feature_id").isNull()).alias("n_leaves"),
        (F.max("depth") + 1).alias("height"),
        F.max(F.when(F.col("node_id") == 1, F.col("n0") + F.col("n1"))).alias("n_train"),
    )
    return trees.select("version", "tree_id", "feature_ids", "weight").join(
        shape, ["version", "tree_id"], "left"
    ).select(
        "version",
        "tree_id",
        "feature_ids",
        "weight",
        F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes"),
        F.coalesce("n_leaves", F.lit(0)).cast("bigint").alias("n_leaves"),
        F.coalesce("height", F.lit(0)).cast("int").alias("height"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
    )


def empty_root(version, tree_id) -> list:
    """Columns of an untrained root: no split, no counts, predicts legitimate."""
    return [
        F.lit(version).cast("bigint").alias("version"),
        tree_id.cast("int").alias("tree_id"),
        F.lit(1).cast("bigint").alias("node_id"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("int").alias("feature_id"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("double").alias("gain"),
        F.lit(0).cast("bigint").alias("n0"),
        F.lit(0).cast("bigint").alias("n1"),
        F.lit(0).alias("prediction"),
    ]


def reset_trees(forest: Forest, tree_ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """Version ``v + 1`` with the chosen trees back to an empty root and weight 0.

    Other trees are copied unchanged; unknown ids are ignored.  Returns
    ``(trees, nodes)`` of the new version; version ``v`` is not touched.
    """
    v1 = forest.version + 1
    chosen = F.col("tree_id").isin(*tree_ids) if tree_ids else F.lit(False)
    trees = forest.trees.select(
        F.lit(v1).cast("bigint").alias("version"),
        "tree_id",
        "feature_ids",
        F.when(chosen, F.lit(0)).otherwise(F.col("n_scored")).cast("bigint").alias("n_scored"),
        F.when(chosen, F.lit(0)).otherwise(F.col("n_correct")).cast("bigint").alias("n_correct"),
        F.when(chosen, F.lit(0.0)).otherwise(F.col("weight")).alias("weight"),
    )
    kept = forest.nodes.filter(~chosen).select(
        F.lit(v1).cast("bigint").alias("version"), *[c for c in NODE_COLUMNS if c != "version"]
    )
    roots = forest.trees.filter(chosen).select(*empty_root(v1, F.col("tree_id")))
    return trees, kept.unionByName(roots)


def init_forest(spark: SparkSession, n_trees: int, n_features: int, m: int, seed: int, version: int = 0):
    """A fresh forest: a seeded feature subset and an empty root per tree."""
    # One small row per tree, materialised once for every later use.
    subsets = stored(sample_subspaces(spark, n_trees, n_features, m, seed), "subsets")
    trees = subsets.select(
        F.lit(version).cast("bigint").alias("version"),
        "tree_id",
        "feature_ids",
        F.lit(0).cast("bigint").alias("n_scored"),
        F.lit(0).cast("bigint").alias("n_correct"),
        F.lit(1.0).alias("weight"),
    )
    nodes = subsets.select(*empty_root(version, F.col("tree_id")))
    return trees, nodes
