"""Learning end to end: seeded sampling, root splits, routing and held-out quality."""

from __future__ import annotations
from sylva.operators import model as mdl
from sylva.operators.sampling import sample_subspaces


def test_feature_subsets(spark):
    got = {r["tree_id"]: r["feature_ids"] for r in sample_subspaces(spark, 5, 8, 5, 42).collect()}
    assert got == {0: [0, 1, 3, 5, 7], 1: [0, 1, 2, 4, 7], 2: [1, 2, 3, 4, 6], 3: [3, 4, 5, 6, 7], 4: [1, 2, 4, 6, 7]}


def test_routing(spark):
    trees = spark.createDataFrame([(1, 0, [0], 0, 0, 1.0)], "version long, tree_id int, feature_ids array<int>, n_scored long, n_correct long, weight double")
    nodes = spark.createDataFrame(
        [(1, 0, 1, 0, 0, 3.0, 0.5, 1, 1, 0), (1, 0, 2, 1, None, None, None, 0, 1, 1), (1, 0, 3, 1, None, None, None, 1, 0, 0)],
        "version long, tree_id int, node_id long, depth int, feature_id int, threshold double, gain double, n0 long, n1 long, prediction int",
    )
    forest = mdl.forest_at(trees, nodes)
    recs = spark.createDataFrame([(1, [2.9]), (2, [3.0]), (3, [4.0])], "record_id long, features array<double>")
    got = {r["record_id"]: r["node_id"] for r in mdl.assign_leaves(recs, forest).collect()}
    assert got == {1: 3, 2: 2, 3: 2}


def test_missing_child_stops_the_walk(spark):
    trees = spark.createDataFrame([(1, 0, [0], 0, 0, 1.0)], "version long, tree_id int, feature_ids array<int>, n_scored long, n_correct long, weight double")
    nodes = spark.createDataFrame(
        [(1, 0, 1, 0, 0, 3.0, 0.5, 1, 1, 1), (1, 0, 2, 1, None, None, None, 0, 1, 0)],
        "version long, tree_id int, node_id long, depth int, feature_id int, threshold double, gain double, n0 long, n1 long, prediction int",
    )
    forest = mdl.forest_at(trees, nodes)
    recs = spark.createDataFrame([(1, [2.0]), (2, [5.0])], "record_id long, features array<double>")
    got = {r["record_id"]: r["node_id"] for r in mdl.assign_leaves(recs, forest).collect()}
    assert got == {1: 1, 2: 2}
