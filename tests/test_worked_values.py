"""The learner's building blocks on small worked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from sylva.operators import ordered, splits
from sylva.operators import votes as vt


def _samples(spark, values, labels, weights=None):
    weights = weights or [1] * len(values)
    rows = []
    for v, y, w in zip(values, labels, weights):
        rows += [(0, 1, 0, float(v), y)] * w
    return spark.createDataFrame(rows, "tree_id int, node_id bigint, feature_id int, value double, label int")


@pytest.mark.parametrize(
    "values,weights,expected",
    [
        ([1, 2, 3, 4, 5], None, [1.5, 3.0, 4.5]),
        ([1, 2, 3, 4, 5, 6], None, [1.5, 3.5, 5.5]),
        ([1, 2, 3, 4, 5, 6, 7], None, [2.0, 4.0, 6.0]),
        ([10, 20], [6, 1], [10.0, 10.0, 10.0]),
        ([1, 2], None, [1.0, 1.5, 2.0]),
    ],
)
def test_quartiles(spark, values, weights, expected):
    stats = splits.leaf_statistics(_samples(spark, values, [0] * len(values), weights))
    got = [r["threshold"] for r in splits.quartile_candidates(stats).orderBy("q").collect()]
    assert got == expected


def test_quartiles_sliced_path_matches_window(spark, monkeypatch):
    # Force the range-partitioned running totals on small data.
    stats = splits.leaf_statistics(_samples(spark, [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5], [0] * 11))
    plain = sorted(map(tuple, splits.quartile_candidates(stats).collect()))
    monkeypatch.setattr(ordered, "WINDOW_ROW_LIMIT", -1)
    sliced = sorted(map(tuple, splits.quartile_candidates(stats).collect()))
    assert sliced == plain


def test_running_totals_brute_force(spark, monkeypatch):
    import random

    random.seed(3)
    rows = [(random.randint(0, 3), float(v), random.randint(0, 9)) for v in range(2000)]
    df = spark.createDataFrame(rows, "g int, v double, c long").repartition(7)
    monkeypatch.setattr(ordered, "WINDOW_ROW_LIMIT", -1)
    got = {(r["g"], r["v"]): (r["cum_c"], r["tot_c"]) for r in ordered.running_totals(df, ["g"], "v", ["c"], partitions=5).collect()}
    for g in range(4):
        mine = sorted((v, c) for gg, v, c in rows if gg == g)
        total = sum(c for _, c in mine)
        acc = 0
        for v, c in mine:
            acc += c
            assert got[(g, v)] == (acc, total)


@pytest.mark.parametrize(
    "labels,gains",
    [([0, 0, 1, 1, 1], [0.321928, 0.970951, 0.170951]), ([0, 1, 0, 1, 1], [0.321928, 0.019973, 0.170951])],
)
def test_information_gain(spark, labels, gains):
    stats = splits.leaf_statistics(_samples(spark, [1, 2, 3, 4, 5], labels))
    g = splits.information_gain(stats, splits.quartile_candidates(stats)).orderBy("q").collect()
    assert [round(r["gain"], 6) for r in g] == gains
    assert all(0 <= r["gain"] <= r["entropy"] + 1e-12 for r in g)
    assert round(g[0]["entropy"], 6) == 0.970951


@pytest.mark.parametrize(
    "labels,split,feature_threshold",
    [([0, 0, 1, 1, 1], True, 3.0), ([0, 1, 0, 1, 1], True, 1.5)],
)
def test_split_decision(spark, labels, split, feature_threshold):
    stats = splits.leaf_statistics(_samples(spark, [1, 2, 3, 4, 5], labels))
    d = splits.search_splits(stats, 5, 0.9, 0.15).first()
    assert d["should_split"] is split
    assert d["threshold"] == feature_threshold


def test_constant_feature_does_not_split(spark):
    stats = splits.leaf_statistics(_samples(spark, [7] * 5, [0, 0, 1, 1, 1]))
    assert splits.search_splits(stats, 5, 0.9, 0.15).first()["should_split"] is False


@pytest.mark.parametrize("n,delta,eps", [(5, 0.9, 0.1026), (200, 0.9, 0.0162), (3224, 1e-7, 0.049997)])
def test_hoeffding_bound(spark, n, delta, eps):
    got = spark.range(1).select(splits.hoeffding_bound(F.lit(n), delta).alias("e")).first()["e"]
    assert round(got, len(str(eps).split(".")[1])) == eps


def _decide(spark, votes):
    df = spark.createDataFrame(
        [(1, t, p, w, -5, 1) for t, (p, w) in enumerate(votes)],
        "record_id long, tree_id int, prediction int, weight double, purpose int, label int",
    )
    return vt.combine_votes(df).first()


def test_weighted_vote(spark):
    d = _decide(spark, [(1, 0.9), (0, 0.4), (0, 0.3)])
    assert round(d["score"], 6) == 0.5625 and d["prediction"] == 1 and d["n_votes"] == 3


def test_zero_weights_fall_back_to_the_mean(spark):
    d = _decide(spark, [(1, 0.0), (0, 0.0), (1, 0.0)])
    assert round(d["score"], 6) == round(2 / 3, 6)


def _confusion(spark, tp, tn, fp, fn):
    rows = [(1, 1)] * tp + [(0, 0)] * tn + [(1, 0)] * fp + [(0, 1)] * fn
    return spark.createDataFrame(rows, "prediction int, label int")
