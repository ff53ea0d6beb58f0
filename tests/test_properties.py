"""Properties of the split search: weights equal copies, partitioning does not matter."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sylva.operators import splits

ROW = "tree_id int, node_id bigint, feature_id int, value double, label int, w int"

samples = st.lists(
    st.tuples(st.integers(0, 1), st.integers(1, 3), st.integers(0, 2), st.sampled_from([-1.0, -0.0, 0.0, 0.5, 1.0, 2.5, 7.0]),
              st.integers(0, 1), st.integers(1, 4)),
    min_size=1, max_size=40,
)


def _search(df, weight=None):
    stats = splits.leaf_statistics(df, weight)
    gains = splits.information_gain(stats, splits.quartile_candidates(stats))
    return sorted(
        (r["tree_id"], r["node_id"], r["feature_id"], r["q"], r["threshold"], round(r["gain"], 9), r["n_left"], r["n_right"])
        for r in gains.collect()
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples)
def test_weight_equals_copies(spark, rows):
    weighted = spark.createDataFrame([(t, n + 0, f, v, y, w) for t, n, f, v, y, w in rows], ROW)
    copies = spark.createDataFrame([(t, n + 0, f, v, y, 1) for t, n, f, v, y, w in rows for _ in range(w)], ROW)
    assert _search(weighted, "w") == _search(copies)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples, parts=st.integers(1, 9))
def test_partitioning_does_not_matter(spark, rows, parts):
    df = spark.createDataFrame([(t, n + 0, f, v, y, w) for t, n, f, v, y, w in rows], ROW)
    shuffled = list(rows)
    random.Random(parts).shuffle(shuffled)
    other = spark.createDataFrame([(t, n + 0, f, v, y, w) for t, n, f, v, y, w in shuffled], ROW).repartition(parts)
    assert _search(df, "w") == _search(other, "w")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples)
def test_gain_is_between_zero_and_entropy(spark, rows):
    df = spark.createDataFrame([(t, n + 0, f, v, y, w) for t, n, f, v, y, w in rows], ROW)
    stats = splits.leaf_statistics(df, "w")
    for r in splits.information_gain(stats, splits.quartile_candidates(stats)).collect():
        assert -1e-12 <= r["gain"] <= r["entropy"] + 1e-12
        assert r["n_left"] + r["n_right"] > 0
