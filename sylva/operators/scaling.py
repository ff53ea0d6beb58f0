"""Per-feature statistics fitted on training rows: normalisation and bin edges.

The fitted values are one small row per feature (``n_features`` rows), a
model parameter like the forest itself; applying them is a per-row array
expression with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.ordered import running_totals
from sylva.operators.records import unsigned_zero
from sylva.session import stored

N_BINS = 256


def _long_features(records: DataFrame, *keep: str) -> DataFrame:
    return records.select(*keep, F.posexplode(unsigned_zero(F.col("features"))).alias("feature_id", "x")).withColumn(
        "feature_id", F.col("feature_id").cast("int")
    )


def fit_feature_stats(train: DataFrame) -> DataFrame:
    """``(feature_id, n, mean, stddev, min, max)``; standard deviation is the population one."""
    return _long_features(train).groupBy("feature_id").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def _fitted(stats: DataFrame, *cols: str) -> dict[int, tuple]:
    return {int(r["feature_id"]): tuple(r[c] for c in cols) for r in stats.collect()}


def _apply(records: DataFrame, per_feature: dict[int, tuple], fn) -> DataFrame:
    size = max(per_feature) + 1 if per_feature else 0
    params = F.array(
        *[F.struct(F.lit(float(per_feature[i][0])).alias("a"), F.lit(float(per_feature[i][1])).alias("b")) for i in range(size)]
    )
    scaled = F.transform(
        F.col("features"), lambda x, i: fn(x, F.element_at(params, i + 1)["a"], F.element_at(params, i + 1)["b"])
    )
    return records.select("record_id", "purpose", "label", scaled.alias("features"))


def normalize_zscore(records: DataFrame, stats: DataFrame) -> DataFrame:
    """``(x - mean) / stddev`` per position; 0 where the deviation is 0."""
    fitted = _fitted(stats, "mean", "stddev")
    return _apply(records, fitted, lambda x, mean, sd: F.when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd))


def normalize_minmax(records: DataFrame, stats: DataFrame) -> DataFrame:
    """``(x - min) / (max - min)`` per position; 0 where max equals min."""
    fitted = _fitted(stats, "min", "max")
    return _apply(
        records, fitted, lambda x, lo, hi: F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
    )


def feature_bin_edges(train: DataFrame, n_bins: int = N_BINS, accuracy: int = 10_000) -> DataFrame:
    """``(feature_id, k, edge)`` for ``k = 1 .. n_bins - 1``: approximate ``k / n_bins``
    quantiles from a mergeable sketch (rank error at most ``N / accuracy``)."""
    probs = [k / n_bins for k in range(1, n_bins)]
    accuracy = max(accuracy, 10 * n_bins)
    per_feature = _long_features(train).groupBy("feature_id").agg(
        F.percentile_approx("x", probs, accuracy).alias("edges")
    )
    return per_feature.select("feature_id", F.posexplode("edges").alias("k", "edge")).select(
        "feature_id", (F.col("k") + 1).cast("int").alias("k"), "edge"
    )


def feature_drift(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Per ``day`` and feature of ``scored``: its record count and its Kolmogorov-Smirnov distance from ``train``.

    The distance is the greatest difference between the two distribution
    functions.  Between two of the day's values its own function stands still,
    so the greatest difference lies at one of them or just before it.  It is
    NULL without training records.
    """
    key = ["feature_id", "x"]
    trained = _long_features(train).groupBy(*key).agg(F.count("*").alias("trained"))
    daily = stored(_long_features(scored, "day").groupBy("day", *key).agg(F.count("*").alias("n")), "daily")
    every = trained.unionByName(daily.select(*key, F.lit(0).cast("long").alias("trained")))
    every = stored(every.groupBy(*key).agg(F.sum("trained").alias("trained")), "every")
    joined = running_totals(daily, ["day", "feature_id"], "x", ["n"]).join(
        running_totals(every, ["feature_id"], "x", ["trained"]), key
    )
    at = F.abs(F.expr("cum_n / tot_n - cum_trained / nullif(tot_trained, 0)"))
    before = F.abs(F.expr("(cum_n - n) / tot_n - (cum_trained - trained) / nullif(tot_trained, 0)"))
    return joined.groupBy("day", "feature_id").agg(
        F.sum("n").alias("n_scored"), F.max(F.greatest(at, before)).alias("drift")
    )
