"""Votes: deduplicate the at-least-once vote log and combine votes into decisions.

A vote is ``(record_id, tree_id, prediction, label, purpose, weight)``.  The
scoring job emits votes at least once, so the log holds exact copies and
re-emissions after restarts.  Per (record, tree) the vote of the greatest
``batch_id`` counts, then the greatest weight, then prediction 1.  A record's
decision is the accuracy-weighted mean of its counted votes.

Both steps are hash aggregations with map-side combining, keyed by
``(record_id, tree_id)`` and then ``record_id``; no key can pull an unbounded
group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.wire import with_double_text

VOTE_FIELDS = ("record_id", "prediction", "label", "purpose", "tree_id", "weight")
DEFAULT_THRESHOLD = 0.5


def dedupe_votes(votes: DataFrame, *extra: str) -> DataFrame:
    """One counted vote per (record_id, tree_id), with its batch_id.

    ``extra`` columns (e.g. ``emitted_at``) ride along from the counted vote.
    """
    best = F.max(
        F.struct(
            F.col("batch_id"),
            F.col("weight"),
            F.col("prediction"),
            F.col("label"),
            F.col("purpose"),
            *[F.col(c) for c in extra],
        )
    ).alias("v")
    return votes.groupBy("record_id", "tree_id").agg(best).select(
        "record_id",
        "tree_id",
        F.col("v.prediction").alias("prediction"),
        F.col("v.label").alias("label"),
        F.col("v.purpose").alias("purpose"),
        F.col("v.weight").alias("weight"),
        F.col("v.batch_id").alias("batch_id"),
        *[F.col(f"v.{c}").alias(c) for c in extra],
    )


def combine_votes(
    counted: DataFrame,
    keys: tuple[str, ...] = ("record_id",),
    threshold: float = DEFAULT_THRESHOLD,
    vote: str = "prediction",
    *extra_aggs: Column,
) -> DataFrame:
    """Decisions: per key, purpose and label of the lowest tree's vote,
    ``n_votes``, ``score`` and ``prediction = score >= threshold``.

    ``score = Σ weight·vote / Σ weight`` (the plain mean when the weights sum
    to 0), summed in tree order so equal vote patterns give bit-identical
    scores whatever the partitioning.  A key holds one vote per tree, so the
    per-key list is bounded by the forest size.
    """
    votes = F.array_sort(
        F.collect_list(F.struct(F.col("tree_id"), F.col("weight").alias("w"), F.col(vote).alias("v"),
                                F.col("purpose"), F.col("label")))
    ).alias("_votes")
    agg = counted.groupBy(*keys).agg(votes, *extra_aggs)
    zero = F.lit(0.0)
    wv = F.aggregate("_votes", zero, lambda acc, x: acc + x["w"] * x["v"])
    w = F.aggregate("_votes", zero, lambda acc, x: acc + x["w"])
    mean = F.aggregate("_votes", zero, lambda acc, x: acc + x["v"]) / F.size("_votes")
    score = F.when(w > 0, wv / w).otherwise(mean)
    return (
        agg.withColumn("score", score)
        .withColumn("prediction", (F.col("score") >= F.lit(threshold)).cast("int"))
        .withColumn("n_votes", F.size("_votes").cast("int"))
        .withColumn("purpose", F.col("_votes")[0]["purpose"])
        .withColumn("label", F.col("_votes")[0]["label"])
        .drop("_votes")
    )


def forest_vote(votes: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Deduplicate a vote log and combine each record's votes into one decision."""
    return combine_votes(dedupe_votes(votes), threshold=threshold).select(
        "record_id", "purpose", "label", "score", "prediction", "n_votes"
    )


def with_vote_line(votes: DataFrame, name: str = "line") -> DataFrame:
    """Add ``record_id,prediction,label,purpose,tree_id,weight`` as one string."""
    texted = with_double_text(votes, "weight", "_weight_text")
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in VOTE_FIELDS[:-1]], F.col("_weight_text"))
    return texted.withColumn(name, line).drop("_weight_text")


def format_vote_lines(votes: DataFrame) -> DataFrame:
    """Render every vote as the six-field output line."""
    return with_vote_line(votes).select("line")


def vote_frames(votes: DataFrame, topic: str) -> DataFrame:
    """Unkeyed Kafka messages ``(key, value, topic)``, one per vote."""
    return with_vote_line(votes, "value").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic")
    )


def decisions_by_batch(votes: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per micro-batch decisions: inside one batch, per (record, tree) the
    greatest weight counts, then prediction 1; then the weighted vote."""
    best = F.max(F.struct(F.col("weight"), F.col("prediction"), F.col("label"), F.col("purpose"))).alias("v")
    counted = votes.groupBy("batch_id", "record_id", "tree_id").agg(best).select(
        "batch_id",
        "record_id",
        "tree_id",
        F.col("v.weight").alias("weight"),
        F.col("v.prediction").alias("prediction"),
        F.col("v.label").alias("label"),
        F.col("v.purpose").alias("purpose"),
    )
    return combine_votes(counted, ("batch_id", "record_id"), threshold).select(
        "batch_id", "record_id", "label", "purpose", "n_votes", "score", "prediction"
    )


def alerts(decisions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flagged decisions with a JSON alert message."""
    flagged = decisions.filter(F.col("score") >= F.lit(threshold))
    message = F.to_json(
        F.struct(
            F.col("record_id"), F.col("score"), F.col("purpose"), F.col("label")
        )
    )
    return flagged.select("record_id", "score", "n_votes", message.alias("alert"))
