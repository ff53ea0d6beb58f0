"""Streams downstream of the scorer: frame cleanup, vote consumers and table sinks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sylva.operators.votes import decisions_by_batch, forest_vote
from sylva.sources.kafka import MESSAGE_ID
from sylva.sources.sinks import gathered, write_batch_jdbc
from sylva.streaming.ingest import write_batch_partition


def dedupe_frames_stream(frames: DataFrame, out: str, checkpoint: str, watermark: str | None = None) -> StreamingQuery:
    """Keep the first delivery of each (topic, partition, offset), tombstones included.

    The seen ids live in the query's checkpointed state, so micro-batch
    boundaries and restarts change nothing.  With ``watermark`` (a delay on
    the producer timestamp) the state is bounded and copies further apart
    than the delay are no longer caught.
    """
    if watermark:
        distinct = frames.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(list(MESSAGE_ID))
    else:
        distinct = frames.dropDuplicates(list(MESSAGE_ID))
    return (
        distinct.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )


DECISION_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("purpose", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("n_votes", T.IntegerType()),
    ]
)
#: Per record: its counted vote of each tree, as parallel arrays (at most one
#: entry per tree of the forest).
VOTE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.ArrayType(T.IntegerType())),
        T.StructField("batch_id", T.ArrayType(T.LongType())),
        T.StructField("weight", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.ArrayType(T.IntegerType())),
        T.StructField("label", T.ArrayType(T.IntegerType())),
        T.StructField("purpose", T.ArrayType(T.IntegerType())),
    ]
)

def _vote_merger(expire_ms: int):
    """The state function of :func:`vote_consumer`, built as a closure so it
    ships to Python workers by value."""

    def merge(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Fold a record's new votes into its stored votes and emit its decision.

        Per tree the vote with the greatest (batch_id, weight, prediction) counts.
        A record idle for ``expire_ms`` leaves the state; its decision stays.
        """
        (record_id,) = key
        if state.hasTimedOut:
            state.remove()
            return
        best: dict[int, tuple] = {}
        if state.exists:
            for t, b, w, p, lab, pur in zip(*state.get):
                best[int(t)] = (int(b), float(w), int(p), int(lab), int(pur))
        for pdf in chunks:
            for t, b, w, p, lab, pur in zip(
                pdf["tree_id"], pdf["batch_id"], pdf["weight"], pdf["prediction"], pdf["label"], pdf["purpose"]
            ):
                cand = (int(b), float(w), int(p), int(lab), int(pur))
                t = int(t)
                if t not in best or cand > best[t]:
                    best[t] = cand
        trees = sorted(best)
        state.update(tuple([list(trees)] + [[best[t][i] for t in trees] for i in range(5)]))
        state.setTimeoutDuration(expire_ms)
        wv, ws = 0.0, 0.0
        for t in trees:
            wv += best[t][1] * best[t][2]
            ws += best[t][1]
        score = wv / ws if ws > 0 else sum(best[t][2] for t in trees) / len(trees)
        first = best[trees[0]]
        yield pd.DataFrame(
            {
                "record_id": [record_id],
                "purpose": [first[4]],
                "label": [first[3]],
                "score": [score],
                "prediction": [1 if score >= 0.5 else 0],
                "n_votes": [len(trees)],
            }
        )

    return merge


def vote_consumer(
    votes: DataFrame, decisions_log: str, checkpoint: str, expire_ms: int | None = None
) -> StreamingQuery:
    """Consume the vote stream and upsert one decision per record.

    Each record's distinct votes are kept in checkpointed state keyed by
    ``record_id``: one per tree, and one more for each vote that was emitted
    again with other content.  Every batch emits the new decision of each record
    it touched.  Emitted decisions land in the ``batch_id`` partition of
    ``decisions_log``; :func:`current_decisions` reads the latest one per record.

    With ``expire_ms`` a record untouched that long is dropped from the state,
    which bounds it on an endless stream (a vote arriving later starts the record
    afresh).  Spark's aggregations cannot forget single records, so they are then
    handled one at a time in Python, which takes much longer.
    """
    if expire_ms:
        decided = votes.groupBy("record_id").applyInPandasWithState(
            _vote_merger(expire_ms), DECISION_SCHEMA, VOTE_STATE_SCHEMA, "update", GroupStateTimeout.ProcessingTimeTimeout
        )
    else:
        vote = F.struct("tree_id", "batch_id", "weight", "prediction", "label", "purpose")
        decided = votes.groupBy("record_id").agg(F.collect_set(vote).alias("votes"))

    def write(batch: DataFrame, micro_batch: int) -> None:
        decisions = batch if expire_ms else forest_vote(batch.select("record_id", F.inline("votes")))
        write_batch_partition(decisions, decisions_log, micro_batch)

    return (
        decided.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def current_decisions(spark: SparkSession, decisions_log: str) -> DataFrame:
    """The upserted decisions table: the latest emitted decision of each record."""
    fields = [c for c in DECISION_SCHEMA.fieldNames() if c != "record_id"]
    log = spark.read.parquet(decisions_log)
    latest = log.groupBy("record_id").agg(F.max_by(F.struct(*fields), "batch_id").alias("d"))
    return latest.select("record_id", *[F.col(f"d.{c}").alias(c) for c in fields])


def decisions_to_table(votes: DataFrame, write_rows, checkpoint: str) -> StreamingQuery:
    """Decisions per vote batch handed to ``write_rows(rows)``, which must
    replace the rows of every ``batch_id`` present (see the writers below).

    The batches are the scorer's own ``batch_id`` values carried by the
    votes; within one, per (record, tree) the greatest weight counts, then
    prediction 1.  One ``batch_id`` may arrive over several micro-batches:
    the votes are kept beside the checkpoint, and every ``batch_id`` that a
    micro-batch touches is decided anew from all its votes.
    """
    kept = f"{checkpoint}-votes"

    def write(batch: DataFrame, micro_batch: int) -> None:
        gathered(batch).write.mode("overwrite").partitionBy("batch_id").parquet(f"{kept}/micro_batch={micro_batch}")
        spark = batch.sparkSession
        touched = spark.read.parquet(f"{kept}/micro_batch={micro_batch}").select("batch_id").distinct()
        stored = spark.read.schema(batch.schema).option("basePath", kept).parquet(kept).select(*batch.columns)
        write_rows(decisions_by_batch(stored.join(touched, "batch_id", "left_semi")))

    return (
        votes.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def jdbc_rows_writer(url: str, table: str, properties: dict | None = None):
    """Replace the rows of each batch present in a JDBC table (delete, then append)."""

    def write(rows: DataFrame) -> None:
        batches = [r["batch_id"] for r in rows.select("batch_id").distinct().collect()]
        write_batch_jdbc(rows, url, table, batches, properties)

    return write


def folder_rows_writer(path: str):
    """Replace the ``batch_id`` partitions present in a Parquet table."""

    def write(rows: DataFrame) -> None:
        (
            gathered(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(path)
        )

    return write
