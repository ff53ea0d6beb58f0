"""What one micro-batch must achieve, and that splitting a batch changes nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sylva.functions.wire import parse_decimal, parse_integer
from sylva.operators import model, splits
from sylva.operators.votes import forest_vote
from sylva.streaming import consumers


def test_decisions_do_not_depend_on_micro_batches(spark, scratch):
    # Invented votes: each scoring batch arrives in two files, one per micro-batch.
    rows = [(b, r, t, (r + t) % 2, 1, -5, 0.5 + t / 10) for b in range(3) for r in range(20) for t in range(5)]
    votes = spark.createDataFrame(
        rows, "batch_id long, record_id long, tree_id int, prediction int, label int, purpose int, weight double"
    )
    for part in (0, 1):
        votes.where(F.col("record_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/votes")

    def decided(files: int) -> list:
        stream = spark.readStream.schema(votes.schema).option("maxFilesPerTrigger", files).parquet(f"{scratch}/votes")
        table = f"{scratch}/table-{files}"
        consumers.decisions_to_table(stream, consumers.folder_rows_writer(table), f"{scratch}/state-{files}").awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(table).select("batch_id", "record_id", "n_votes", "prediction").collect())

    assert decided(1) == decided(2)
    assert len(decided(1)) == 60


def test_many_records_are_decided_in_one_go(spark, scratch):
    # Invented votes of 200,000 records; the second file repeats some and replaces others.
    votes = spark.range(1_000_000).selectExpr(
        "0L as batch_id", "id div 5 as record_id", "int(id % 5) as tree_id", "int(id % 7 < 3) as prediction", "1 as label",
        "-5 as purpose", "0.5D + id % 5 / 10 as weight",
    )
    again = votes.where("record_id < 100").withColumn("batch_id", F.col("record_id") % 2).withColumn("prediction", F.lit(1))
    for part in (votes, again):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/votes")
    stream = spark.readStream.schema(votes.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/votes")
    query = consumers.vote_consumer(stream, f"{scratch}/decisions", f"{scratch}/checkpoint")
    finished = query.awaitTermination(60)
    query.stop()
    assert finished
    got, want = consumers.current_decisions(spark, f"{scratch}/decisions"), forest_vote(spark.read.parquet(f"{scratch}/votes"))
    assert got.count() == 200_000 and got.exceptAll(want.select(*got.columns)).isEmpty()


def test_rounding_noise_is_no_gain(spark):
    best = spark.createDataFrame([(0, 1, 0, 1.0, 5e-17, 0.0), (0, 2, 0, 1.0, 0.2, 0.0)],
                                 "tree_id int, node_id long, feature_id int, threshold double, g1 double, g2 double")
    counts = spark.createDataFrame([(0, 1, 50), (0, 2, 50)], "tree_id int, node_id long, n long")
    decided = {r.node_id: r.should_split for r in splits.decide_splits(best, counts).collect()}
    assert decided == {1: False, 2: True}


def test_line_ends_inside_fields_are_refused(spark):
    fields = spark.createDataFrame([("2\n",), ("2\r",), (" 2 ",)], "field string")
    parsed = fields.select(parse_integer(F.col("field")), parse_decimal(F.col("field"))).collect()
    assert [tuple(r) for r in parsed] == [(None, None), (None, None), (2, 2.0)]
