"""Merchant history by brute force, exported files, repaired vote logs and the backtest."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from sylva.operators import records as rec
from sylva.operators.history import merchant_history
from sylva.plans import history
from sylva.sources.tables import read_table

DAY = dt.timedelta(days=1)


def test_merchant_history_equals_brute_force(spark):
    # Made-up records: one merchant holds most of them, many share a moment or lie exactly a day apart.
    draw, start = random.Random(1), dt.datetime(2026, 1, 1)
    rows = [
        (i, start + dt.timedelta(hours=draw.randrange(0, 120, 6), microseconds=draw.choice([0, 0, 1])), draw.choice([1, 1, 1, 1, 2, 3]),
         draw.choice([5, 5, -5, -10]), draw.randrange(2), [float(draw.randrange(100))])
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "record_id long, event_time timestamp_ntz, merchant_id long, purpose int, label int, features array<double>")
    got = {r.record_id: tuple(r)[2:] for r in merchant_history(df).collect()}
    for i, time, merchant, *_ in rows:
        before = [r for r in rows if r[2] == merchant and r[1] < time]
        recent = [r[5][0] for r in before if r[1] >= time - DAY]
        labels = [r[4] for r in before if r[3] == 5]
        want = (
            len(recent), sum(recent) / len(recent) if recent else None,
            (time - max(r[1] for r in before)).total_seconds() if before else None, sum(labels) / len(labels) if labels else None,
        )
        assert got[i] == pytest.approx(want), i


def test_a_busy_day_takes_time_in_proportion_to_its_records(spark):
    # Made-up records: one merchant, 200,000 moments within two days, and one huge amount at the start.
    n, step = 200_000, 800_000  # microseconds
    rows = spark.range(n).selectExpr(
        "id as record_id", f"timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, 0, id * {step} / 1000000) as event_time",
        "1L as merchant_id", "5 as purpose", "0 as label", "array(if(id = 0, 1e300, 2D)) as features",
    )
    start, whole_day = time.monotonic(), 86_400_000_000 // step
    got = merchant_history(rows).agg(
        F.count_if(F.col("n_24h") == F.least("record_id", F.lit(whole_day))), F.count_if(F.col("mean_amount_24h") == 2)
    ).first()
    assert tuple(got) == (n, n - whole_day - 1)
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exported_files_parse_to_the_same_records(spark, data_dir, scratch, scale):
    folder = str(data_dir / scale)
    lines = history.export_feed_files(spark, folder, f"{scratch}/feed").select(F.col("line").alias("value"))
    parsed = rec.accepted(rec.parse_lines(lines))
    valid = rec.valid_transactions(read_table(spark, folder, "tx_records"))
    found, want = (sorted(tuple(r) for r in df.select(*rec.RECORD_COLUMNS).collect()) for df in (parsed, valid))
    assert [(r[0], r[1], r[2], list(r[3])) for r in found] == [(r[0], r[1], r[2], list(r[3])) for r in want] and want


def test_missing_votes_are_supplied_once(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    first = sorted(tuple(r) for r in history.backfill_missing_votes(spark, folder, f"{scratch}/votes").collect())
    assert sorted(tuple(r) for r in history.backfill_missing_votes(spark, folder, f"{scratch}/votes").collect()) == first
    pairs = {(r[0], r[4]) for r in first}
    logged = {tuple(r) for r in read_table(spark, folder, "vote_log").select("record_id", "tree_id").collect()}
    scored = rec.scored(rec.valid_transactions(read_table(spark, folder, "tx_records"))).select("record_id").collect()
    assert len(pairs) == len(first) and pairs == {(r.record_id, t) for r in scored for t in range(5)} - logged
