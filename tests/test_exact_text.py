"""Jobs whose result is exact text, checked against brute-force Python.

Kafka lines, rendered vote lines, output-topic messages and JSON alerts are
recomputed here row by row from the Parquet tables, on the sf0.01 tables and
on the odd tables (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sylva.plans import vote_reports

FOLDERS = ["sf0.01", "odd"]


def _rows(data_dir, folder: str, table: str) -> list[dict]:
    return pq.read_table(data_dir / folder / f"{table}.parquet").to_pylist()


def java_double(x: float) -> str:
    """A double as Java prints it: shortest round-trip digits, at least one
    fraction digit, scientific ``m.mmmE-n`` outside ``[1e-3, 1e7)``."""
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    a = abs(x)
    digits, exp = Decimal(repr(a)).normalize().as_tuple()[1:]
    ds = "".join(map(str, digits))
    point = len(ds) + exp  # position of the decimal point in ds
    if 1e-3 <= a < 1e7:
        if point <= 0:
            text = "0." + "0" * (-point) + ds
        elif point >= len(ds):
            text = ds + "0" * (point - len(ds)) + ".0"
        else:
            text = ds[:point] + "." + ds[point:]
        return sign + text
    mantissa = ds[0] + "." + (ds[1:] or "0")
    return f"{sign}{mantissa}E{point - 1}"


def test_java_double_worked_values():
    assert [java_double(v) for v in (0.75, 1.0, 0.0, 1.0e-4, 0.001, 123.5, 1.0e7)] == [
        "0.75", "1.0", "0.0", "1.0E-4", "0.001", "123.5", "1.0E7",
    ]


def _counted_votes(log: list[dict]) -> dict[tuple[int, int], dict]:
    """Per (record, tree): greatest batch_id, then greatest weight, then prediction 1."""
    best: dict[tuple[int, int], dict] = {}
    for v in log:
        k = (v["record_id"], v["tree_id"])
        rank = (v["batch_id"], v["weight"], v["prediction"])
        if k not in best or rank > (best[k]["batch_id"], best[k]["weight"], best[k]["prediction"]):
            best[k] = v
    return best


def _line(v: dict) -> str:
    return ",".join(
        [str(v["record_id"]), str(v["prediction"]), str(v["label"]), str(v["purpose"]), str(v["tree_id"]),
         java_double(v["weight"])]
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_format_vote_lines_keeps_every_row(spark, data_dir, folder):
    log = _rows(data_dir, folder, "vote_log")
    got = sorted(r["line"] for r in vote_reports.format_vote_lines(spark, str(data_dir / folder)).collect())
    assert got == sorted(_line(v) for v in log)
    for line in got:
        fields = line.split(",")
        assert len(fields) == 6
        float(fields[5])


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_vote_frames_one_message_per_counted_vote(spark, data_dir, folder):
    counted = _counted_votes(_rows(data_dir, folder, "vote_log"))
    got = vote_reports.publish_vote_frames(spark, str(data_dir / folder)).distinct().collect()
    assert {r["topic"] for r in got} <= {"fraud-votes"}
    assert all(r["key"] is None for r in got)
    assert sorted(r["value"] for r in got) == sorted({_line(v) for v in counted.values()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_fraud_alerts_match_weighted_votes(spark, data_dir, folder):
    per_record: dict[int, list[dict]] = {}
    for v in _counted_votes(_rows(data_dir, folder, "vote_log")).values():
        per_record.setdefault(v["record_id"], []).append(v)
    expected = {}
    for rid, votes in per_record.items():
        votes.sort(key=lambda v: v["tree_id"])
        total = sum(v["weight"] for v in votes)
        if total == 0:
            score = sum(v["prediction"] for v in votes) / len(votes)
        else:
            score = sum(v["weight"] * v["prediction"] for v in votes) / total
        if score >= 0.5:
            first = votes[0]
            expected[rid] = (score, len(votes), first["purpose"], first["label"])
    got = vote_reports.fraud_alerts(spark, str(data_dir / folder)).collect()
    assert {r["record_id"] for r in got} == set(expected)
    for r in got:
        score, n_votes, purpose, label = expected[r["record_id"]]
        assert r["score"] == pytest.approx(score, abs=1e-12)
        assert r["n_votes"] == n_votes
        alert = json.loads(r["alert"])
        assert set(alert) == {"record_id", "score", "purpose", "label"}
        assert alert["record_id"] == r["record_id"]
        assert alert["score"] == pytest.approx(score, abs=1e-12)
        assert (alert["purpose"], alert["label"]) == (purpose, label)


def test_built_votes_with_edge_weights(spark):
    from sylva.operators import votes as vt

    # Made-up votes: tiny, zero and large weights, a re-emitted vote in a later
    # batch, and a record whose counted weights sum to 0 (plain mean).
    rows = [
        (1, 7, 0, 1, 1, -5, 1.0e-4),
        (1, 7, 1, 0, 1, -5, 0.75),
        (1, 7, 2, 1, 1, -5, 0.0),
        (2, 8, 0, 1, 0, -5, 0.0),
        (1, 8, 1, 0, 0, -5, 0.0),
        (1, 9, 0, 1, -1, -10, 12345678.5),
        (3, 9, 0, 0, -1, -10, 0.001),
        (1, 9, 1, 0, -1, -10, 0.5),
    ]
    cols = ["batch_id", "record_id", "tree_id", "prediction", "label", "purpose", "weight"]
    log = spark.createDataFrame(rows, cols)
    lines = sorted(r["line"] for r in vt.format_vote_lines(log).collect())
    assert lines == sorted(_line(dict(zip(cols, r))) for r in rows)
    assert "7,1,1,-5,0,1.0E-4" in lines and "9,1,-1,-10,0,1.23456785E7" in lines and "8,1,0,-5,0,0.0" in lines

    counted = _counted_votes([dict(zip(cols, r)) for r in rows])
    assert counted[(9, 0)]["weight"] == 0.001
    got = {r["record_id"]: r for r in vt.alerts(vt.forest_vote(log)).collect()}
    # Record 7: fraud from tree 0 (weight 1e-4) against tree 1 (0.75) scores far below 0.5.
    assert 7 not in got
    # Record 8: counted weights sum to 0, so the plain mean of (1, 0) is 0.5 and it alerts.
    assert got[8]["score"] == pytest.approx(0.5) and got[8]["n_votes"] == 2
    assert json.loads(got[8]["alert"]) == {"record_id": 8, "score": 0.5, "purpose": -5, "label": 0}
    # Record 9: batch 3 beats batch 0 for tree 0 (prediction 0, weight 0.001); tree 1 votes 0.
    assert 9 not in got


def test_votes_are_sent_to_the_given_servers(spark, data_dir, monkeypatch):
    sent = []
    monkeypatch.setattr(vote_reports, "write_kafka", lambda frames, servers: sent.append((frames.count(), servers)))
    frames = vote_reports.publish_vote_frames(spark, str(data_dir / "odd"), "broker:9092")
    assert sent == [(frames.count(), "broker:9092")]
