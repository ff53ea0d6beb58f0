"""Wire-format parsing and vote-line rendering on small hand-made lines."""

from __future__ import annotations

import pytest

from sylva.functions.wire import with_double_text
from sylva.operators import records as rec

# Lines made up for the test, covering each rejection reason and odd spacing.
LINES = [
    ("1,2,3,4,5,6,7,8,0,5,100", None, (100, 5, 0)),
    ("1,2,3,4,5,6,7,8,1,-5,101", None, (101, -5, 1)),
    ("1,2,3,4,5,6,7,8,-10,102", None, (102, -10, None)),
    ("1,2,3,4,5,6,7,8,0,5,3000000000", None, (3000000000, 5, 0)),
    ("﻿\t 1, 2 ,3,4,5,6,7,-0.0,0,5,0042 \r", None, (42, 5, 0)),
    ("1e2,+2,.5,4.,5E-1,6,7,8,0,5,7", None, (7, 5, 0)),
    ("1,2,3,4,5,6,7,8,0,7,103", "purpose", None),
    ("1,2,3,4,5,6,7,0,5,104", "field_count", None),
    ("1,2,3,4,5,6,7,8,9,-10,104", "field_count", None),
    ("1,2,3,4,5,6,7,8,2,5,105", "label", None),
    ("1,x,3,4,5,6,7,8,0,5,106", "feature", None),
    ("1,NaN,3,4,5,6,7,8,0,5,107", "feature", None),
    ("1,1e309,3,4,5,6,7,8,0,5,107", "feature", None),
    ("1, 2,3,4,5,6,7,8,0,5,107", "feature", None),
    ("1,２,3,4,5,6,7,8,0,5,107", "feature", None),
    ("1,2,3,4,5,6,7,8,0,5,108,", "purpose", None),
    ("1,2,3,4,5,6,7,8,0,5,99999999999999999999", "key", None),
    ("1,2,3,4,5,6,7,8,0,5,9.5", "key", None),
    ("", "empty", None),
    ("  \t\r", "empty", None),
    (None, "empty", None),
    ("amount,hour,x,label,purpose,key", "purpose", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINES)], "line_no int, value string")
    return {r["line_no"]: r for r in rec.parse_lines(df).select("line_no", "parsed.*").collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_reason_and_fields(parsed, i):
    _, reason, fields = LINES[i]
    row = parsed[i]
    assert row["reason"] == reason
    if fields is not None:
        assert (row["record_id"], row["purpose"], row["label"]) == fields
        assert len(row["features"]) == 8


def test_features_are_values(parsed):
    assert parsed[5]["features"] == [100.0, 2.0, 0.5, 4.0, 0.5, 6.0, 7.0, 8.0]
    assert parsed[4]["features"][7] == 0.0


def test_accepted_and_rejected_partition_the_lines(spark):
    df = spark.createDataFrame([("f", i, v) for i, (v, _, _) in enumerate(LINES)], "file_name string, line_no int, value string")
    records, rejects = rec.parse_feed(df)
    assert records.count() + rejects.count() == len(LINES)
    assert set(r["line_no"] for r in records.collect()).isdisjoint(r["line_no"] for r in rejects.collect())


@pytest.mark.parametrize(
    "x,text",
    [(0.75, "0.75"), (1.0, "1.0"), (0.0, "0.0"), (1e-4, "1.0E-4"), (0.001, "0.001"), (0.943201, "0.943201"),
     (1 / 3, "0.3333333333333333"), (12345678.9, "1.23456789E7"), (123.0, "123.0"), (0.00012, "1.2E-4")],
)
def test_weight_text(spark, x, text):
    df = spark.createDataFrame([(x,)], "w double")
    assert with_double_text(df, "w", "t").first()["t"] == text


def test_weight_text_reads_back(spark):
    import random

    random.seed(7)
    values = [random.random() ** k for k in (1, 3, 9) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "w double")
    for r in with_double_text(df, "w", "t").collect():
        assert float(r["t"]) == r["w"]
        assert "." in r["t"]
