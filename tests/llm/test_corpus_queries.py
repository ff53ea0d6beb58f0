"""The corpus jobs on small tables: digests, folds and references against plain Python.  All rows are made up."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from sylva.llm import queries, secrets
from sylva.llm.vantage_trees import nearest_neighbours


def test_archived_pages_are_described_by_their_payloads(spark, scratch):
    html = ["<p>one</p>", None, "<p>zwei ä</p>", "<p>one</p>", "", "<p>one</p>", "x" * 200_000]
    spark.createDataFrame([(i + 3, f"http://example.com/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, scratch).collect()}
    want = {}
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i + 3] = (len(data), digest, "response" if first == i else "revisit", None if first == i else first + 3)
    assert got == want


@pytest.mark.parametrize("length", [1.0, 1e5, 1e8])
def test_one_very_long_vector_hides_no_neighbour(spark, length):
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    vectors[77] *= length
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows["vec_id"] % 20 == 0, 5, shard_vectors=400).collect()
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    want = {(q, rank + 1): int(i) for q in range(0, 600, 20) for rank, i in enumerate(np.argsort(-products[q])[:5])}
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == want


def test_a_hex_string_inside_an_assignment_does_not_hide_it():
    # Made-up credentials.
    text = "user=alice_admin " + "password=" + "zz-" + "0123456789abcdef0123" + "-tail-" + "y" * 300
    kinds = {f[0] for f in secrets.linked_findings(text, secrets.strong_findings(text))}
    assert "login" in kinds
