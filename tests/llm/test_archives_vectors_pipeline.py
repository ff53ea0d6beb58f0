"""Web archives by round trip, nearest neighbours by brute force, and the pipeline on small tables.

All pages, vectors and texts below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sylva.llm import graph, vantage_trees, warc
from sylva.llm.graph import connected_components

PAGES = [
    (5, "http://a.example/1", "<p>same</p>"),
    (3, "http://a.example/2", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (1, "http://a.example/ü\r\nX: y", "WARC/1.1\r\n\r\n<p>é\n漢</p>\r\n\r\n"),
    (2, "", None),
    (4, "http://a.example/4", ""),
    (6, "http://a.example/6", "x" * 300_000),
]


@pytest.fixture()
def archive(spark, scratch) -> str:
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_warc(pages, f"{scratch}/archive")
    return f"{scratch}/archive"


def test_archives_return_what_was_written(spark, archive):
    rows = {r.record_id: r for r in warc.read_warc(spark, archive).collect()}
    first = {"<p>same</p>": 3, "": 2}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        html = html or ""
        row, content = rows[f"<urn:page:{page}>"], html.encode()
        response = first.get(html, page) == page
        assert row.record_type == ("response" if response else "revisit")
        assert row.refers_to == (None if response else f"<urn:page:{first[html]}>")
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert row.payload_length == len(content)
        assert bytes(row.payload) == (content if response else b"")


def test_header_conditions_and_absent_payloads(spark, archive):
    revisits = warc.read_warc(spark, archive).where("record_type = 'revisit'")
    assert sorted(r.record_id for r in revisits.collect()) == ["<urn:page:4>", "<urn:page:5>", "<urn:page:9>"]
    reader = warc.WarcReader({"path": archive, "payload": "false"})
    left = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload",), b"")]))
    assert [f.attribute for f in left] == [("payload",)]
    rows = [row for part in reader.partitions() for batch in reader.read(part) for row in batch.to_pylist()]
    assert len(rows) == 3 and all(row["payload"] is None for row in rows)


def test_small_payloads_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch}/archive", least_revisit_bytes=12)
    assert warc.read_warc(spark, f"{scratch}/archive").where("record_type = 'revisit'").count() == 0
    warc.write_warc(pages.limit(0), f"{scratch}/empty")
    assert warc.read_warc(spark, f"{scratch}/empty").count() == 0


def nearest_by_brute_force(vectors: dict[int, list[float]], query: int, count: int) -> list[tuple[int, float]]:
    scores = [(other, float(np.dot(vectors[query], vector))) for other, vector in vectors.items() if other != query]
    return sorted(scores, key=lambda s: (-round(s[1], 9), s[0]))[:count]


@pytest.mark.parametrize("size", [12, 3000])
def test_nearest_neighbours_equal_brute_force(spark, size):
    random = np.random.default_rng(size)
    # Vectors of different lengths, a third of them copies of one.
    values = random.normal(size=(size, 8)).astype(np.float32) * random.uniform(0.5, 2, (size, 1)).astype(np.float32)
    values[::3] = values[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(size, None), (size + 20, [0.0] * 8), (size + 40, [1.0] * 7 + [float("nan")]), (size + 60, [1.0] * 7 + [None]), (size + 80, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vantage_trees.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_vectors=1100)
    results: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        results.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = dict(rows)
    assert set(results) == set(range(0, size, 20))
    for query, neighbours in results.items():
        expected = nearest_by_brute_force(vectors, query, 20)
        assert [n for n, _ in neighbours] == [n for n, _ in expected]
        assert np.allclose([s for _, s in neighbours], [s for _, s in expected], atol=1e-9)


def test_relaxed_search_keeps_most_neighbours():
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 16))
    points = centres[random.integers(0, 40, 5000)] + 0.2 * random.normal(size=(5000, 16))
    names, queries = np.arange(5000), np.arange(0, 5000, 50)
    exact, _ = vantage_trees.VantageTree(points).search(points[queries], names, queries, 10, 1.0)
    relaxed, _ = vantage_trees.VantageTree(points).search(points[queries], names, queries, 10, 2.0)
    kept = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed, strict=True)])
    assert kept >= 0.9


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert vantage_trees.nearest_neighbours(table, F.lit(True)).count() == 0


@pytest.mark.parametrize("task_links", [graph.TASK_LINKS, 50])
def test_components_of_chains_and_stars(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)  # few links a task, so that several passes are needed
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (200, 199)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)} | {200: 199}
    assert {r.node: r.root for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    copies = docs.limit(5).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    odd = spark.createDataFrame([(2_000_000, None, None, None, None)], docs.schema)
    rows = docs.unionByName(copies).unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in rows.select("doc_id").collect()}
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns
        kept = {r.doc_id for r in rows.select("doc_id").collect()}
        assert kept <= before and len(kept) > 0.7 * len(before)
    assert not any(1_000_000 <= doc_id < 2_000_000 for doc_id in kept)
    pieces = corpus_pipeline.STAGES[-1][1](spark, rows, folder)
    assert {r.doc_id for r in pieces.where("n_tokens > 0").collect()} == kept


def test_pipeline_stages_accept_an_empty_table(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
