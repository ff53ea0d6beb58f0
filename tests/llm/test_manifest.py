"""Merkle manifests against trees built level by level.  All rows are made up."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sylva.llm import manifest
from sylva.llm.queries import document_manifest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its place and run on every level."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((i % 8, level[i // 8 * 8 : i // 8 * 8 + 8]))
        level, at = [_hash("".join(level[i : i + 8])) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], _leaf(*r))) for lang in langs}
    built = {lang: _tree([_leaf(*r) for r in mine]) for lang, mine in trees.items()}
    root, tops = _tree([built[lang][0] for lang in langs])
    out = []
    for lang, top in zip(langs, tops, strict=True):
        for row, path in zip(trees[lang], built[lang][1], strict=True):
            proof = "".join(d for place, run in [*path, *top] for i, d in enumerate(run) if i != place)
            text = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = _leaf(*row[:4], text)
            for place, run in [*path, *top]:
                folded = _hash("".join([*run[:place], folded, *run[place + 1 :]]))
            out.append((row[0], _leaf(*row), built[lang][0], root, _hash(proof), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_trees_built_by_hand(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    texts = [None, "", "Mixed Case ÄÖ", "lower", "UPPER 漢字"]
    langs = [None, "", "de", "en", "en", "en", "en", "é", "Z", "fr", "f", "one", "two"]
    rows = [(i * 3, f"s{i % 4}" if i % 5 else None, langs[i * i % 11], i if i % 7 else None, texts[i % 5]) for i in range(700)]
    rows += [(9999, "lone", "only", 1, "Alone"), (5, "Same", "en", 1, "Same"), (5, "Same", "en", 1, "Same")]
    docs = spark.createDataFrame([(*r[:1], r[4], r[2], r[1], r[3], "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, leaf string")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = sorted((tuple(r) for r in document_manifest(spark, scratch).collect()), key=str)
    assert got == _expected(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.merkle_manifest(none, "lang", "doc_id").collect() == []


def test_null_ids_are_leaves(spark):
    rows = spark.createDataFrame([(None, "en"), (1, None)], "doc_id long, lang string").withColumn("leaf", F.sha2("lang", 256))
    rows = rows.withColumn("leaf", F.coalesce("leaf", F.lit("0" * 64)))
    proven = manifest.folded_roots(manifest.merkle_manifest(rows, "lang", "doc_id"), "leaf").collect()
    assert len(proven) == 2 and all(r.folded_root == r.root for r in proven)
