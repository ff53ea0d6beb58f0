"""Operators on document texts against brute force, the tokenizer libraries and held-out labels.

All texts, credentials and labels below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sylva.llm import (
    decontamination,
    grouping,
    licenses,
    piece_bpe,
    quality,
    secrets,
    shingle_join,
    superminhash,
    token_records,
    toxicity,
    words,
)
from sylva.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "One", "a b c d e", "A  B\nc d e", "x" * 50_000, "é 漢 😀\x00", "a b c d e f " * 3000]
ODD_SCHEMA = "doc_id long, text string, score string, size string, class int"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null ids and texts, repeated rows, very long texts and columns named as the operators name theirs."""
    rows = [(i, text, "kept", None, 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "kept", None, 1)], ODD_SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text)


def shingles(text: str | None, width: int = 5) -> frozenset:
    found = WORD.findall(lower(text or ""))
    if len(found) < width:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + width]) for i in range(len(found) - width + 1))


def groups_by_brute_force(rows: list[tuple[int, str | None]], width: int = 5, percent: int = 75) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, width) for i, text in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [draw.choice(vocabulary) for _ in range(30)]
    rows: list[tuple[int, str | None]] = []
    for _ in range(25):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([4, 7, 8, 12, 40, 150, 300]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, len(base) // 30])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            if draw.random() < 0.3:
                copy += passage
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, text) for i, text in enumerate([None, "", " ", "w1", "W1", "w1 w2"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for groups, width, percent in ((shingle_join.similar_document_groups, 5, 75), (superminhash.near_duplicate_groups, 3, 85)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in groups(docs).collect()}
        assert found == groups_by_brute_force(rows, width, percent)


@pytest.mark.parametrize("groups", [shingle_join.similar_document_groups, superminhash.near_duplicate_groups])
def test_near_duplicate_groups_of_odd_tables(odd_documents, no_documents, groups):
    found = {r.doc_id: r.component_id for r in groups(odd_documents).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    assert groups(no_documents).count() == 0


def test_signature_agreement_estimates_the_similarity():
    draw = np.random.default_rng(11)
    for size in (12, 90, 3000):
        shares = []
        for _ in range(40):
            pool = draw.integers(0, 1 << 63, size * 5 // 4).astype(np.uint64)
            one, other = superminhash.signatures([pool[:size], pool[size // 4 :]])
            shares.append((one == other).mean())
        similarity = (size - size // 4) / (size * 5 // 4)
        assert np.mean(shares) == pytest.approx(similarity, abs=0.03)


def test_a_signature_is_the_smallest_offer_of_each_slot():
    # Every shingle on its own, through all rounds.
    sets = [np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64) for n in (1, 3, 40, 500)]
    for shingles_, signature in zip(sets, superminhash.signatures(sets), strict=True):
        alone = np.min([superminhash.signatures([shingles_[i : i + 1]])[0] for i in range(len(shingles_))], axis=0)
        assert (signature == alone).all()


def test_pairs_that_agree_only_in_a_crowded_segment_are_compared(spark):
    draw = np.random.default_rng(5)
    sketches = [shingle_join.bit_sketch(draw.integers(0, 1 << 63, 100).astype(np.uint64)) for _ in range(300)]
    sketches[2] = sketches[1]
    classes = spark.createDataFrame(
        [(i, 100, bytearray(sketch), 100) for i, sketch in enumerate(sketches)], "class long, size long, sketch binary, segments long"
    )
    runs = classes.selectExpr("7L as key", "class", "0L as head")
    roots = spark.createDataFrame([], "node long, root long")
    found = grouping._possible_in_tiles(runs, roots, classes, shingle_join.ParityDistance(75))
    assert sorted(r["class"] for r in found.collect()) == [1, 2]


def test_links_of_a_tile_only_connect_it(spark):
    # Each text shares most words with the next ones, and the last stands alone.
    words_ = [f"w{i}" for i in range(260)]
    texts = [" ".join(words_[i : i + 100]) for i in range(0, 150, 3)] + ["nothing like the others at all"]
    tile = pa.table({"class": range(len(texts)), "root": range(len(texts)), "text": texts})
    links = grouping._links_in_tile(5, 75)(tile).to_pylist()
    assert len(links) == len(texts) - 2
    assert all(abs(link["a"] - link["b"]) * 3 * 2 <= 100 * 0.3 for link in links)
    assert {x for link in links for x in link.values()} == set(range(len(texts) - 1))


def test_runs_of_shared_segments_do_not_depend_on_batches():
    draw = np.random.default_rng(0)
    rows = sorted(zip(draw.integers(0, 40, 300).tolist(), draw.integers(0, 9, 300).tolist(), strict=True))
    expected = set()
    for key in {k for k, _ in rows}:
        classes = sorted({c for k, c in rows if k == key})
        if len(classes) > 1:
            expected |= {(key, c, classes[0]) for c in classes}
    for size in (1, 2, 7, 300):
        batches = [rows[i : i + size] for i in range(0, len(rows), size)]
        tables = [pa.RecordBatch.from_pydict(dict(zip(("key", "class"), map(list, zip(*b)), strict=True))) for b in batches]
        found = [tuple(r.values()) for batch in grouping._shared_runs(iter(tables)) for r in batch.to_pylist()]
        assert Counter(found) == Counter(expected)


def test_sketch_distance_never_exceeds_the_symmetric_difference():
    draw = np.random.default_rng(1)
    for size in (3, 60, 700):
        one = words.mix(draw.integers(0, 1 << 62, size, dtype=np.uint64))
        other = np.concatenate([one[size // 5 :], words.mix(draw.integers(0, 1 << 62, size // 3, dtype=np.uint64))])
        distance = shingle_join.sketch_distance(shingle_join.bit_sketch(np.sort(one)), shingle_join.bit_sketch(np.sort(other)))
        assert distance <= len(np.setxor1d(one, other))


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def odd_strings(count: int) -> list[str]:
    draw = random.Random(5)
    parts = ["a", "e", "th", "ing", " the", " ", "  ", "▁", "\n", "\r\n", "\t", "é", "漢", "😀", "'s", "1", ".", "</s>", "\x00", "\x1c", "\xa0"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(count)]


def test_pieces_equal_the_library(spark, tokenizer_dir, data_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        encoder = piece_bpe.PieceEncoder(file.read())
    texts = [r.text for r in read_table(spark, str(data_dir / "sf0.001"), "documents").select("text").collect()]
    for text in [*texts, *odd_strings(5000)]:
        assert encoder.encode(text).tolist() == encoder.library.encode(text)


def test_pieces_of_odd_tables(odd_documents, no_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    rows = piece_bpe.encode_and_decode(odd_documents, path).collect()
    assert all(r.score == "kept" and r.piece_ids[-1] == 2 for r in rows)
    assert {r.doc_id: r.decoded for r in rows if r.doc_id is not None} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert piece_bpe.encode_and_decode(no_documents, path).count() == 0


def test_token_records_hold_the_librarys_ids(spark, odd_documents, no_documents, tokenizer_dir, scratch):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = dict(enumerate(odd_strings(3000)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    manifest = token_records.write_token_records(docs, f"{scratch}/a", path, 2)
    rows = {r.doc_id: r for r in token_records.read_token_records(spark, f"{scratch}/a", manifest).collect()}
    start = 0
    for doc_id, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    manifest = token_records.write_token_records(odd_documents, f"{scratch}/b", path, 2)
    assert token_records.read_token_records(spark, f"{scratch}/b", manifest).count() == len(ODD_TEXTS) + 2
    manifest = token_records.write_token_records(no_documents, f"{scratch}/c", path, 2)
    assert token_records.read_token_records(spark, f"{scratch}/c", manifest).count() == 0


def test_damaged_records_are_noticed():
    record = bytearray(token_records.frame(b"12345678"))
    assert token_records.unframe(memoryview(record), 0) == b"12345678"
    for place in (0, 9, 13, len(record) - 1):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_records.unframe(memoryview(damaged), 0)


def found_secrets(text: str) -> list[tuple[str, str]]:
    strong = secrets.strong_findings(text)
    return [(kind, text[value:end]) for kind, _, end, value in strong + secrets.linked_findings(text, strong)]


def test_secrets_with_a_pattern_of_their_own():
    # Invented credentials.
    key, digest = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
    assert found_secrets(f'x PassWord = "abcdefghijkl" {key} {digest}') == [
        ("assign", "abcdefghijkl"), ("access", key), ("hex", digest)
    ]
    assert found_secrets("password = short, token: alsoshort AKIASHORT deadbeef paſſword = abcdefghijklmn") == []
    # A short match still uses up its text.
    assert found_secrets("password = token = abcdefghijklmnop") == []


def test_weak_parts_are_reported_only_together():
    opaque = "Ab1" * 11
    assert found_secrets(f"plain {opaque} text at https://host.example.com/x") == []
    assert found_secrets("user = somebody, nothing else") == []
    together = f"user = somebody\nkey {opaque}\nat https://host.example.com/x"
    assert found_secrets(together) == [("login", "somebody"), ("opaque", opaque), ("endpoint", "https://host.example.com/x")]
    assert found_secrets(together.replace("\nkey", "\n\nkey")) == []
    assert found_secrets(together.replace("\nkey", "\n" + "word " * 100 + "key")) == []


def test_parts_in_unquoted_settings_are_linked(spark):
    # Invented credentials.
    key, opaque = "AKIA" + "Z9" * 8, "aB3/" * 10
    text = f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={opaque}\n"
    assert found_secrets(text) == [("access", key), ("opaque", opaque)]
    assert found_secrets(f"MAIL_USER=somebody\nMAIL_KEY={opaque}") == [("login", "somebody"), ("opaque", opaque)]
    assert found_secrets(f"MAIL_KEY={opaque}") == []
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secrets.redact_secrets(docs).first().text == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n"


def test_redaction_and_odd_tables(spark, odd_documents, no_documents):
    text = "é token = abcdefghijklmnop and 0123456789abcdef0123, done"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()} == {
        1: "é token = [secret] and [secret], done", 2: None, 3: "clean"
    }
    assert secrets.find_secrets(odd_documents).count() == odd_documents.count()
    assert secrets.find_secrets(no_documents).count() == 0


APACHE_HEADER = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */"""


def test_licence_notices():
    assert [(name, len(parts)) for name, parts, _, _ in licenses.licences(APACHE_HEADER)] == [("Apache-2.0", 5)]
    text = "Some words\nReleased under the MIT License. More words. Licensed under CC BY 4.0."
    assert [(name, text[a:b].strip()) for name, _, a, b in licenses.licences(text)] == [
        ("MIT", "Released under the MIT License."), ("CC-BY-4.0", "Licensed under CC BY 4.0.")
    ]
    gpl = "# This program is free software: you can redistribute it and/or modify\n# " + (
        licenses.SENTENCES["gpl3-later"].partition("modify ")[2]
    )
    assert [name for name, *_ in licenses.licences(gpl)] == ["GPL-3.0-or-later"]
    assert licenses.licences("The license plate of the software company.") == []


BSD_HEADER = """/*
 * Copyright 2008 Google Inc.  All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:
 *
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice, this list of conditions and the following disclaimer
 *    in the documentation and/or other materials provided with the
 *    distribution.
 * 3. Neither the name of Google Inc. nor the names of its
 *    contributors may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".
 */"""
LGPL_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
"""
AGPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


def test_whole_notices_with_numbers_and_names():
    def names(text: str) -> list[str]:
        return [name for name, *_ in licenses.licences(text)]

    assert names(BSD_HEADER) == ["BSD-3-Clause"]
    assert names(re.sub(r"\d\. ", "* ", BSD_HEADER)) == ["BSD-3-Clause"]
    assert names(re.sub(r"(?m)^( \*|/\*| \*/)", "", BSD_HEADER)) == ["BSD-3-Clause"]
    assert names(re.sub(r"(?s) \* 3\..*permission\.\n", "", BSD_HEADER)) == ["BSD-2-Clause"]
    assert names(LGPL_HEADER) == ["LGPL-2.1-or-later"]
    assert names(AGPL_HEADER) == ["AGPL-3.0-or-later"]
    assert names("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;\n" + BSD_HEADER) == [
        "(GPL-2.0-only WITH Linux-syscall-note) OR MIT", "BSD-3-Clause"
    ]


def test_every_known_sentence_is_recognised():
    for name, sentence in licenses.SENTENCES.items():
        assert [n for n, _, _ in licenses.known_sentences(sentence)] == [name]


def test_licences_of_odd_tables(odd_documents, no_documents):
    assert licenses.find_licences(odd_documents).count() == 0
    assert licenses.find_licences(no_documents).count() == 0


def edit_distance_to_part(item: str, text: str) -> int:
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(2)
    for _ in range(1000):
        item = "".join(draw.choices("abc", k=draw.randint(1, 12)))
        text = "".join(draw.choices("abc", k=draw.randint(0, 30)))
        assert decontamination.best_match(item, text)[0] == edit_distance_to_part(item, text)


def test_benchmark_items_are_found_with_edits(spark, odd_documents, no_documents):
    draw = random.Random(4)
    letters = "abcdefghij klmno pqrst uvwxyz"
    items = ["".join(draw.choices(letters, k=120)).strip() for _ in range(12)]
    rows, expected = [], set()
    for number in range(120):
        item = draw.randrange(len(items))
        copy = list(decontamination.normalised(items[item]))
        for _ in range(draw.randint(0, 18)):
            place = draw.randrange(len(copy))
            copy[place : place + 1] = draw.choice(["", "#", copy[place] + "#"])
        text = "".join(draw.choices(letters, k=200)) + "".join(copy).upper() + "".join(draw.choices(letters, k=200))
        rows.append((number, text))
        for other, known in enumerate(items):
            known = decontamination.normalised(known)
            if edit_distance_to_part(known, decontamination.normalised(text)) <= int(len(known) * 0.1):
                expected.add((number, other))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "the"), (None, "x" * 60)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.find_benchmark_items(odd_documents, benchmark).count() == 0
    assert decontamination.find_benchmark_items(no_documents, benchmark).count() == 0
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_a_replaced_word_does_not_hide_a_benchmark_item():
    item = "which of these rivers carries the most water into the northern sea each year, on average?"
    search = decontamination.ItemSearch(((1, item), (2, "who wrote it?"), (3, "art")), 0.1, 40)
    text = f"so {item.replace('carries', 'delivers')} he asked"
    (name, distance, start, end), = search.find(text)
    assert (name, text[start:end]) == (1, text[3:-9]) and 4 < distance <= 8
    assert search.find("and who wrote it? we start") == [(2, 0, 4, 17)]
    assert search.find("start, art") == [(3, 0, 7, 10)]


def held_out_accuracy(rows: list, label: str, folds: int, fold: int, threshold: float) -> tuple[float, float]:
    """Accuracy on the held-out documents, and that of always giving the more frequent label."""
    held = [r for r in rows if r[label] in (0, 1) and zlib.crc32(str(r.doc_id).encode()) % folds == fold]
    right = np.mean([(r.result >= threshold) == r[label] for r in held])
    share = np.mean([r[label] for r in held])
    return float(right), float(max(share, 1 - share))


def test_toxicity_on_held_out_documents(spark, data_dir, odd_documents, no_documents):
    docs, labels = (read_table(spark, str(data_dir / "sf0.1"), name) for name in ("documents", "labels"))
    train = labels.where("crc32(cast(cast(doc_id as string) as binary)) % 3 != 1")
    scored = toxicity.score_toxicity(docs, train).withColumnRenamed("score", "result").join(labels, "doc_id").collect()
    right, base = held_out_accuracy(scored, "toxic", 3, 1, 0.7)
    assert right > 0.96 > base
    assert {r.doc_id: r.score for r in toxicity.score_toxicity(odd_documents, train).collect()}[1] == 0
    assert toxicity.score_toxicity(no_documents, labels.limit(0)).count() == 0


def test_the_worst_sentence_is_located():
    # One made-up insult is all that sets the toxic texts apart.
    clean = ["The weather is nice. You see we walk home.", "A cat sat here. What a day. It slept."] * 20
    bad = ["The weather is nice. You gronkish cat! We walk.", "A cat sat. What gronkish weather. It slept."] * 20
    model = toxicity.fit(pa.array(clean + bad), np.repeat([0, 1], 40))
    text = "We walk home. Such gronkish words. A cat slept."
    (score, _, begin, end), (clean_score, *_), empty = toxicity.document_scores(model, pa.array([text, clean[0], None]))
    assert "gronkish" in text[begin:end] and "walk" not in text[begin:end]
    assert score > 0.7 > clean_score and empty[0] == 0


def test_quality_on_held_out_documents(spark, data_dir, odd_documents, no_documents):
    docs, labels = (read_table(spark, str(data_dir / "sf0.1"), name) for name in ("documents", "labels"))
    train = labels.where("crc32(cast(cast(doc_id as string) as binary)) % 5 != 0")
    scored = quality.score_quality(docs, train).withColumnRenamed("quality_score", "result").join(labels, "doc_id").collect()
    right, base = held_out_accuracy(scored, "quality", 5, 0, quality.THRESHOLD_SCORE)
    assert right > 0.98 > base
    odd = quality.score_quality(odd_documents, train).collect()
    assert len(odd) == len(ODD_TEXTS) + 2 and all(r.score == "kept" and 0 <= r.quality_score <= 1 for r in odd)
    assert quality.score_quality(no_documents, labels.limit(0)).count() == 0


def test_texts_stay_where_they_are_while_quality_is_learned(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "plain words in a row" if i % 2 else "BUY!!! $$$ NOW") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    joins, join, limit = [], type(docs).join, "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(type(docs), "join", lambda *args: joins.append(join(*args)) or joins[-1])
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, labels).collect()}
        plans = [j._jdf.queryExecution().executedPlan().toString() for j in joins if "text" in j.columns]
    finally:
        spark.conf.set(limit, before)
    assert plans and all("BroadcastHashJoin" in plan for plan in plans)
    assert min(scores[i] for i in range(1, 40, 2)) >= quality.THRESHOLD_SCORE > scores[0]
