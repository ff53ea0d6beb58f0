"""Token alignment against brute force over all pairs of tokens.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sylva.llm import alignment
from sylva.llm.alignment import align_tokens, describe_alignment
from sylva.llm.token_records import BYTE_LETTERS

TEXTS = [
    None, "", " ", "a", "Hello world, isn't it?", "<|endoftext|> is plain text here", "naïve café 漢字 😀!", "a▁b", "  two  spaces\n\nand lines ",
    "<0x41> tokenization untokenizable 12345", "the the the the", "the the the the", "don't\tstop\r\n\x00", "x" * 3000 + " end",
]


@pytest.fixture(scope="module")
def files():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokens(text: str, files) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """``(id, start, end)`` of every token by the libraries; none if the bytes differ from those of the text."""
    tokenizer, library = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    sides = [
        [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids],
        [(i, bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode())
         for i in library.encode(text)],
    ]
    out = []
    for side in sides:
        at, placed = 0, []
        for number, data in side:
            placed.append((number, at, at + len(data)))
            at += len(data)
        out.append(placed)
        if b"".join(data for _, data in side) != (" " + text).encode():
            return [], []
    return out[0], out[1]


def test_equals_brute_force(spark, files):
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(TEXTS)], "doc_id long, text string, byte_ids string")
    got = {r.doc_id: r for r in describe_alignment(docs, *files).collect()}
    lists = {r.doc_id: r for r in align_tokens(docs, *files).collect()}
    tokens = [_tokens(text, files) if text else ([], []) for text in TEXTS]
    links = [[(a[0], b[0], a[2]) for a in one for b in other if a[2] == b[2]] for one, other in tokens]
    counts = Counter((a, b) for found in links for a, b, _ in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for doc_id, ((one, other), found) in enumerate(zip(tokens, links, strict=True)):
        assert [lists[doc_id].byte_ids, lists[doc_id].piece_ids] == [[t[0] for t in side] for side in (one, other)]
        assert lists[doc_id].links == [(a << 32) + b for a, b, _ in sorted(found, key=lambda link: link[2])]
        assert (sum(lists[doc_id].byte_sizes), sum(lists[doc_id].piece_sizes)) == (len(one), len(other))
        groups, start = [], 0
        for _, _, end in sorted(found, key=lambda link: link[2]):
            groups.append("|".join(",".join(str(t[0]) for t in side if start <= t[1] < end) for side in (one, other)))
            start = end
        want = (
            len(one), len(other), len(groups), len(found), sum(counts[a, b] == highest[b] for a, b, _ in found),
            sum(counts[a, b] for a, b, _ in found), hashlib.sha256(";".join(groups).encode()).hexdigest() if one else "",
        )
        assert tuple(got[doc_id])[1:] == want, TEXTS[doc_id]


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *files).collect() == []
    assert describe_alignment(docs, *files).collect() == []


def test_remembered_words_are_bounded(files, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 1000)
    with open(files[0], encoding="utf-8") as definition, open(files[1], "rb") as model:
        worker = alignment.Aligner(definition.read(), model.read())
    first = worker.encode("w0 w1 w2")
    for start in range(0, 5000, 500):
        worker.encode(" ".join(f"w{i}" for i in range(start, start + 500)))
        assert len(worker.words) <= 1500
    assert [side.tolist() for side in worker.encode("w0 w1 w2")] == [side.tolist() for side in first]


def test_links_of_many_documents_are_rated_in_little_memory():
    known, n = np.arange(0, 2000, 2), np.arange(1000)
    links = pa.ListArray.from_arrays(np.arange(0, 3_000_001, 300, dtype=np.int32), np.tile(known, 3000))
    tracemalloc.start()
    best, total = alignment._rating(links, known, n % 10 == 0, n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000
    wanted = np.tile(n, 3000).reshape(-1, 300)
    assert np.array_equal(total, wanted.sum(axis=1)) and np.array_equal(best, (wanted % 10 == 0).sum(axis=1))
