"""Alignment of the tokens that a byte-level BPE and a SentencePiece tokenizer cut from the same text.

Both tokenizers see the text with one space before it, so their tokens cover the
same bytes.  Each token start is looked up among the other side's starts by an
as-of join, keyed by document, which finds the token that covers it.  The
findings of both directions together are all overlapping pairs.  Where the two
tokens of a pair end together, both tokenizers have a border, and these borders
cut a document into groups of tokens that stand for each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.piece_bpe import SPACE_MARK
from sylva.llm.storage import extended, stored
from sylva.llm.token_records import BYTE_LETTERS, WordEncoder

#: Texts are aligned together up to about this many characters.
GROUP_CHARACTERS = 500_000
#: Distinct words that a worker remembers; it also holds a second vocabulary and the tables of the alignment.
REMEMBERED_WORDS = 600_000
#: Documents whose links are looked up together.
RATED_DOCUMENTS = 200
ALIGNED = "byte_ids array<int>, piece_ids array<int>, byte_sizes array<int>, piece_sizes array<int>, links array<long>"


class Aligner:
    """Both tokenizers with the bytes that each of their ids stands for."""

    def __init__(self, definition: str, model: bytes):
        self.words = WordEncoder(definition, plain=True, remembered=REMEMBERED_WORDS)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters, pieces = set(BYTE_LETTERS.values()), range(self.pieces.get_piece_size())
        spelled = sorted((number, token) for token, number in self.words.tokenizer.get_vocab().items())
        # A letter of a byte-level token stands for one byte; special tokens are plain text.
        byte_lengths = [len(token) if letters.issuperset(token) else len(token.encode()) for _, token in spelled]
        piece_lengths = [1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).replace(SPACE_MARK, " ").encode()) for i in pieces]
        self.lengths = [np.array(byte_lengths), np.array(piece_lengths)]
        #: Every id followed by each of the marks ``,``, ``|`` and ``;``.
        self.numerals = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.lengths)))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none for an empty text and for one with a space mark, which would come back as a space."""
        if not text or SPACE_MARK in text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        ids = np.frombuffer(self.words.encode(" " + text), f"<u{self.words.id_bytes}")
        return ids.astype(np.int32), np.array(self.pieces.encode(text), np.int32)


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The worker's tokenizers, kept with their remembered words from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(definition, model)


def token_table(lengths: np.ndarray, ids: list[np.ndarray]) -> pd.DataFrame:
    """``doc`` and ``start`` of all tokens of some documents; places count on from document to document."""
    size = lengths[np.concatenate(ids)]
    doc = np.repeat(np.arange(len(ids)), [len(side) for side in ids])
    return pd.DataFrame({"doc": doc, "start": np.cumsum(size) - size})


def overlapping(one: pd.DataFrame, other: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of tokens that share bytes."""

    def covering(starts: pd.DataFrame, tokens: pd.DataFrame) -> np.ndarray:
        """The row of ``tokens`` that covers each start."""
        found = pd.merge_asof(starts, tokens.assign(token=np.arange(len(tokens))), on="start", by="doc")
        return found["token"].to_numpy(np.int64)

    over_one, over_other = covering(one, other), covering(other, one)
    # A pair that starts together was found in the first direction already.
    new = np.flatnonzero(one["start"].to_numpy()[over_other] != other["start"].to_numpy())
    return np.append(np.arange(len(one)), over_other[new]), np.append(over_one, new)


def _sizes(ends: np.ndarray, first: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Tokens per group, from the last token of each group and the first token of its document."""
    before = np.append(-1, ends[:-1])
    opens = np.append(True, doc[1:] != doc[:-1])
    return (ends - np.where(opens, first[doc] - 1, before)).astype(np.int32)


def _lists(values: np.ndarray, lengths: np.ndarray, kind: type = np.int32) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values.astype(kind)))


def _text_groups(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs ``first .. last - 1`` of the column's rows with about ``GROUP_CHARACTERS`` characters each."""
    first, characters = 0, 0
    for row, text in enumerate(column):
        characters += len(text.as_py() or "")
        if characters >= GROUP_CHARACTERS:
            yield first, row + 1
            first, characters = row + 1, 0
    if first < len(column):
        yield first, len(column)


@dataclass
class Alignment:
    """Some documents' ids on both sides, and flat arrays with the sizes and links of their groups."""

    ids: tuple[list[np.ndarray], list[np.ndarray]]
    sizes: list[np.ndarray]
    links: np.ndarray
    groups: np.ndarray
    """How many groups each document has."""


def _align(worker: Aligner, texts: pa.Array) -> Alignment:
    ids = tuple(map(list, zip(*[worker.encode(text.as_py()) for text in texts], strict=True)))
    tokens = [token_table(lengths, side) for lengths, side in zip(worker.lengths, ids, strict=True)]
    pairs = overlapping(*tokens)
    ends = [np.append(table["start"].to_numpy()[1:], -1) for table in tokens]
    together = ends[0][pairs[0]] == ends[1][pairs[1]]
    last = [np.sort(side[together]) for side in pairs]  # the last token of each group
    doc = tokens[0]["doc"].to_numpy()[last[0]]
    firsts = [np.cumsum(n) - n for n in ([len(one) for one in side] for side in ids)]
    sizes = [_sizes(end, first, doc) for end, first in zip(last, firsts, strict=True)]
    ending = [np.concatenate(side)[end].astype(np.int64) for side, end in zip(ids, last, strict=True)]
    return Alignment(ids, sizes, (ending[0] << 32) + ending[1], np.bincount(doc, minlength=len(texts)))


def _aligned_batches(tokenizer_path: str, model_path: str, text_column: str, columns: Callable[[Aligner, Alignment], list[pa.Array]], names: list[str]):
    """A function for ``mapInArrow`` that aligns the texts and adds the arrays of ``columns``.

    The vocabulary files are read by the calling process only.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = aligner(definition, model)
        for whole in batches:
            for first, last in _text_groups(whole[text_column]):
                batch = whole.slice(first, last - first)
                added = columns(worker, _align(worker, batch[text_column]))
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    return run


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, text_column: str = "text") -> DataFrame:
    """Add both sides' ids and the sizes of their common groups.

    ``byte_ids`` are the ids of the byte-level tokenizer, ``piece_ids`` those of
    the SentencePiece model.  Group ``i`` has ``byte_sizes[i]`` tokens of the one
    side and ``piece_sizes[i]`` of the other; ``links[i]`` holds the two ids that
    end it, the first 32 bits up.  Strings of special tokens are ordinary text.  Null, empty texts, and texts that one side does not give back
    byte for byte (they hold the model's space mark, say) have empty lists.  Other
    columns stay; columns of these five names are replaced.
    """
    def columns(worker: Aligner, found: Alignment) -> list[pa.Array]:
        lists = [_lists(np.concatenate(side), np.array([len(ids) for ids in side])) for side in found.ids]
        return [*lists, *(_lists(sizes, found.groups) for sizes in found.sizes), _lists(found.links, found.groups, np.int64)]

    names = [column.split()[0] for column in ALIGNED.split(", ")]
    docs = docs.drop(*names)
    return docs.mapInArrow(_aligned_batches(tokenizer_path, model_path, text_column, columns, names), extended(docs, ALIGNED))


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``(byte_id, piece_id, n)``: how often two ids end a group together in all documents.

    The shorter text of such a pair ends the longer one, so there are fewer
    pairs than the two vocabularies have bytes, however large the corpus is.
    """

    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    return counted.select(F.shiftright("link", 32).alias("byte_id"), F.col("link").bitwiseAND(0xFFFFFFFF).alias("piece_id"), "n")


def _spelled_groups(ids: list[np.ndarray], sizes: list[np.ndarray], numerals: list[str]) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group."""
    n = len(numerals) // 3
    out = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    ends = [np.cumsum(size) for size in sizes]
    for side, other in ((0, 1), (1, 0)):
        # Each token moves up by the other side's tokens in earlier groups; the second side also by those in its own.
        ahead = ends[other] if side else ends[other] - sizes[other]
        written = ids[side].astype(np.int64)
        written[ends[side] - 1] += n * (1 + side)
        out[np.arange(len(written)) + np.repeat(ahead, sizes[side])] = written
    return "".join(map(numerals.__getitem__, out.tolist()))[:-1]


def _rating(links: pa.ListArray, known: np.ndarray, best: np.ndarray, n: np.ndarray) -> list[pa.Array]:
    """Per document: how many of its links are best, and the sum of their counts; ``known`` holds all links in order."""
    sums = np.zeros((2, len(links)), np.int64)
    for first in range(0, len(links), RATED_DOCUMENTS):
        part = links.slice(first, RATED_DOCUMENTS)
        place, lengths = np.searchsorted(known, np.asarray(part.flatten())), np.asarray(part.value_lengths())
        ends = np.cumsum(lengths)
        for row, values in zip(sums, (best, n), strict=True):
            total = np.append(0, np.cumsum(values[place], dtype=np.int64))
            row[first : first + len(part)] = total[ends] - total[ends - lengths]
    return [pa.array(row) for row in sums]


def describe_alignment(
    docs: DataFrame, tokenizer_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: token, group and link counts, how common its links are, and a digest of its groups.

    The last tokens of a group are linked.  A link's count is the number of times
    that all documents link its two ids.  ``n_best`` links have the highest count
    of their piece id, ``count_sum`` adds the counts up.  ``groups_sha256`` is
    empty for a document without tokens; see :func:`align_tokens` for those.  Ids
    may be null or repeat: every row is described.  Other columns are ignored.
    """

    def columns(worker: Aligner, found: Alignment) -> list[pa.Array]:
        ends = np.cumsum(found.groups)
        digests = []
        for one, other, end, n in zip(*found.ids, ends, found.groups, strict=True):
            sizes = [side[end - n : end] for side in found.sizes]
            text = _spelled_groups([one, other], sizes, worker.numerals) if n else ""
            digests.append(hashlib.sha256(text.encode()).hexdigest() if n else "")
        counts = [pa.array([len(ids) for ids in side], pa.int64()) for side in found.ids]
        return [*counts, pa.array(found.groups.astype(np.int64)), pa.array(digests, pa.string()), _lists(found.links, found.groups, np.int64)]

    added = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = docs.mapInArrow(
        _aligned_batches(tokenizer_path, model_path, "text", columns, [column.split()[0] for column in added.split(", ")]), extended(docs, added)
    )
    found = stored(found.drop("text"), "aligned")

    counts = linked_pairs(found).toArrow()  # bounded by the vocabularies
    code = (np.asarray(counts["byte_id"]) << 32) + np.asarray(counts["piece_id"])
    order = np.argsort(code)
    n, piece = np.asarray(counts["n"])[order], np.asarray(counts["piece_id"])[order]
    highest = np.zeros(int(piece.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, piece, n)
    shared = found.sparkSession.sparkContext.broadcast((code[order], n, n == highest[piece]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # a worker that has aligned texts before still holds both vocabularies
        pa.default_memory_pool().release_unused()
        known, n, best = shared.value
        for batch in batches:
            sums = _rating(batch["links"], known, best, n)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], [*batch.schema.names[:-1], "n_best", "count_sum"])

    rated = found.mapInArrow(rate, extended(found.drop("links"), "n_best long, count_sum long"))
    return rated.select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
