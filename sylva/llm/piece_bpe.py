"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

The encoder never merges the pairs of a whole text.  It walks from left to
right and takes the longest vocabulary piece at each place.  A piece may follow
another only if merging the joint text of the two again gives back just these
two.  Where no piece fits, the walk goes back by one piece and tries a shorter
one, and a bit field marks the places from which no encoding was possible, so
that none is tried twice.  A sequence in which all neighbours are compatible is
the one that merging the whole text produces.

In the vocabularies supported, a space mark stands only at the beginning of a
piece.  Words therefore never merge with what follows them, and each distinct
word is encoded once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from sylva.llm.storage import extended

SPACE_MARK = "▁"
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000


class PieceEncoder:
    """Encoder and decoder for a SentencePiece model of type BPE with byte fallback."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = self.library.eos_id()
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        for number in range(self.library.get_piece_size()):
            special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
            if not any(kind(number) for kind in special):
                piece = self.library.id_to_piece(number)
                self.ids[piece], self.cost[piece] = number, -self.library.get_score(number)
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids) or any("\n" in piece for piece in self.ids):
            raise ValueError("the vocabulary has pieces that go beyond a word or a line")
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        #: The next shorter piece that a piece begins with, "" if there is none.
        self.shorter = {
            piece: next((piece[:end] for end in range(len(piece) - 1, 0, -1) if piece[:end] in self.ids), "")
            for piece in self.ids
        }
        self.split: dict[str, tuple[str, str]] = {}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.line_end = self._word("\n")

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces whose merge makes ``piece``."""
        known = self.split.get(piece)
        if known is None:
            parts = list(piece)
            while len(parts) > 2:
                pairs = enumerate(zip(parts, parts[1:]))
                at = min((self.cost[a + b], i) for i, (a, b) in pairs if a + b in self.cost)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.split[piece] = (parts[0], parts[1])
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joint text of the two gives back the two.

        The merges that made them are undone from the latest on.  At each step
        the two parts that then stood at the border must not have merged first.
        """
        cost, before = self.cost, float("inf")
        while True:
            if cost.get(left + right, before) < before:
                return False
            left_cost = cost[left] if len(left) > 1 else -1
            right_cost = cost[right] if len(right) > 1 else -1
            if left_cost > right_cost:
                before, left = left_cost, self.halves(left)[1]
            elif len(right) > 1:
                # Of equal merges the leftmost goes first.
                before, right = right_cost + 0.5, self.halves(right)[0]
            else:
                return True

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all in the vocabulary."""
        if text in self.ids:
            return [text]
        longest = {end + 1 - length: end + 1 for end, length in self.matches.iter(text)}
        taken: list[str] = []
        place, size = 0, len(text)
        failed = 0  # bit i: nothing fits from place i on
        while place < size:
            piece = text[place : longest[place]]
            before = taken[-1] if taken else None
            while piece:
                if not failed >> place + len(piece) & 1:
                    if before is None:
                        break
                    fits = self.compatible.get((before, piece))
                    if fits is None:
                        fits = self.compatible[before, piece] = self.fits(before, piece)
                    if fits:
                        break
                piece = self.shorter[piece]
            if piece:
                taken.append(piece)
                place += len(piece)
            else:
                failed |= 1 << place
                place -= len(taken.pop())
        return taken

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        known = ""
        for character in word:
            if character in self.ids:
                known += character
                continue
            ids += [self.ids[piece] for piece in self.pieces(known)] if known else []
            ids += [self.byte_ids[byte] for byte in character.encode()]
            known = ""
        ids += [self.ids[piece] for piece in self.pieces(known)] if known else []
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text, without begin or end ids."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
            self.compatible.clear()
        found: list[bytes] = []
        for number, line in enumerate((SPACE_MARK + text.replace(" ", SPACE_MARK)).split("\n")):
            if number:
                found.append(self.line_end)
            if SPACE_MARK * 2 in line:
                words = re.findall(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+", line)
            else:
                first, *others = line.split(SPACE_MARK)
                words = [first, *[SPACE_MARK + word for word in others]] if first else [SPACE_MARK + w for w in others]
            for word in words:
                ids = self.words.get(word)
                if ids is None:
                    ids = self.words[word] = self._word(word)
                found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; begin and end ids stand for nothing."""
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder, kept with its remembered words from task to task."""
    return PieceEncoder(model)


def encode_and_decode(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``piece_ids`` (with the end id) and ``decoded``, the text that they stand for.

    The ids equal those of the SentencePiece library.  ``model_path`` is read
    by the calling process only.  Null counts as an empty text, which has just
    the end id.  Columns of these two names in ``docs`` are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("piece_ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(model)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = [np.append(worker.encode(text.as_py() or ""), np.int32(worker.end_id)) for text in batch[text_column]]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                decoded = pa.array([worker.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, decoded], [*batch.schema.names, "piece_ids", "decoded"])

    return docs.mapInArrow(run, extended(docs, "piece_ids array<int>, decoded string"))
