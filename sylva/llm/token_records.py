"""Token ids in length-delimited binary records, with a separate offset index.

A record file holds one record per document, in ascending order of the ids:

| bytes | content |
| --- | --- |
| 8 | length ``n`` of the payload, unsigned little-endian |
| 4 | masked checksum of these 8 bytes |
| n | the token ids, unsigned little-endian, 2 bytes each if the vocabulary allows, else 4 |
| 4 | masked checksum of the payload |

A checksum is the CRC-32 of the bytes, rotated right by 15 bits and increased
by ``CHECKSUM_MASK``, so that a checksum of data that holds checksums stays
meaningful.  The index file beside it has three signed 64-bit numbers per
record: document id, byte offset of the record and number of tokens.  A
training job can read the records of one file in any order through it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylva.llm.folders import file_system, new_file_name
from sylva.llm.storage import stored

CHECKSUM_MASK = 0xA282EAD8
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: The signs of ASCII.
SIGNS = "".join(chr(code) for code in range(0x21, 0x7F) if not chr(code).isalnum())
MANIFEST = "part int, name string, id_bytes int, records long, tokens long"
#: A word with the white space before it, or white space at the end.  The tokenizers don't count U+001C to U+001F as such.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
LITERAL = "\r"
_TWO_SPACES = re.compile(r"\s\s")
_UNSIGNED = {2: "H", 4: "I"}


def masked_checksum(data: bytes) -> int:
    checksum = zlib.crc32(data)
    return ((checksum >> 15 | checksum << 17) + CHECKSUM_MASK) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    """One record with the given payload."""
    length = len(ids).to_bytes(8, "little")
    return b"".join(
        (length, masked_checksum(length).to_bytes(4, "little"), ids, masked_checksum(ids).to_bytes(4, "little"))
    )


def unframe(data: memoryview, offset: int) -> bytes:
    """The payload of the record at ``offset``; an error if either checksum is wrong."""
    length = bytes(data[offset : offset + 8])
    end = offset + 12 + int.from_bytes(length, "little")
    if masked_checksum(length) != int.from_bytes(data[offset + 8 : offset + 12], "little"):
        raise ValueError(f"damaged record length at byte {offset}")
    ids = bytes(data[offset + 12 : end])
    if masked_checksum(ids) != int.from_bytes(data[end : end + 4], "little"):
        raise ValueError(f"damaged record at byte {offset}")
    return ids


def _byte_letters() -> dict[int, str]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes, in
    ascending order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordEncoder(dict):
    """A byte-level BPE tokenizer that encodes each distinct word once, when it is first looked up.

    Such tokenizers never join a word with white space that follows it, so a
    text can be cut there without changing its tokens.  A key stands for a word
    after a space, or for a word at the begin of a line if it starts with a line
    feed; after a ``LITERAL`` mark it stands for just the text that follows.
    With ``plain`` the strings of special tokens are ordinary text.  Beyond
    ``remembered`` words it starts afresh with the next text.
    """

    def __init__(self, definition: str, plain: bool = False, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        self.merge = self.tokenizer.model.tokenize
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def pack(self, ids: list[int]) -> bytes:
        return array(_UNSIGNED[self.id_bytes], ids).tobytes()

    def __missing__(self, key: str) -> bytes:
        literal = key[:1] == LITERAL
        letters = key.rstrip(SIGNS)
        if key[:1] == "\n" and len(key) > 1:
            packed = self["\n"] + self[LITERAL + key[1:]]
        elif not letters[literal:].isalpha():
            text = key[1:] if literal else key if key == "\n" else " " + key
            packed = self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif len(letters) < len(key):
            # Signs after letters are always tokens of their own.
            packed = self[letters] + self[LITERAL + key[len(letters) :]]
        else:
            spelled = (key[1:] if literal else " " + key).encode().decode("latin-1").translate(BYTE_LETTERS)
            packed = self.pack([token.id for token in self.merge(spelled)])
        self[key] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids, ``id_bytes`` bytes each."""
        if len(self) > self.remembered:
            self.clear()
        if _TWO_SPACES.search(text):
            return b"".join([self[LITERAL + word] for word in _WORDS.findall(text)])
        # White space is single here: each part but the first follows a space or begins a line.
        first, *words = text.replace("\n", " \n").split(" ")
        return (self[LITERAL + first] if first else b"") + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept with its remembered words from task to task."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` and write record and index files.

    Returns the manifest, one row per record file in ascending order of the
    document ids: ``part``, ``name``, ``id_bytes``, ``records`` and ``tokens``.  Only files in
    the manifest count; a repeated task leaves files that nothing names.  Null
    counts as an empty text, whose record has just the end id.  Rows with a null
    id come first; their id is written as the smallest 64-bit number.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), word_encoder(definition)
        end, width = encoder.pack([end_id]), encoder.id_bytes
        system, path = file_system(folder)
        name, index, offset = new_file_name(part, ".records"), [], 0
        with system.open_output_stream(f"{path}/{name}") as file:
            for batch in batches:
                encoded = (encoder.encode(text.as_py() or "") + end for text in batch["text"])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                    index.append((np.iinfo(np.int64).min if doc_id is None else doc_id, offset, len(ids) // width))
                    offset += file.write(frame(ids))
        table = np.array(index, "<i8").reshape(-1, 3)
        with system.open_output_stream(f"{path}/{name}.index") as file:
            file.write(table.tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([part], pa.int32()),
                "name": [name],
                "id_bytes": pa.array([width], pa.int32()),
                "records": [len(table)],
                "tokens": [int(table[:, 2].sum())],
            }
        )

    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, MANIFEST), "manifest")


def read_token_records(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens in all records before it), ``n_tokens`` and ``ids``.

    ``ids`` has 4 bytes for each token, whatever the width in the file; both
    checksums of a record are verified.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.where("records > 0").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for name, width, base in zip(*(column.to_pylist() for column in batch.columns), strict=True):

                def widened(data: memoryview, offset: int, width: int = width) -> bytes:
                    return np.frombuffer(unframe(data, offset), f"<u{width}").astype("<u4").tobytes()

                with system.open_input_stream(f"{path}/{name}.index") as file:
                    index = np.frombuffer(file.read(), "<i8").reshape(-1, 3)
                starts = base + np.cumsum(index[:, 2]) - index[:, 2]
                with system.open_input_file(f"{path}/{name}") as file:
                    for first in range(0, len(index), 1000):
                        rows = index[first : first + 1000]
                        begin = int(rows[0, 1])
                        size = int(rows[-1, 1] + 16 + width * rows[-1, 2]) - begin
                        data = memoryview(file.read_at(size, begin))
                        yield pa.RecordBatch.from_pydict(
                            {
                                "doc_id": pa.array(rows[:, 0]),
                                "start": pa.array(starts[first : first + 1000]),
                                "n_tokens": pa.array(rows[:, 2]),
                                "ids": pa.array([widened(data, int(at) - begin) for at in rows[:, 1]], pa.binary()),
                            }
                        )

    spread = files.select("name", "id_bytes", "base").repartition(max(1, files.count()), "name")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
