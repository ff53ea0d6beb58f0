"""Documents whose word-shingle sets have a high Jaccard similarity, by a parity-sketch join.

Every shingle is a 64-bit hash.  A set's sketch splits the hash range into
segments and keeps the XOR of the hashes in each.  One shingle that only one
of two sets holds changes one segment, so the number of differing segments
(the sketches' Hamming distance) is at most the size of the sets' symmetric
difference, which the similarity and the sizes bound.  By the pigeonhole
principle similar sets therefore agree in whole segments, and an equi-join on
segments finds them.  Sets meet in size bands, each with its own segment count.

1. Documents with equal shingle sets form one class; only classes are joined.
2. Classes that share a segment are candidates.  A one-bit-per-segment sketch
   with about as many segments as shingles rejects most wrong candidates by
   its Hamming distance, which is again a lower bound.
3. The shingle sets of the remaining pairs are compared exactly.

Segments that very many classes share (a line that many documents quote) count
like any other: long texts agree in few segments, which can be just these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.grouping import document_groups
from sylva.llm.storage import stored
from sylva.llm.words import mix, shingle_sets

#: Chance to overlook a pair with the lowest accepted similarity and the most unequal sizes.
MISS_CHANCE = 1e-6


@lru_cache(maxsize=None)
def segment_count(band: int, percent: int) -> int:
    """Segments for pairs whose smaller set has 2**band to 2**(band+1)-1 shingles.

    A pair is overlooked if each segment that holds common shingles also holds
    a differing one.
    """
    count = 16
    while True:
        chances = []
        for size in (1 << band, (2 << band) - 1):
            both = size + size * 100 / percent
            common = both * percent / (100 + percent)
            untouched = math.exp(-(both - 2 * common) / count)
            chances.append((1 - untouched) ** (count * -math.expm1(-common / count)))
        if max(chances) <= MISS_CHANCE:
            return count
        count += 1 + count // 50


def bands(size: int, percent: int) -> list[int]:
    """Size bands in which a set of ``size`` shingles meets its partners."""
    own = size.bit_length() - 1
    smallest_partner = -(-size * percent // 100)
    return list(range(smallest_partner.bit_length() - 1, own + 1))


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key for each non-empty segment of the set, in every band it belongs to."""
    keys = []
    for band in bands(len(shingles), percent):
        count = np.uint64(segment_count(band, percent))
        segment = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        parity = np.bitwise_xor.reduceat(shingles, starts)
        keys.append(mix(parity + mix(segment[starts] + np.uint64(band << 40))))
    return np.concatenate(keys)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each segment, one bit each; a power of two of segments."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    position = (shingles >> np.uint64(20)) & np.uint64(bits - 1)
    return np.packbits((np.bincount(position.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def fold(sketch: bytes, length: int) -> np.ndarray:
    """The sketch with ``length`` bytes, as if it had been made with so few segments."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, length), axis=0)


def sketch_distance(one: bytes, other: bytes) -> int:
    """Number of differing parities; at most the size of the symmetric difference."""
    length = min(len(one), len(other))
    return int(np.bitwise_count(fold(one, length) ^ fold(other, length)).sum())


def _set_class(shingles: np.ndarray) -> int:
    total = mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
    return int(total.view(np.int64)[0])


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [
                (len(s), _set_class(s), bit_sketch(s)) if len(s) else (0, None, None)
                for s in shingle_sets(batch["text"], width)
            ]
            sizes, classes, sketches = zip(*signed, strict=True) if signed else ((), (), ())
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(classes, pa.int64()),
                pa.array(sketches, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "size", "class", "sketch"])

    return run


def _segments(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, classes, seen = [], [], set()
            for shingles in shingle_sets(batch["text"], width):
                if 100 * len(shingles) < percent * (len(shingles) + 1):
                    continue  # so small a set is similar to its equals only
                name = _set_class(shingles)
                if name not in seen:
                    seen.add(name)
                    keys.append(segment_keys(shingles, percent).view(np.int64))
                    classes.append(np.full(len(keys[-1]), name))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(classes))], ["key", "class"]
                )

    return run


class ParityDistance:
    """Closeness by the Hamming distance of the sketches, a lower bound of the symmetric difference."""

    def __init__(self, percent: int):
        self.percent = percent

    def most(self, sizes):
        """Largest symmetric difference that sets with these sizes in total may have."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def may_link(self, sizes: tuple[int, int], sketches: tuple[bytes, bytes]) -> bool:
        return sketch_distance(*sketches) <= self.most(sum(sizes))

    def neighbours(self, sizes: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(sizes, kind="stable")
        ascending, folded, length, first = sizes[order], None, 0, 0
        for at, one in enumerate(order[:-1]):
            if len(sketches[one]) != length:
                # Sketches grow with the sets, so all later ones are at least as long.
                length, first = len(sketches[one]), at
                folded = np.stack([fold(sketches[j], length) for j in order[at:]])
            end = int(np.searchsorted(ascending, sizes[one] * 100 // self.percent, side="right"))
            others = order[at + 1 : end]
            distance = np.bitwise_count(folded[at + 1 - first : end - first] ^ folded[at - first]).sum(axis=1)
            near = distance <= self.most(sizes[one] + sizes[others])
            yield one, others[near]


def similar_document_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``width``-word shingles.  Returns one row per document:
    its id, ``n_shingles`` and ``component_id``, the smallest id that can be
    reached through links.  Texts without words, empty texts and null have
    no shingles and link with nothing; a row whose id is null is dropped, as
    nothing could refer to it.  Other columns of ``docs`` are ignored.

    A pair of the lowest accepted similarity is overlooked with a chance of
    about one in a million, a more similar one with a much smaller chance.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    signed = stored(texts.mapInArrow(_sign(width, percent), "id long, size long, class long, sketch binary"), "signed")
    classes = stored(
        signed.where("size > 0")
        .groupBy("class")
        .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")),
        "classes",
    )
    keys = texts.mapInArrow(_segments(width, percent), "key long, class long")
    groups = document_groups(signed, classes, keys, texts, ParityDistance(percent), width, percent)
    return groups.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")
