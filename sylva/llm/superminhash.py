"""Near duplicates by SuperMinHash signatures, banding and exact verification.

Every shingle walks through the slots of the signature in a random order of its
own: in round ``j`` it offers ``j`` plus a random fraction to one slot that it has
not visited, and each slot keeps its smallest offer.  The ranks of one shingle
are thus correlated, and signatures vary less than those of independent hashes.
Once every slot holds an offer from an earlier round, later rounds cannot change
the signature, and the document is done.  Long texts need one or two rounds.

Sets that agree in all slots of some band are candidates.  The share of agreeing
slots, which estimates the similarity, rejects most wrong ones; the full shingle
sets decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.grouping import document_groups
from sylva.llm.storage import stored
from sylva.llm.words import mix, shingle_sets

BANDS, ROWS = 26, 5
SLOTS = BANDS * ROWS
#: Standard deviations by which the share of agreeing slots may fall short of the similarity.
TOLERANCE = 5
#: Shingles whose signatures are made together.
GROUP_SHINGLES = 200_000
_EMPTY = np.uint64(2**64 - 1)
_ROUND_SHIFT = np.uint64(48)


def _draws(shingles: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's offer in a round, and one of the slots that are left to it, counted from ``step`` on."""
    drawn = mix(shingles + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
    offer = (np.uint64(step) << _ROUND_SHIFT) + (drawn >> np.uint64(16))
    return offer, step + ((drawn & np.uint64(0xFFFF)) * np.uint64(SLOTS - step) >> np.uint64(16)).astype(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values for each shingle set; a set without shingles keeps the highest values."""
    signature = np.full((len(sets), SLOTS), _EMPTY)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    offer, slot = _draws(shingles, 0)
    np.minimum.at(signature.reshape(-1), owner * SLOTS + slot, offer)
    order = None  # each shingle's slots, the visited ones first
    for step in range(1, SLOTS):
        unfinished = signature.max(axis=1) >> _ROUND_SHIFT >= step
        going = unfinished[owner]
        if not going.any():
            break
        shingles, owner = shingles[going], owner[going]
        row = np.arange(len(shingles))
        if order is None:
            order, slot = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(shingles), 1)), slot[going]
            order[row, slot] = 0
        elif not going.all():
            order = order[going]
        offer, place = _draws(shingles, step)
        slot = order[row, place].astype(np.int64)
        order[row, place] = order[:, step]
        np.minimum.at(signature.reshape(-1), owner * SLOTS + slot, offer)
    return signature


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = batch["id"], [], 0
            done = 0
            for at, shingles in enumerate(shingle_sets(batch["text"], width), 1):
                sets.append(shingles)
                held += len(shingles)
                if held >= GROUP_SHINGLES or at == len(batch):
                    yield _signed(ids.slice(done, len(sets)), sets)
                    done, sets, held = at, [], 0

    return run


def _signed(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    signature = signatures(sets)
    band = np.arange(BANDS, dtype=np.uint64)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + signature[:, row::ROWS] + band)
    sizes = np.array([len(s) for s in sets])
    sums = np.array([s.sum(dtype=np.uint64) for s in sets]) + sizes.astype(np.uint64)
    sketches = (signature >> np.uint64(8)).astype(np.uint8)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
    columns = [ids, pa.array(sizes), pa.array(mix(sums).view(np.int64)), pa.array([s.tobytes() for s in sketches], pa.binary()), lists]
    return pa.RecordBatch.from_arrays(columns, ["id", "size", "class", "sketch", "keys"])


class SlotAgreement:
    """Closeness by the share of signature slots that agree; a sketch keeps one byte of each slot."""

    def __init__(self, percent: int):
        share = percent / 100
        self.percent = percent
        self.most = SLOTS * (1 - share) + TOLERANCE * (SLOTS * share * (1 - share)) ** 0.5

    def may_link(self, sizes: tuple[int, int], sketches: tuple[bytes, bytes]) -> bool:
        one, other = (np.frombuffer(sketch, np.uint8) for sketch in sketches)
        return int((one != other).sum()) <= self.most

    def neighbours(self, sizes: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(sizes, kind="stable")
        ascending = sizes[order]
        slots = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SLOTS)[order]
        for at, one in enumerate(order[:-1]):
            end = int(np.searchsorted(ascending, sizes[one] * 100 // self.percent, side="right"))
            distance = (slots[at + 1 : end] != slots[at]).sum(axis=1)
            near = distance <= self.most
            yield one, order[at + 1 : end][near]


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, percent: int = 85
) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``width``-word shingles.  Returns one row per document: its
    id, ``n_shingles`` and ``component_id``, the smallest id that can be
    reached through links.  Texts without words, empty texts and null have no
    shingles and link with nothing; a row whose id is null is dropped, as nothing
    could refer to it.  Other columns of ``docs`` are ignored.

    A pair of the lowest accepted similarity of 85% is overlooked by all bands
    with a chance of about one in two million, a more similar one with a much
    smaller chance.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = "id long, size long, class long, sketch binary, keys array<long>"
    signed = stored(texts.mapInArrow(_sign(width), schema), "signed")
    first = [F.first(name).alias(name) for name in ("size", "sketch", "keys")]
    classes = stored(signed.where("size > 0").groupBy("class").agg(F.min("id").alias("id"), *first), "classes")
    # A set so small that one more shingle is too much is similar to its equals only.
    keys = classes.where(f"100 * size >= {percent} * (size + 1)").select(F.explode("keys").alias("key"), "class")
    named = signed.withColumn("class", F.when(F.col("size") > 0, F.col("class")))
    groups = document_groups(named, classes, keys, texts, SlotAgreement(percent), width, percent)
    return groups.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")
