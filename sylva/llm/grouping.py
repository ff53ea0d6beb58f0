"""Groups of similar texts, from keys that similar texts are likely to share.

Texts with equal shingle sets form one class, and only classes are compared.
Classes that share a key are candidates; sketches reject most wrong ones, and the
shingle sets of the remaining pairs are compared exactly.

All classes of a key are first compared with its smallest class only, which joins
most groups of near copies in linear work.  Classes that share a key but are still
unconnected then meet in tiles of bounded size.  Sketches tell which of them may
have a partner there, and only these bring their texts along for the exact
comparison.  A tile returns just enough links to connect its classes, so what
passes between the steps never grows with the square of a group, and no link
between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.graph import connected_components
from sylva.llm.storage import stored
from sylva.llm.words import shingle_sets

#: Classes compared with each other in one tile of a key.
TILE_CLASSES = 2000
#: Document ids up to this number (8 bytes each) are broadcast to pick texts; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: Tasks that may share the partners of one document.
SALTS = 16
#: Shingles that one block of a tile may hold.
TILE_SHINGLES = 4_000_000
#: Groups of keys of which each class names its smallest, to tell where a pair is compared already.
KEY_GROUPS = 8


class Closeness(Protocol):
    """Tells from sizes and sketches which sets may be similar enough."""

    def may_link(self, sizes: tuple[int, int], sketches: tuple[bytes, bytes]) -> bool: ...

    def neighbours(self, sizes: np.ndarray, sketches: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Every possible pair once, as ``(one, others)``."""


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and class, those whose key has several classes, with the key's first class."""
    last = None  # key, class and head of the last row so far
    sent = False  # whether that row was returned, its key having several classes by then
    for batch in batches:
        if not batch.num_rows:
            continue
        key, name = batch["key"].to_numpy(), batch["class"].to_numpy()
        if last:
            key, name = np.append(last[0], key), np.append(last[1], name)
        fresh = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))
        key, name = key[fresh], name[fresh]
        starts = np.append(True, key[1:] != key[:-1])
        run = np.cumsum(starts) - 1
        heads = name[starts]
        if last:
            heads[0] = last[2]
        several = np.bincount(run) > 1
        several[0] |= sent
        keep = several[run]
        keep[0] &= not sent
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[keep]), pa.array(name[keep]), pa.array(heads[run][keep])], ["key", "class", "head"]
        )
        last, sent = (key[-1], name[-1], heads[-1]), bool(several[-1])


def _may_link(close: Closeness):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches = (
                zip(batch[f"{kind}_a"].to_pylist(), batch[f"{kind}_b"].to_pylist(), strict=True) for kind in ("size", "sketch")
            )
            keep = pa.array([close.may_link(*pair) for pair in zip(sizes, sketches, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return run


def _with_partners(close: Closeness):
    """The classes of a tile that may be similar to one in another group, by sizes and sketches.

    A pair is left to a smaller key if ``firsts``, some small keys of each class,
    show that both have it.
    """

    def run(key: tuple, tile: pa.Table) -> pa.Table:
        root, own_key = tile["root"].to_numpy(), key[0].as_py()
        firsts = np.stack([tile[f"first_{i}"].to_numpy() for i in range(KEY_GROUPS)], axis=1)
        found = np.zeros(len(tile), bool)
        if root.min() != root.max():
            for one, others in close.neighbours(tile["size"].to_numpy(), tile["sketch"].to_pylist()):
                others = others[root[others] != root[one]]
                others = others[~((firsts[others] == firsts[one]) & (firsts[one] < own_key)).any(axis=1)]
                found[others] = True
                found[one] |= len(others) > 0
        return tile.select(["key", "i", "j", "class", "root"]).filter(pa.array(found))

    return run


def _links_in_tile(width: int, percent: int):
    """Links between classes of different groups, by their texts: enough to connect all that are similar."""

    def run(tile: pa.Table) -> pa.Table:
        sets = list(shingle_sets(tile["text"].combine_chunks(), width))
        size = np.array([len(s) for s in sets])
        order = np.argsort(size, kind="stable")
        size, name = size[order], tile["class"].to_numpy()[order]
        _, group = np.unique(tile["root"].to_numpy()[order], return_inverse=True)
        known, shingle = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        starts, links = np.append(0, np.cumsum(size)), [np.zeros((0, 2), np.int64)]
        held = np.zeros(len(known), np.int32)
        for one in range(len(size) - 1):
            end = int(np.searchsorted(size, size[one] * 100 // percent, side="right"))
            if end == one + 1 or (group[one + 1 : end] == group[one]).all():
                continue
            mine = shingle[starts[one] : starts[one + 1]]
            held[mine] = 1
            common = np.add.reduceat(held[shingle[starts[one + 1] : starts[end]]], starts[one + 1 : end] - starts[one + 1])
            held[mine] = 0
            similar = 100 * common >= percent * (size[one] + size[one + 1 : end] - common)
            joined, first = np.unique(np.where(similar, group[one + 1 : end], group[one]), return_index=True)
            first = first[joined != group[one]] + one + 1
            links.append(np.stack([np.full(len(first), name[one]), name[first]], axis=1))
            group[np.isin(group, joined)] = group[one]
        found = np.sort(np.concatenate(links), axis=1)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return run


def _compared_with_head(runs: DataFrame, classes: DataFrame, close: Closeness, percent: int) -> DataFrame:
    """Pairs of a key's first class and another of its classes that their sketches allow to be similar."""
    pairs = runs.where("class != head").select(F.col("head").alias("a"), F.col("class").alias("b")).distinct()
    for side in ("a", "b"):
        named = classes.select(
            F.col("class").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")
        )
        pairs = pairs.join(named, side)
    fitting = pairs.where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    return fitting.mapInArrow(_may_link(close), "a long, b long")


def _possible_in_tiles(runs: DataFrame, roots: DataFrame, classes: DataFrame, close: Closeness) -> DataFrame:
    """``(key, i, j, class, root)``: classes of different groups that share a key and may be similar, by tile ``key, i, j``."""
    placed = runs.select("key", "class").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class")
    )
    several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rows = stored(placed.join(several.select("key"), "key"), "open")
    group = F.pmod("key", F.lit(KEY_GROUPS))
    smallest = [F.coalesce(F.min(F.when(group == i, F.col("key"))), F.lit((1 << 63) - 1)).alias(f"first_{i}") for i in range(KEY_GROUPS)]
    described = stored(classes.select("class", "size", "sketch").join(rows.groupBy("class").agg(*smallest), "class"), "described")
    blocks = F.ceil(F.greatest(F.count("*") / TILE_CLASSES, F.sum("size") / TILE_SHINGLES)).alias("blocks")
    sizes = rows.join(described.select("class", "size"), "class").groupBy("key").agg(blocks)
    block, other = F.pmod(F.hash("class"), F.col("blocks")), F.explode(F.expr("sequence(0L, blocks - 1)"))
    tiled = (
        rows.join(sizes, "key")
        .select("key", "class", "root", block.alias("block"), other.alias("other"))
        .select("key", "class", "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(described, "class")
    )
    return tiled.groupBy("key", "i", "j").applyInArrow(_with_partners(close), "key long, i long, j long, class long, root long")


def _linked_in_tiles(
    possible: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links ``(a, b)`` between similar classes of different groups."""
    rows = stored(possible.join(classes.select("class", "id"), "class"), "possible")
    tiles = rows.join(_texts_of(rows.select("id"), texts), "id").select("key", "i", "j", "class", "root", "text")
    return stored(tiles.groupBy("key", "i", "j").applyInArrow(_links_in_tile(width, percent), "a long, b long"), "linked")


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts with the given ids, which come from a stored table and may repeat."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _compare_with_first(width: int, percent: int):
    """Rows come as one leading text (no partner) followed by the texts to compare with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading = np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for partner, shingles in zip(batch["b"].to_pylist(), shingle_sets(batch["text"], width), strict=True):
                if partner is None:
                    leading = shingles
                    keep.append(False)
                    continue
                common = len(np.intersect1d(leading, shingles, assume_unique=True))
                keep.append(100 * common >= percent * (len(leading) + len(shingles) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose shingle sets are similar, checked on the texts themselves."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("id").alias(f"id_{side}")), side)
    pairs = stored(pairs.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS))), "pairs")
    texts = _texts_of(pairs.select(F.col("id_a").alias("id")).union(pairs.select("id_b")), texts)
    leading = pairs.select("a", "salt", F.col("id_a").alias("id"), F.lit(None).cast("long").alias("b")).distinct()
    partners = pairs.select("a", "salt", F.col("id_b").alias("id"), "b")
    rows = leading.unionByName(partners).join(texts, "id").select("a", "salt", "b", "text")
    checked = rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())
    return stored(checked.mapInArrow(_compare_with_first(width, percent), "a long, b long"), "similar")


def document_groups(
    signed: DataFrame, classes: DataFrame, keys: DataFrame, texts: DataFrame, close: Closeness, width: int, percent: int
) -> DataFrame:
    """``(id, size, component_id)``: each document with the smallest id that links reach from it.

    ``signed`` has a row ``(id, size, class)`` per document, ``classes`` one row
    ``(class, id, size, sketch)`` per distinct shingle set, ``keys`` the rows
    ``(key, class)``, ``texts`` the rows ``(id, text)``.
    """
    runs = stored(
        keys.repartition("key").sortWithinPartitions("key", "class").mapInArrow(_shared_runs, "key long, class long, head long"), "runs"
    )
    links = _similar(_compared_with_head(runs, classes, close, percent), classes, texts, width, percent)
    roots = connected_components(links)
    possible = _possible_in_tiles(runs.where("class != head"), roots, classes, close)
    links = _linked_in_tiles(possible, classes, texts, width, percent)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))
    # A component is named by its smallest document, a class by its hash.
    grouped = classes.select("class", "id").join(roots.withColumnRenamed("node", "class"), "class", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "class"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "root").select("class", "component_id")
    return signed.join(named, "class", "left").select("id", "size", F.coalesce("component_id", "id").alias("component_id"))
