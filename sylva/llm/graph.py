"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.storage import stored

#: Tasks that may share the links of one node.
SALTS = 16
#: Links that one task contracts, about 250 bytes each.
TASK_LINKS = 250_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each ``TASK_LINKS`` rows by links from every node to the smallest node it reaches through them."""
    parent: dict[int, int] = {}
    taken = 0

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    def stars() -> pa.RecordBatch:
        pairs = [(node, top) for node in parent if (top := root(node)) != node]
        nodes, roots = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])

    for batch in batches:
        if taken and taken + len(batch) > TASK_LINKS:
            yield stars()
            parent.clear()
            taken = 0
        taken += len(batch)
        for one, other in zip(batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True):
            low, high = sorted((root(one), root(other)))
            parent[high] = low
    yield stars()


def _contracted(links: DataFrame) -> tuple[DataFrame, bool]:
    """Stars with the same components as the stored ``links``, and whether one task saw all links, so that each node has its root."""
    tasks = links.count() // TASK_LINKS + 1
    return stored(links.coalesce(tasks).mapInArrow(_contract, "node long, root long"), "links"), tasks == 1


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one root and no root has another."""
    parents = stars.unionByName(stars.select(F.col("root").alias("node"), "root"))
    return parents.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").isEmpty()


def _beside(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Join each node's links with its one row of ``lowest``; the links of one node spread over several tasks."""
    share = F.pmod(F.hash("root"), F.lit(SALTS)).alias("share")
    copies = lowest.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("share"))
    return links.select("*", share).join(copies, ["node", "share"]).drop("share")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: ``(node, root)``.

    ``links`` is a stored table with the long columns ``a`` and ``b``.  A node that is its own
    root, or that has no link, is absent; an empty table gives an empty table.
    Links are first contracted within tasks of bounded size; if they fit in one,
    that is all.  Otherwise each pass moves a
    node's larger neighbours, then its smaller ones, to its smallest neighbour,
    so the number of passes grows with the logarithm of the longest chain, and
    no pass gathers a node's neighbours in one place.
    """
    stars, whole = _contracted(links.select(F.col("a").alias("node"), F.col("b").alias("root")))
    while not whole and not _settled(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = _beside(both.where("root > node"), lowest).select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = stored(larger.distinct(), "links")
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (
            _beside(larger, lowest)
            .where("root != low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(lowest.select("node", F.col("low").alias("root")))
        )
        stars, whole = _contracted(stored(smaller.distinct(), "links"))
    return stars.distinct()
