"""A Merkle manifest of a table, with a proof for every row.

Rows are leaves, grouped into one tree per partition value (a language, say);
the partition roots are the leaves of a last tree.  A node is the hash of up to
eight consecutive nodes below it.  Trees are evaluated by time-forward
processing.  Nodes are labelled level by level, and a priority queue ordered by
label delivers the digests of the children when it is their parent's turn.  A
sweep in reversed label order then hands each node the rest of its proof, which
it extends for its children.

Spark sorts the leaves and cuts each tree into blocks of whole subtrees, one task
group each.  The tops of the blocks are the leaves of a smaller tree that is
treated alike, so a queue never holds more than one block, and a tree of any
size takes a few passes over short rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.storage import extended, stored

FANOUT = 8
#: Levels of a tree that one block covers.
BLOCK_LEVELS = 4
#: For each level from the leaf up: the node's place in its run, and the digests of its siblings, joined.
PROOF = "places array<int>, siblings array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(n_leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while n_leaves > 1:
        n_leaves, levels = -(-n_leaves // FANOUT), levels + 1
    return levels


def rise(leaves: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The block's top digest, and for each node, in label order, the digests below it.

    Messages to parents wait in a queue ordered by the parent's label and the
    sender.
    """
    runs: dict[tuple[int, int], list[str]] = {}
    if not levels:
        return leaves[0], runs
    queue = [((1, i // FANOUT), i, leaf) for i, leaf in enumerate(leaves)]
    while True:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        runs[label] = run
        top = digest("".join(run))
        level, node = label
        if level == levels:
            return top, runs
        heapq.heappush(queue, ((level + 1, node // FANOUT), node, top))


def fall(runs: dict[tuple[int, int], list[str]], levels: int, places: list[int], siblings: list[str]) -> list[tuple]:
    """The proof ``(places, siblings)`` of each leaf; the arguments give that of the block's top."""
    waiting = {(levels, 0): (places, siblings)}
    for (level, node), run in reversed(runs.items()):
        places, siblings = waiting.pop((level, node))
        for place in range(len(run)):
            others = "".join(run[:place] + run[place + 1 :])
            waiting[level - 1, node * FANOUT + place] = ([place, *places], [others, *siblings])
    return [waiting[0, i] for i in range(len(waiting))]


def climb(leaf: str, places: Sequence[int], siblings: Sequence[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for place, others in zip(places, siblings, strict=True):
        cut = 64 * place
        leaf = digest(others[:cut] + leaf + others[cut:])
    return leaf


def _numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``node``, the row's place within its tree from 0 on, and ``size``, the tree's number of rows.

    Rows are range-partitioned, so a tree with most of the rows spreads over
    many tasks; only counts per task and tree are summed up.
    """
    keys = [F.col(tree).asc_nulls_first(), *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("part", F.shiftright("at", 33)), "sorted")
    runs = placed.groupBy("part", tree).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy(tree)
    before = F.coalesce(F.sum("n").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("part").alias("task"), F.col(tree).alias("of"), "first", before.alias("before"), F.sum("n").over(of_tree).alias("size"))
    joined = placed.join(runs, (F.col("part") == F.col("task")) & F.col(tree).eqNullSafe(F.col("of")))
    return joined.select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("node"), "size")


def _tops(most: int, key: tuple, block: pa.Table) -> pa.Table:
    size = block["size"][0].as_py()
    leaves = block.sort_by("node")["digest"].to_pylist()
    top, _ = rise(leaves, min(most, height(size)))
    return pa.table({"tree": pa.array([key[0].as_py()], pa.int64()), "node": [key[1].as_py()], "size": [-(-size // FANOUT**most)], "digest": [top]})


def _proofs(most: int, key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    levels = min(most, height(block["size"][0].as_py()))
    _, runs = rise(block["digest"].to_pylist(), levels)
    places, siblings = zip(*fall(runs, levels, above["places"][0].as_py(), above["siblings"][0].as_py()), strict=True)
    proofs = {
        "roots": pa.array([above["roots"][0].as_py()] * len(block), pa.list_(pa.string())),
        "places": pa.array(places, pa.list_(pa.int32())),
        "siblings": pa.array(siblings, pa.list_(pa.string())),
    }
    for name, column in proofs.items():
        block = block.append_column(name, column)
    return block.drop_columns(["block"])


def _at_the_top(tops: DataFrame) -> DataFrame:
    """Roots that are part of no other tree: nothing follows in a proof."""
    nothing = [F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("siblings")]
    return tops.select("tree", "node", F.array("digest").alias("roots"), *nothing)


def prove(nodes: DataFrame, above_roots: Callable[[DataFrame], DataFrame] = _at_the_top) -> DataFrame:
    """Add ``roots``, ``places`` and ``siblings`` to the leaves ``(tree, node, size, digest)`` of some trees.

    ``node`` counts a tree's leaves from 0 on, ``size`` is their number.
    ``above_roots`` gives the trees' own proofs, if they are leaves of
    another tree in turn; ``roots`` then lists the roots from the nearest on.
    """
    levels = BLOCK_LEVELS
    blocks = nodes.withColumn("block", F.expr(f"node div {FANOUT**levels}"))

    def top(key: tuple, block: pa.Table) -> pa.Table:
        return _tops(levels, key, block)

    def proofs(key: tuple, block: pa.Table, above: pa.Table) -> pa.Table:
        return _proofs(levels, key, block, above)

    tops = stored(blocks.groupBy("tree", "block").applyInArrow(top, "tree long, node long, size long, digest string"), "tops")
    above = above_roots(tops) if tops.where("size > 1").isEmpty() else prove(tops, above_roots)
    above = stored(above.select("tree", F.col("node").alias("block"), "roots", "places", "siblings"), "above")
    pairs = blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return pairs.applyInArrow(proofs, extended(nodes, f"roots array<string>, {PROOF}"))


def row_digest(*columns: Column) -> Column:
    """Hash of a row's values: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def merkle_manifest(rows: DataFrame, partition: str, order: str, *keep: str) -> DataFrame:
    """Roots and proofs of rows with a ``leaf`` digest: ``(order, *keep, leaf, subroot, root, places, siblings)``.

    One tree per value of ``partition`` (null is a value) holds its rows in
    ascending order of ``order``, equal ones by digest; its root is ``subroot``.
    The subroots, in ascending order of the values, null first, form the tree of
    ``root``.  A proof leads from the leaf through the subroot to the root.  An
    empty table gives an empty manifest.
    """
    kept = [name for name in dict.fromkeys((partition, order, *keep, "leaf"))]
    leaves = _numbered(rows.select(*kept), partition, [F.col(order).asc_nulls_first(), F.col("leaf")])
    values = leaves.where("node = 0").select(F.col(partition).alias("value"), F.lit(0).alias("all"))
    numbers = stored(_numbered(values, "all", [F.col("value").asc_nulls_first()]), "partitions")
    trees = numbers.select("value", F.col("node").alias("tree"))
    leaves = leaves.join(trees, F.col(partition).eqNullSafe(F.col("value"))).drop("value")

    def partition_proofs(tops: DataFrame) -> DataFrame:
        sizes = numbers.select(F.col("node").alias("tree"), F.col("size").alias("all_trees"))
        subroots = tops.join(sizes, "tree").select(
            F.lit(0).cast("long").alias("tree"), F.col("tree").alias("node"), F.col("all_trees").alias("size"), "digest"
        )
        return prove(subroots).select(
            F.col("node").alias("tree"), F.lit(0).cast("long").alias("node"),
            F.concat(F.array("digest"), "roots").alias("roots"), "places", "siblings",
        )

    proven = prove(stored(leaves.withColumn("digest", F.col("leaf")), "leaves"), partition_proofs)
    return proven.select(*kept, F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "places", "siblings")


def folded_roots(proven: DataFrame, leaf: str) -> DataFrame:
    """Add ``folded_root``, the root that follows from the digest in column ``leaf`` and the row's proof."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in (leaf, "places", "siblings"))
            roots = pa.array([climb(*row) for row in zip(*columns, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, roots], [*batch.schema.names, "folded_root"])

    return proven.mapInArrow(run, extended(proven, "folded_root string"))
