"""Merkle manifest of a table: one digest that pins every row, and a proof for each of them.

Rows are the leaves of one hash tree per group. Each two neighbours are hashed into their
parent, level by level; a last one without a neighbour is hashed alone. The roots of the
groups are the leaves of one more tree.

Trees are stored in blocks of ``BLOCK_HEIGHT`` levels, and the roots of blocks are the leaves
of the next blocks. A block keeps its nodes in van Emde Boas order: the tree is split at half
its height, the upper half is stored first and then each lower one, all split again the same
way. A path from leaf to root then touches few cache lines or pages, whatever their size.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm.scratch import Scratch
from dayloom.sources.tables import read_table

#: A block has at most 2 ** BLOCK_HEIGHT leaves.
BLOCK_HEIGHT = 10
#: Bytes of a digest.
DIGEST = 32

STEP = "struct<left: string, right: string>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 (hex) of a row: each value as UTF-8 byte count, colon and text; null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def addresses(height: int, depth: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Places of nodes in van Emde Boas order, in a complete tree with ``height`` levels below its root.

    ``depth`` counts from the root, ``index`` from the left within a level.
    """
    if not height:
        return np.zeros_like(index)
    upper = (height - 1) // 2
    lower = height - upper - 1
    in_upper = depth <= upper
    out = np.empty_like(index)
    out[in_upper] = addresses(upper, depth[in_upper], index[in_upper])
    below, at = depth[~in_upper] - upper - 1, index[~in_upper]
    tree, within = at >> below, at & ((1 << below) - 1)
    out[~in_upper] = (2 << upper) - 1 + tree * ((2 << lower) - 1) + addresses(lower, below, within)
    return out


@functools.cache
def _levels(height: int) -> list[np.ndarray]:
    """The addresses of each level, leaves first."""
    return [
        addresses(height, np.full(1 << depth, depth), np.arange(1 << depth)) for depth in range(height, -1, -1)
    ]


def build_block(leaves: list[str], height: int) -> bytes:
    """The nodes above and with ``leaves``, in van Emde Boas order; missing ones are zeros."""
    nodes = np.zeros(((2 << height) - 1, DIGEST), np.uint8)
    level = leaves
    for places in _levels(height):
        nodes[places[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
        level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return nodes.tobytes()


def siblings(leaves: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """Addresses of each leaf's left and right siblings, one column per level; -1 where there is none."""
    left, right = np.full((2, leaves, height), -1)
    for level, places in enumerate(_levels(height)[:-1]):
        node = np.arange(leaves) >> level
        beside = np.where((node ^ 1) <= node[-1], places[node ^ 1], -1)
        odd = node & 1 == 1
        left[odd, level], right[~odd, level] = beside[odd], beside[~odd]
    return left, right


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            leaves = block.column("leaves").flatten()
            # A block that is its whole tree is only as high as it needs to be.
            alone = block.column("blocks")[0].as_py() == 1
            height = (len(leaves) - 1).bit_length() if alone else BLOCK_HEIGHT
            nodes = build_block(leaves.field("digest").to_pylist(), height)
            top = int(_levels(height)[-1][0]) * DIGEST
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(c) for c in ("tree", "block", "blocks")),
                    pa.array([height], pa.int32()),
                    pa.array([nodes[top : top + DIGEST].hex()]),
                    pa.array([nodes], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, len(leaves)], pa.int32()), leaves.field("item")),
                ],
                names=["tree", "block", "blocks", "height", "top", "nodes", "items"],
            )


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            items, above = block.column("items").flatten(), block.column("above").flatten()
            nodes, height = block.column("nodes")[0].as_py(), block.column("height")[0].as_py()
            digests = [nodes[at : at + DIGEST].hex() for at in range(0, len(nodes), DIGEST)]
            sides = []
            for side, places in zip(("left", "right"), siblings(len(items), height)):
                upper = np.tile(len(digests) + np.arange(len(above)), (len(items), 1))
                places = np.concatenate([places, upper], axis=1).ravel()
                known = pa.array(digests + above.field(side).to_pylist(), pa.string())
                sides.append(known.take(pa.array(places, mask=places < 0)))
            offsets = pa.array(np.arange(len(items) + 1, dtype=np.int32) * (height + len(above)))
            steps = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["left", "right"]))
            same = pa.array(np.zeros(len(items), np.int64))
            yield pa.RecordBatch.from_arrays(
                [items, *(block.column(c).take(same) for c in ("tree", "subroot", "root")), steps],
                names=["item", "tree", "subroot", "root", "steps"],
            )


def prove_leaves(leaves: DataFrame, finish: Callable[[DataFrame], DataFrame], scratch: Scratch, name: str) -> DataFrame:
    """(item, tree, subroot, root, steps) of each of ``leaves``: (tree, position, size, digest, item).

    Positions run from 0 to the tree's size without gaps. Blocks are built and stored, their
    roots are proved the same way, and each block then extends its own root's proof to its
    leaves. ``finish`` gives (tree, subroot, root, above) for the (tree, top) of whole trees.
    """
    item = leaves.schema["item"].dataType.simpleString()
    blocks = leaves.groupBy(
        "tree",
        F.shiftright("position", BLOCK_HEIGHT).alias("block"),
        (F.shiftright(F.col("size") - 1, BLOCK_HEIGHT) + 1).alias("blocks"),
    ).agg(F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("leaves"))
    built = "tree string, block long, blocks long, height int, top string, nodes binary"
    blocks = scratch.save(blocks.mapInArrow(_build, f"{built}, items array<{item}>"), name)
    if blocks.filter("blocks > 1").isEmpty():
        above = finish(blocks.select("tree", "top"))
        proved = blocks.join(above, "tree")
    else:
        tops = blocks.select("tree", F.col("block").alias("position"), F.col("blocks").alias("size"), F.col("top").alias("digest"), F.col("block").alias("item"))
        above = prove_leaves(tops, finish, scratch, f"{name}-above").withColumnsRenamed({"item": "block", "steps": "above"})
        proved = blocks.join(scratch.save(above, f"{name}-proofs"), ["tree", "block"])
    proved = proved.select("items", "above", "nodes", "height", "tree", "subroot", "root")
    return proved.mapInArrow(_prove, f"item {item}, tree string, subroot string, root string, steps array<{STEP}>")


def number_leaves(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(tree, digest, item) with ``position``, the place in its tree by ``order``, and the tree's ``size``.

    Leaves are stored in ranges over all trees, and the sizes of these ranges give each one's
    first position, so no task has to see a whole tree.
    """
    number = F.monotonically_increasing_id()
    ordered = leaves.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order")
    stored = scratch.save(
        ordered.select("tree", "digest", "item", F.shiftright(number, 33).alias("range"), number.bitwiseAND((1 << 33) - 1).alias("place")),
        name,
    )
    ranges = stored.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "tree", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("start"), F.sum("rows").over(tree).alias("size")
    )
    return stored.join(starts, ["tree", "range"]).select("tree", "digest", "item", "size", (F.col("start") + F.col("place")).alias("position"))


def manifest(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """``item`` (a struct of the columns of ``rows``), subroot, root and steps of each row.

    Column ``leaf`` holds the rows' digests. Each value of ``group``, null included, has a tree
    of its own with its leaves by ``order`` and then by digest, nulls first; groups are ordered
    the same way. Repeated rows are leaves of their own. An empty table gives no rows. All
    columns travel with the leaves, so ``rows`` should have keys and no texts.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    leaves = scratch.save(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`")), F.lit("")).alias("tree"),
            F.struct(*(F.col(f"`{c}`") for c in [*order, leaf])).alias("order"),
            F.col(f"`{leaf}`").alias("digest"),
            F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("item"),
        ),
        "leaves",
    )

    def join_groups(trees: DataFrame) -> DataFrame:
        named = trees.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest"), F.struct("tree", "top").alias("item"))
        proved = prove_leaves(number_leaves(named, scratch, "ordered-groups"), join_nothing, scratch, "groups")
        return proved.select("item.tree", F.col("item.top").alias("subroot"), "root", F.col("steps").alias("above"))

    def join_nothing(trees: DataFrame) -> DataFrame:
        return trees.select("tree", F.col("top").alias("subroot"), F.col("top").alias("root"), F.array().cast(f"array<{STEP}>").alias("above"))

    return prove_leaves(number_leaves(leaves, scratch, "ordered"), join_groups, scratch, "blocks").drop("tree")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    beside = lambda side: F.coalesce(side, F.lit(""))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(beside(s["left"]), node, beside(s["right"])), 256))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the root of all; a seventh of them after a change of n_chars."""
    docs = read_table(spark, data_dir, "documents")
    digest = lambda n_chars: row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("changed")
    )
    proved = manifest(leaves, "leaf", "lang", ["doc_id"])
    beside = F.transform("steps", lambda s: F.concat(F.coalesce(s["left"], F.lit("")), F.coalesce(s["right"], F.lit(""))))
    return proved.withColumn("folded_root", fold(F.coalesce("item.changed", "item.leaf"), F.col("steps"))).select(
        "item.doc_id",
        "item.leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
