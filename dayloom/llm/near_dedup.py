"""Near duplicates: an exact Jaccard join over word shingles with token-combination prefixes.

Shingles are ordered by how often they occur, rare ones first. Two sets as similar as asked must
share something among their first shingles in that order, so only those are indexed, and what
many unlike texts quote is hardly ever among them. A rare shingle is indexed by itself. Where a document runs out of rare shingles its
prefix is extended into the frequent ones, which are indexed in pairs of neighbours: few
documents share such a pair, and a longer prefix makes up for the pairs that a difference
breaks. Candidates are then verified on their whole shingle sets.

Copies and members of one component are never expanded into all pairs: documents with the
same set are one node, nodes are first compared with the likeliest partner only, and just the
pairs that these links leave in different components are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dayloom.llm.components import connected_components
from dayloom.llm.families import family_links, find_families, pairs_apart
from dayloom.llm.key_filter import KeyFilter, from_likely_texts, likely_texts
from dayloom.llm.scratch import Scratch
from dayloom.llm.words import LOWER, chunks, hash_windows, hash_words, mix, split_words
from dayloom.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Shingles are counted in so many cells, whatever the size of the corpus. The larger it is, the
#: more evenly single shingles fill them, and the smaller the share of documents that stands out.
CELL_BITS = 20
#: Counts are stored in blocks of so many cells.
BLOCK_CELLS = 1 << 12
#: A cell is frequent if it holds this share of all documents.
FREQUENT_SHARE = 0.01
FREQUENT = 255
#: Steps by which other cells are ordered, for each doubling of their count.
STEPS = 4
SLICES = 64
#: Rounds of likely partners end once one links no more than this share of them, or of all nodes.
LIKELY_SHARE = 0.002


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, lower-cased in A to Z.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words, LOWER)
    runs = hash_windows(hashes, SHINGLE_WORDS)
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:]):
        n = int(high - low)
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(runs[low : high - SHINGLE_WORDS + 1]))
        else:
            sets.append(hash_windows(hashes[low:high], n) + np.uint64(n) if n else np.zeros(0, np.uint64))
    return sets


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text: a hash of its set, and the set's size; then how full the cells are, by block."""
    names = ["key", "doc_id", "node", "size", "block", "counts"]
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for part in chunks(batch):
            sets = shingle_sets(part.column("text"))
            np.add.at(counts, (np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
            arrays = [
                part.column("key"),
                part.column("doc_id"),
                pa.array(np.array([_node(tokens) for tokens in sets], np.uint64).view(np.int64)),
                pa.array(np.array([len(tokens) for tokens in sets], np.int64)),
                pa.nulls(part.num_rows, pa.int64()),
                pa.nulls(part.num_rows, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    blocks = np.minimum(counts, 0xFFFF).astype(np.uint16).reshape(-1, BLOCK_CELLS)
    found = np.flatnonzero(blocks.any(axis=1))
    none = pa.nulls(len(found), pa.int64())
    held = pa.array([blocks[i].tobytes() for i in found], pa.binary())
    yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(found), held], names=names)


def _full_cells(described: DataFrame, shingles: int) -> pa.Table:
    """(cell, count) of the cells that hold clearly more than their share of all ``shingles``."""
    usual = shingles / (1 << CELL_BITS)
    least = usual + 6 * usual**0.5 + 16

    def add_up(blocks: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK_CELLS, np.int64)
        for counts in blocks.column("counts").to_pylist():
            total += np.frombuffer(counts, np.uint16)
        full = np.flatnonzero(total >= least)
        return pa.table({"cell": full + blocks.column("block")[0].as_py() * BLOCK_CELLS, "count": total[full]})

    blocks = described.filter("block IS NOT NULL").select("block", "counts")
    return blocks.groupBy("block").applyInArrow(add_up, "cell long, count long").toArrow()


def order_cells(cells: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The place of every cell in the order of shingles: 0 for those not given, ``FREQUENT`` at most."""
    places = np.zeros(1 << CELL_BITS, np.uint8)
    places[cells] = np.minimum(1 + STEPS * np.log2(np.maximum(counts, 1)), FREQUENT - 1)
    places[cells[counts >= max(32, FREQUENT_SHARE * texts)]] = FREQUENT
    return places


def _node(tokens: np.ndarray) -> int:
    """Names a shingle set: documents with the same set are one node."""
    return int(mix(tokens).sum()) ^ len(tokens)


def signatures(tokens: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single rare shingles and pairs of frequent ones that index one set.

    Of n shingles a similar set lacks at most a quarter, so one of the first n / 4 + 1 is
    shared. With only r rare ones, sharing none of them, differences break at most
    n / 2 - 2 r neighbouring pairs of frequent ones, so that one more pair must be shared.
    """
    n = len(tokens)
    place = places[(tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    often = place == FREQUENT
    rare = tokens[~often]
    if place.any():
        rare = rare[np.argsort(place[~often], kind="stable")]
    lacking = n - -(-n * SIMILAR_PERCENT // 100)
    if len(rare) > lacking:
        return rare[: lacking + 1], rare[:0]
    common = tokens[often][: max(2, n // 2 - 2 * len(rare) + 2)]
    return rare, mix(common[:-1] * np.uint64(0x9E3779B97F4A7C15) + common[1:])


def _index(cells: np.ndarray, counts: np.ndarray, texts: int, copies: dict[int, int]):
    """Index rows of each text but those whose set ``copies`` assigns to another key.

    ``beyond`` is how many shingles are not indexed by themselves, and ``complete`` tells that
    these are just the frequent ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = order_cells(cells, counts, texts)
        for batch in batches:
            for part in chunks(batch):
                found, slices, nodes, sizes, beyond, complete, count = [], [], [], [], [], [], []
                for key, tokens in zip(part.column("key").to_pylist(), shingle_sets(part.column("text"))):
                    if len(tokens) < 3:
                        continue
                    node = np.array(_node(tokens), np.uint64).view(np.int64)
                    if copies.get(int(node), key) != key:
                        continue
                    single, pairs = signatures(tokens, places)
                    found += [single, pairs]
                    slices += [np.zeros(len(single), np.int32), np.full(len(pairs), 1 + int(node) % SLICES, np.int32)]
                    nodes.append(node)
                    sizes.append(len(tokens))
                    beyond.append(len(tokens) - len(single))
                    complete.append(len(pairs) > 0)
                    count.append(len(single) + len(pairs))
                if nodes:
                    arrays = [
                        np.concatenate(found).view(np.int64),
                        np.concatenate(slices),
                        np.repeat(np.array(nodes, np.int64), count),
                        np.repeat(np.array(sizes, np.int32), count),
                        np.repeat(np.array(beyond, np.int32), count),
                        np.repeat(np.array(complete, bool), count),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a) for a in arrays], names=["signature", "slice", "node", "size", "beyond", "complete"]
                    )

    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are similar; a run of rows with one ``b`` hashes it once."""
    last, other = None, None
    for batch in batches:
        for part in chunks(batch, "text_a"):
            keep = []
            for tokens, b, row in zip(shingle_sets(part.column("text_a")), part.column("b").to_pylist(), range(part.num_rows)):
                if b != last:
                    last, other = b, shingle_sets(part.column("text_b").slice(row, 1))[0]
                shared = len(np.intersect1d(tokens, other, assume_unique=True))
                keep.append(100 * shared >= SIMILAR_PERCENT * (len(tokens) + len(other) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep))


#: Sets of so many shingles and with so many shared index entries can still be similar: the
#: entries and the shingles beyond them must make up 3 / 7 of both sets. If all rare shingles of
#: both are indexed, what else they share is frequent, and neither shares more than it has.
CAN_BE_SIMILAR = f"""
    100 * least(size_a, size_b) >= {SIMILAR_PERCENT} * greatest(size_a, size_b)
    AND {100 + SIMILAR_PERCENT} * (
        entries + if(complete_a AND complete_b, least(beyond_a, beyond_b), greatest(beyond_a, beyond_b))
    ) >= {SIMILAR_PERCENT} * (size_a + size_b)
"""
#: What an index entry tells about its node.
ABOUT = ["size", "beyond", "complete"]


def _ends(a: str, b: str) -> list[Column]:
    """The nodes of a pair and what is known about them, from structs or columns named so."""
    return [F.col(f"{at}{c}").alias(name) for at, end in ((a, "a"), (b, "b")) for c, name in
            (("node", end), *((c, f"{c}_{end}") for c in ABOUT))]


def _node_texts(keyed: DataFrame, active: DataFrame) -> DataFrame:
    """(node, text) of the nodes in ``active``, a stored table of node and key."""
    return likely_texts(keyed, KeyFilter(active)).join(active, "key").select("node", "text")


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            sets = shingle_sets(part.column("text"))
            ends = np.cumsum([0] + [len(tokens) for tokens in sets])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], names=["node", "shingles"])


def _members(keyed: DataFrame, nodes: DataFrame, families: DataFrame, scratch: Scratch) -> DataFrame:
    """``families`` with the distinct shingles of each node."""
    active = scratch.save(nodes.join(families, "node", "left_semi").select("node", "key"), "member-nodes")
    # Rows repeated in the corpus have one key and text.
    texts = _node_texts(keyed, active).dropDuplicates(["node"])
    return scratch.save(texts.mapInArrow(_shingle_lists, "node long, shingles array<long>").join(families, "node"), "members")


def sketch(tokens: np.ndarray) -> bytes:
    """For each of 2 to 4 bits a shingle: whether an odd number of shingles falls on it."""
    bits = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """At most as many shingles as lie in only one of the two sets. The longer sketch is folded."""
    long, short = (np.frombuffer(x, np.uint8) for x in ((a, b) if len(a) > len(b) else (b, a)))
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            sets = shingle_sets(part.column("text"))
            arrays = [part.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "size", "sketch"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("sizes").to_pylist()
        sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
        near = [(100 + SIMILAR_PERCENT) * differing_bits(*two) <= (100 - SIMILAR_PERCENT) * n for n, two in zip(sizes, sketches)]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _near_by_sketch(pairs: DataFrame, keyed: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``pairs`` (a, b) without most of those that aren't similar, and with all that are.

    Only short sketches of the sets are moved for it, no texts.
    """
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    active = scratch.save(nodes.join(used, "node", "left_semi").select("node", "key"), "sketched-nodes")
    drawn = from_likely_texts(keyed, KeyFilter(active), _sketches, "key long, size long, sketch binary")
    # Rows repeated in the corpus have one key and text.
    drawn = scratch.save(drawn.join(active, "key").dropDuplicates(["node"]).select("node", "size", "sketch"), "sketches")
    both = pairs.join(drawn.toDF("a", "size_a", "sketch_a"), "a").join(drawn.toDF("b", "size_b", "sketch_b"), "b")
    both = both.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "sketch_a", "sketch_b")
    return scratch.save(both.mapInArrow(_near, "a long, b long"), "near-by-sketch")


def _verified(pairs: DataFrame, keyed: DataFrame, nodes: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar. Only their texts are moved."""
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    active = scratch.save(nodes.join(used, "node", "left_semi").select("node", "key"), f"{name}-nodes")
    texts = scratch.save(_node_texts(keyed, active), f"{name}-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    similar = scratch.save(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long"), name)
    scratch.drop(f"{name}-nodes", f"{name}-texts")
    return similar


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles, component, component_id) of every row.

    ``key`` is a hash of id and text that names the row; ``component`` names its component,
    and component_id is the smallest doc_id there. Texts without words, null ones included,
    are linked with nothing. Repeated rows share a component, and a null id never names one
    that has another. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = scratch.save(
        keyed.mapInArrow(_describe, "key long, doc_id long, node long, size long, block long, counts binary"), "sets"
    )
    rows = described.filter("block IS NULL").drop("block", "counts")
    total, shingles = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    full = _full_cells(described, shingles)
    cells, counts = (full.column(c).to_numpy() for c in ("cell", "count"))
    nodes = scratch.save(
        rows.filter("size > 0")
        .groupBy("node")
        .agg(F.min("key").alias("key"), F.min("doc_id").alias("lowest"), F.count("*").alias("copies")),
        "nodes",
    )
    often = nodes.filter(F.col("copies") >= max(2, FREQUENT_SHARE / 10 * total))
    copies = {r["node"]: r["key"] for r in often.select("node", "key").collect()}
    group = W.partitionBy("signature", "slice")
    shared = scratch.save(
        keyed.select("key", "text")
        .mapInArrow(_index(cells, counts, total, copies), "signature long, slice int, node long, size int, beyond int, complete boolean")
        .withColumn("first", F.min("node").over(group))
        .withColumn("last", F.max("node").over(group))
        .filter("slice > 0 OR first < last")
        # Copies have the same entries. These lie together here, so nothing moves for it.
        .distinct()
        .withColumn("root", F.col("node"))
        .withColumn("low", F.min(F.struct("root", "node", *ABOUT)).over(group))
        .select("signature", "node", "root", "low", *ABOUT),
        "shared",
    )
    scratch.free_shuffles()
    links = _all_links(keyed, nodes, shared, scratch)
    roots = connected_components(links, scratch, "all")
    found = nodes.join(roots, "node", "left").select("node", "lowest", F.coalesce("root", "node").alias("component"))
    lowest = found.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = scratch.save(found.join(lowest, "component").select("node", "component", "component_id"), "components")
    scratch.drop_others("sets", "components")
    return rows.join(named, "node", "left").select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "key").alias("component"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _all_links(keyed: DataFrame, nodes: DataFrame, shared: DataFrame, scratch: Scratch) -> DataFrame:
    """Verified pairs of nodes that connect all that similar pairs connect.

    ``shared`` has the index entries and, for the first round, the lowest node beside each. That
    of a pair of frequent shingles is the lowest of a slice only, so a second round always follows.
    In each round every index entry proposes the first node of its lowest component to the
    nodes of other components, and each node tries the new partners that most entries
    propose: one at first, then 4, 16, and so on. Large groups of near copies grow together this
    way in a few rounds of as many comparisons as they have members. When a round links hardly
    any more, all pairs that still lie in different components and can be similar are decided:
    within large families by their differences, all others by comparing the texts.
    """
    links, tried, turn, apart, total = None, None, 0, shared, nodes.count()
    while True:
        turn += 1
        if links is not None:
            # Components only grow, so signatures that lie in a single one are done with.
            roots = scratch.save(connected_components(links, scratch, f"components-{turn}"), f"roots-{turn}")
            labelled = apart.drop("root", "low").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            labelled = scratch.save(labelled, f"labelled-{turn}")
            scratch.drop(f"apart-{turn - 1}", "shared")
            low = F.min(F.struct("root", "node", *ABOUT)).alias("low")
            ends = labelled.groupBy("signature").agg(low, F.max("root").alias("high")).filter("low.root < high")
            ends = scratch.save(ends.select("signature", "low"), f"ends-{turn}")
            apart = scratch.save(labelled.join(ends, "signature"), f"apart-{turn}")
            scratch.drop(f"ends-{turn}", f"labelled-{turn}")
        proposed = (
            apart.filter("root <> low.root")
            .groupBy(*_ends("", "low."))
            .agg(F.count("*").alias("entries"))
            .filter(CAN_BE_SIMILAR)
        )
        if tried is not None:
            proposed = proposed.join(tried, ["a", "b"], "left_anti")
        likeliest = F.row_number().over(W.partitionBy("a").orderBy(F.desc("entries"), "b"))
        partners = proposed.withColumn("nth", likeliest).filter(F.col("nth") <= 4 ** (turn - 1)).select("a", "b")
        partners = scratch.save(partners, f"partners-{turn}")
        found = _verified(partners, keyed, nodes, scratch, f"links-{turn}")
        grown = LIKELY_SHARE * max(partners.count(), total) < found.count()
        links = found if links is None else links.union(found)
        tried = partners if tried is None else tried.union(partners)
        if turn > 1 and not grown:
            break

    return links.union(_remaining_links(apart, tried, keyed, nodes, scratch))


def _remaining_links(apart: DataFrame, tried: DataFrame, keyed: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs that connect what similar pairs of different components connect."""
    families = scratch.save(find_families(apart), "families")
    in_families, members = family_links(_members(keyed, nodes, families, scratch), SIMILAR_PERCENT, scratch)
    labels = scratch.save(members.select("node", F.xxhash64("family").alias("label")), "labels")
    scratch.drop("member-nodes", "members", "centres", "differences", "placed", "meeting", "shared-differences")
    rest = apart.drop("low").join(labels, "node", "left").withColumn("label", F.coalesce("label", "root"))
    # Where ``beyond`` counts the frequent shingles of both, they share no more rare and frequent ones than each has.
    alike = f"""
        100 * least(p.size, q.size) >= {SIMILAR_PERCENT} * greatest(p.size, q.size)
        AND (NOT p.complete OR NOT q.complete OR {100 + SIMILAR_PERCENT} * (
            least(p.size - p.beyond, q.size - q.beyond) + least(p.beyond, q.beyond)
        ) >= {SIMILAR_PERCENT} * (p.size + q.size))
    """
    pairs = pairs_apart(rest, "signature", "label", ABOUT, alike, scratch, "rest")
    pairs = scratch.save(pairs.select(*_ends("x.", "y."), "entries").filter(CAN_BE_SIMILAR).select("a", "b"), "pairs")
    likely = _near_by_sketch(pairs, keyed, nodes, scratch)
    untried = likely.join(tried.union(tried.select("b", "a")), ["a", "b"], "left_anti")
    return in_families.union(_verified(scratch.save(untried, "untried"), keyed, nodes, scratch, "more-links"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the size of its shingle set and the smallest id it is linked with."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest doc_id."""
    groups = near_duplicate_groups(docs)
    stay = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    only = F.row_number().over(W.partitionBy("key").orderBy("key"))
    return rows.join(stay, "key", "left_semi").withColumn("nth", only).filter("nth = 1").select("row.*")
