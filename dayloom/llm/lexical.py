"""Ranked lexical search: the best documents for each item, by the terms that they share.

Few terms of a document occur in any item, so documents are reduced to these once. Items and
documents then meet in tiles: a tile's items have a small vocabulary of their own, and one
dense matrix product scores them all against a tile of documents. Weights and impacts are
whole numbers and every partial sum stays below 2^53, so float64 adds them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.llm.scratch import Scratch
from dayloom.llm.words import LOWER, in_chunks, split_words
from dayloom.sources.tables import read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: All ASCII bytes but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BEST = 10
#: Terms of items searched for in one pass over the documents; more items take more passes.
#: An item is never split, so a pass has at least one.
PASS_TERMS = 200_000
TILE_ITEMS, TILE_DOCS = 64, 1024
#: Terms multiplied at once. A product of weight and impact is below 2^36, so 2^12 of them
#: add up to less than 2^53.
TILE_TERMS = 1 << 12

LAST_ID = np.iinfo(np.int64).max


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term) once each; rows that share an item_id are one item."""
    upper, lower = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))
    terms = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(TERM), 0)
    return items.select("item_id", F.explode(terms).alias("term")).distinct()


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, n, terms, counts): all terms of a document with repeats, and those of the vocabulary by number."""
    known = pa.array([term.encode() for term in vocabulary], pa.binary())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), SEPARATORS)
        total = np.diff(words.first)
        numbers = np.zeros(0, np.int64)
        if len(words.start):
            # Every second value is what lies between two terms.
            places = np.stack([words.start, words.end], axis=1).ravel().astype(np.int32)
            buffers = [None, pa.py_buffer(places), pa.py_buffer(LOWER[words.data])]
            found = pc.index_in(pa.Array.from_buffers(pa.binary(), len(places) - 1, buffers), value_set=known)
            numbers = pc.fill_null(found, -1).to_numpy()[::2]
        doc = np.repeat(np.arange(len(total)), total)[numbers >= 0]
        pairs, counts = np.unique(doc * len(vocabulary) + numbers[numbers >= 0], return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(total) + 1) * len(vocabulary)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), counts)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), *lists], names=["doc_id", "n", "terms", "counts"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return found.mapInArrow(in_chunks(count), "doc_id long, n long, terms array<int>, counts array<int>")


def best_of(item: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` rows of each item; of equal scores the smaller ids."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < best]


class ItemTiles:
    """Items as (item, term, weight) triples by number, scored a tile at a time."""

    def __init__(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int, best: int):
        order = np.argsort(item, kind="stable")
        self.item, self.term, self.weight = item[order], term[order], weight[order]
        self.n_terms, self.best = n_terms, best

    def scores(self, first: int, items: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Exact scores of a tile's items (rows) for a tile of documents (columns)."""
        own = slice(*np.searchsorted(self.item, [first, first + items]))
        vocabulary, column = np.unique(self.term[own], return_inverse=True)
        place = np.full(self.n_terms, -1)
        place[vocabulary] = np.arange(len(vocabulary))
        at = place[term]
        total = np.zeros((items, docs), np.int64)
        for low in range(0, len(vocabulary), TILE_TERMS):
            width = min(TILE_TERMS, len(vocabulary) - low)
            weights, impacts = np.zeros((items, width)), np.zeros((width, docs))
            mine = (column >= low) & (column < low + width)
            weights[self.item[own][mine] - first, column[mine] - low] = self.weight[own][mine]
            met = (at >= low) & (at < low + width)
            impacts[at[met] - low, doc[met]] = impact[met]
            total += (weights @ impacts).astype(np.int64)
        return total

    def best_documents(self, n_docs: int, n_words: int):
        """A ``mapInArrow`` function from counted terms to the best documents of a partition for each item."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_items = int(self.item[-1]) + 1
            least = np.ones(n_items, np.int64)
            kept = np.zeros((3, 0), np.int64)
            for tile in (b.slice(i, TILE_DOCS) for b in batches for i in range(0, b.num_rows, TILE_DOCS)):
                ids = pc.fill_null(tile.column("doc_id"), LAST_ID).to_numpy()
                doc = np.repeat(np.arange(len(ids)), pc.list_value_length(tile.column("terms")).to_numpy())
                counts = tile.column("counts").flatten().to_numpy().astype(np.int64)
                length = 100 - 90 + 90 * tile.column("n").to_numpy() * n_docs // n_words
                impact = 10**9 * counts // (1000 * counts + 8 * length[doc])
                term = tile.column("terms").flatten().to_numpy()
                rows = [kept]
                for first in range(0, n_items, TILE_ITEMS):
                    items = min(TILE_ITEMS, n_items - first)
                    scores = self.scores(first, items, doc, term, impact, len(ids))
                    if len(ids) > self.best:
                        # All documents that equal the last one needed stay, to be told apart by id.
                        last = np.partition(scores, -self.best, axis=1)[:, -self.best]
                        least[first : first + items] = np.maximum(least[first : first + items], last)
                    item, column = np.nonzero(scores >= least[first : first + items, None])
                    rows.append(np.stack([item + first, scores[item, column], ids[column]]))
                kept = np.concatenate(rows, axis=1)
                kept = kept[:, best_of(*kept, self.best)]
            if kept.size:
                doc = pa.array(kept[2], mask=kept[2] == LAST_ID)
                yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(kept[1]), doc], names=["item", "score", "doc_id"])

        return run


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of each item, highest score first.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term found tf times in a
    document adds its weight times tf / (tf + length), where length grows with the document's.
    Documents without a common term are left out. Equal scores are ordered by doc_id, a null
    one last; repeated rows are ranked each. Null and empty texts have no terms, and an empty
    table on either side gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical-search")
    wanted = scratch.save(item_terms(items), "items")
    passes = -(-wanted.count() // PASS_TERMS)
    found = []
    for number in range(passes):
        rows = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        if not rows:
            continue
        ids, vocabulary = list({r.item_id: 0 for r in rows}), sorted({r.term for r in rows})
        id_of, number_of = {x: i for i, x in enumerate(ids)}, {x: i for i, x in enumerate(vocabulary)}
        counted = scratch.save(count_terms(docs, vocabulary), f"counts-{number}")
        size = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not size[0]:
            continue
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * size[0] + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))]
        item, term = np.array([(id_of[r.item_id], number_of[r.term]) for r in rows]).T
        tiles = ItemTiles(item, term, np.array(weights)[term], len(vocabulary), best)
        top = counted.mapInArrow(tiles.best_documents(*size), "item long, score long, doc_id long")
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(top.join(F.broadcast(names), "item"))
    if not found:
        return spark.createDataFrame([], items.select("item_id").schema).selectExpr(
            "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
        )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
