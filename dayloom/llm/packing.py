"""Pack documents into fixed-length training sequences with little padding.

A document's tokens, with an end token, are cut into full sequences and one remainder. The
histogram of remainder lengths is a cutting-stock problem of bounded size whatever the
corpus; its patterns are then handed to the remainders by their rank within each length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dayloom.llm.cutting_stock import pack_histogram
from dayloom.llm.scratch import Scratch
from dayloom.llm.tokens import default_tokenizer, encoder
from dayloom.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
#: Lengths are rounded up to multiples of this many tokens for the patterns.
GRAIN = 8
#: Pieces of one length are ranked in so many separate slices.
SLICES = 4096

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _cut(path: str, tokens: int):
    end = END_TOKEN.to_bytes(4, "little")
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode(text.as_py() or "") + end)
                total = len(ids) // 4
                for start in range(0, total, tokens):
                    piece = ids[4 * start : 4 * (start + tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return run


def _places(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length class, first rank, first sequence, pieces per sequence, first slot), sorted.

    Pieces of a class with ranks from ``first rank`` on go, so many to a sequence, to the
    sequences from ``first sequence`` on.
    """
    length = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[int(x)] for x in length], np.int64)
    rank, sequence, rows = np.zeros(len(length), np.int64), 0, []
    for pattern, times in pack_histogram(length, demand, capacity):
        slot = 0
        for i in np.flatnonzero(pattern):
            rows.append((length[i], rank[i], sequence, pattern[i], slot))
            rank[i] += pattern[i] * times
            slot += pattern[i]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _assign(places: np.ndarray, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = {int(c): int(np.searchsorted(places[:, 0], c)) for c in np.unique(places[:, 0])}
        for batch in batches:
            size = batch.column("size").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.empty(len(size), np.int64)
            for c in np.unique(size):
                low = first[int(c)]
                high = int(np.searchsorted(places[:, 0], c, "right"))
                own = size == c
                at[own] = low + np.searchsorted(places[low:high, 1], rank[own], "right") - 1
            _, start, sequence, per, slot = places[at].T
            turn, within = np.divmod(rank - start, per)
            arrays = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(sequence + turn), pa.array(slot + within)], names=[*columns, "sequence_id", "slot"]
            )

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    A null text counts as empty and still yields its end token. Repeated rows are packed
    once each. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer or default_tokenizer(), tokens), PIECES
    )
    pieces = scratch.save(cut, "pieces").select(
        "*",
        F.ceil(F.col("length") / GRAIN).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SLICES)).alias("slice"),
    )
    counts = scratch.save(pieces.groupBy("size", "slice").count(), "counts")
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    places = _places(histogram, tokens // GRAIN)
    earlier = W.partitionBy("size").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    before = counts.select("size", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = W.partitionBy("size", "slice").orderBy("doc_id", "start")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = pieces.join(before, ["size", "slice"]).select(
        *columns, "size", (F.col("before") + F.row_number().over(order) - 1).alias("rank")
    )
    placed = ranked.mapInArrow(_assign(places, columns), f"{PIECES}, sequence_id long, slot long")
    ahead = W.partitionBy("sequence_id").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
