"""Remove passages of 50 words or more that an earlier document already has.

Identical 50-word windows always pick the same anchor in themselves: the 16-word run with
the smallest hash. Neighbouring windows mostly share their anchor, so a document is a short
list of anchors, each with the stretch of words that its windows cover. Anchors seen in one
document only are dropped. Where an anchor's whole stretch is that of an earlier document,
all of it is a repeat; only where stretches differ, at the edges of a passage or around an
edit, are single windows compared. Every step groups by hashes with map-side minima, so a
passage that a third of all documents share is no heavier than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.key_filter import KeyFilter, likely_texts, spot
from dayloom.llm.scratch import Scratch
from dayloom.llm.words import chunks, hash_windows, hash_words, mix, split_words, window_starts
from dayloom.sources.tables import read_table

WINDOW = 50
ANCHOR = 16


def _anchors(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """One row for each stretch of windows that pick the same anchor."""
    words = split_words(batch.column("text"))
    hashes = hash_words(words)
    if len(hashes) < WINDOW:
        return None
    runs = hash_windows(hashes, ANCHOR)
    starts = np.flatnonzero(window_starts(words.first, WINDOW))
    if not len(starts):
        return None
    view = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    at = np.concatenate([part + view[part].argmin(axis=1) for part in np.array_split(starts, len(starts) // 65536 + 1)])
    text = np.searchsorted(words.first, starts, "right") - 1
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    low, high, at, text = starts[new], starts[np.r_[new[1:], len(starts)] - 1], at[new], text[new]
    windows = hash_windows(hashes, WINDOW)
    shape = ((at - low) * WINDOW + high - low).astype(np.uint64)
    stretch = mix(windows[low] * np.uint64(0x9E3779B97F4A7C15) + mix(windows[high] + shape))
    first = words.first[text]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(runs[at].view(np.int64)),
            pa.array(stretch.view(np.int64)),
            batch.column("key").take(pa.array(text)),
            batch.column("doc").take(pa.array(text)),
            pa.array((low - first).astype(np.int32)),
            pa.array((high - first).astype(np.int32)),
        ],
        names=["anchor", "stretch", "key", "doc", "low", "high"],
    )


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            if (found := _anchors(part)) is not None:
                yield found


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window that starts in a text's ``spans``."""
    for batch in batches:
        for part in chunks(batch):
            words = split_words(part.column("text"))
            windows = hash_windows(hash_words(words), WINDOW)
            at, row = [], []
            for i, spans in enumerate(part.column("spans").to_pylist()):
                own = np.unique(np.concatenate([np.arange(s["low"], s["high"] + 1) for s in spans]))
                at.append(own + words.first[i])
                row.append(np.full(len(own), i))
            at, row = np.concatenate(at), np.concatenate(row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(windows[at].view(np.int64)),
                    part.column("key").take(pa.array(row)),
                    part.column("doc").take(pa.array(row)),
                    pa.array((at - words.first[row]).astype(np.int32)),
                ],
                names=["window", "key", "doc", "low"],
            )


def repeated_spans(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, spans): for each text with repeats, the ranges of windows that repeat."""
    anchors = keyed.mapInArrow(_find_anchors, "anchor long, stretch long, key long, doc long, low int, high int")
    in_several = anchors.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b")
    in_several = scratch.save(in_several.select("anchor"), "in-several")
    shared = scratch.save(anchors.join(in_several, "anchor", "left_semi"), "shared")
    earliest = scratch.save(shared.groupBy("anchor", "stretch").agg(F.min("doc").alias("earliest")), "earliest")
    several = earliest.groupBy("anchor").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).filter("a < b")
    mixed = earliest.join(several.select("anchor", F.lit(True).alias("mixed")), "anchor", "left")
    mixed = scratch.save(mixed, "mixed")
    judged = scratch.save(
        shared.join(mixed, ["anchor", "stretch"])
        .filter("doc > earliest OR mixed")
        .select("key", "doc", "low", "high", (F.col("doc") > F.col("earliest")).alias("repeats")),
        "judged",
    )
    scratch.drop("shared", "earliest")
    span = F.struct("low", "high")
    unsure = scratch.save(
        judged.filter("NOT repeats").groupBy("key", "doc").agg(F.collect_set(span).alias("spans")), "unsure"
    )
    texts = likely_texts(keyed, KeyFilter(unsure)).join(unsure, "key")
    windows = scratch.save(texts.mapInArrow(_windows, "window long, key long, doc long, low int"), "windows")
    first = windows.groupBy("window").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b")
    first = scratch.save(first.select("window", "a"), "first")
    later = windows.join(first, "window").filter("doc > a").select("key", "low", F.col("low").alias("high"))
    spans = judged.filter("repeats").select("key", "low", "high").union(later)
    stored = scratch.save(spans.groupBy("key").agg(F.collect_set(span).alias("spans")), "spans")
    scratch.drop_others("spans")
    return stored


def _kept(text: str | None, spans: list[dict] | None) -> tuple[int, int, bytes]:
    words = (text or "").encode().split()
    if not spans:
        return len(words), 0, b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [s["low"] for s in spans], 1)
    np.add.at(change, [s["high"] + WINDOW for s in spans], -1)
    stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), len(words) - len(stay), b" ".join([words[i] for i in stay])


def _cut(batches: Iterator[pa.RecordBatch], skip: KeyFilter | None = None) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text; with ``skip``, only texts that surely have none."""
    table = skip.table() if skip else None
    for batch in batches:
        if skip:
            batch = batch.filter(pa.array(~KeyFilter.hits(table, batch.column("spot").to_numpy())))
        spans = [None] * batch.num_rows if skip else batch.column("spans").to_pylist()
        rows = [_kept(text.as_py(), own) for text, own in zip(batch.column("text"), spans)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.binary()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of each row; ``kept`` is what stays, in UTF-8.

    A word goes when a 50-word window over it also starts in a document with a smaller
    doc_id; windows are judged on the texts as given. A null text has no words, a null id
    counts as the largest, and rows that repeat an id are one document. An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    keyed = docs.select(
        F.xxhash64("doc_id", "text").alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    spans = repeated_spans(keyed.select("key", "doc", "text"), scratch)
    keys = KeyFilter(spans)
    schema = "doc_id long, n_words long, n_removed long, kept binary"
    whole = keyed.select("doc_id", "text", spot("key").alias("spot")).mapInArrow(lambda rows: _cut(rows, keys), schema)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = keys.table()
        for batch in batches:
            hit = KeyFilter.hits(table, batch.column("spot").to_numpy())
            yield batch.select(["key", "doc_id", "text"]).filter(pa.array(hit))

    some = keyed.select("key", "doc_id", "text", spot("key").alias("spot")).mapInArrow(
        likely, "key long, doc_id long, text string"
    )
    cut = some.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(_cut, schema)
    return whole.union(cut)


def substring_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its words, those removed as repeats, and the SHA-256 of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
