"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learning gives every hashed feature its own learning rate, and its L1 term
leaves most weights at exactly zero, so the model that goes to the tasks is a short list of
features whatever the corpus. Words are runs of letters, so "word$$$" is still the word.
Stems stand for the many forms of one word, and further features say that something occurs
several times in a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.words import LOWER, NOT_LETTERS, hash_words, in_chunks, mix, split_words
from dayloom.sources.tables import read_table

FEATURE_BITS = 20
#: Labelled documents that the model is fitted on at most, the first ones in hash order.
TRAINING_ROWS = 12_000
ROUNDS = 10
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 1.0
#: Bytes of a longer word that count as its stem.
STEM_BYTES = (3, 5)
#: A feature found so many times in a text sets a further one for each of these numbers.
REPEATS = (2, 4, 8)
THRESHOLD = 0.7
#: Features that fewer of the examples have are not learned.
MIN_EXAMPLES = 3
#: Labels whose id's CRC-32 leaves this remainder by FOLDS are never learned from.
FOLDS, HELD_OUT = 3, 1


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _repeated(found: np.ndarray, times: int) -> np.ndarray:
    """The features that say that each of ``found`` occurs at least so many times."""
    return _bucket(mix(found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(times)))


def features(texts: pa.Array, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) pairs: words, stems, neighbours, words with one between, repeats.

    With ``useful``, a mark for each feature, only marked ones and their repeats are found.
    """
    words = split_words(texts, NOT_LETTERS)
    hashes = hash_words(words, LOWER)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    which, found = [text], [hashes]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[:-gap] == text[gap:]
        which.append(text[:-gap][same])
        found.append(mix(hashes[:-gap] * np.uint64(salt) + hashes[gap:])[same])
    for length in STEM_BYTES:
        longer = words.end - words.start > length
        start = words.start[longer]
        stems = words._replace(start=start, end=start + length)
        which.append(text[longer])
        found.append(mix(hash_words(stems, LOWER) + np.uint64(length)))
    at, found = np.concatenate(which), _bucket(np.concatenate(found))
    if useful is not None:
        at, found = at[useful[found]], found[useful[found]]
    pairs, times = np.unique((at.astype(np.int64) << FEATURE_BITS) | found, return_counts=True)
    at, found = pairs >> FEATURE_BITS, (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    often = [times >= n for n in REPEATS]
    return (
        np.concatenate([at, *(at[m] for m in often)]),
        np.concatenate([found, *(_repeated(found[m], n) for m, n in zip(often, REPEATS))]),
    )


def _examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    which, found = features(batch.column("text"))
    rows = [np.unique(part).tobytes() for part in _split(which, found, batch.num_rows)]
    return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "features"])


def _split(which: np.ndarray, found: np.ndarray, n: int) -> list[np.ndarray]:
    order = np.argsort(which, kind="stable")
    return np.split(found[order], np.searchsorted(which[order], np.arange(1, n)))


def train_ftrl(examples: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Weights by feature, and the bias, after ROUNDS passes over the examples.

    Toxic examples are rare, so each weighs more: both labels have the same total weight.
    """
    toxic = sum(label for label, _ in examples)
    having = np.zeros(1 << FEATURE_BITS, np.int32)
    for _, found in examples:
        having[found] += 1
    examples = [(label, found[having[found] >= MIN_EXAMPLES]) for label, found in examples]
    weight_of = (1.0, max(1.0, (len(examples) - toxic) / max(1, toxic)))
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    strength = np.full(size, L1)
    strength[-1] = 0

    def weights(i):
        return np.where(
            np.abs(z[i]) <= strength[i], 0, (np.sign(z[i]) * strength[i] - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        )

    for _ in range(ROUNDS):
        for label, found in examples:
            i = np.append(found, size - 1)
            w = weights(i)
            error = weight_of[label] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
            rate = (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / ALPHA
            z[i] += error - rate * w
            n[i] += error * error
    w = weights(np.arange(size))
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn ``labels.toxic`` from at most TRAINING_ROWS labelled documents.

    Returns the features with a weight, their weights, and the bias. Null labels and ids are
    left out. Without any label every weight is zero and every score one half.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    usable = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").filter(fold != HELD_OUT)
    sample = (
        usable.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    rows = texts.mapInArrow(in_chunks(_examples), "label int, features binary").collect()
    examples = sorted((bytes(r["features"]), r["label"]) for r in rows)
    order = np.random.default_rng(0).permutation(len(examples))
    weight, bias = train_ftrl([(examples[i][1], np.frombuffer(examples[i][0], np.int32)) for i in order])
    kept = np.flatnonzero(weight)
    return kept.astype(np.int32), weight[kept], bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id and toxicity score of every row; a null text scores like an empty one."""
    kept, values, bias = model

    def make(weight: np.ndarray):
        useful = weight != 0
        for times in REPEATS:
            useful |= weight[_repeated(np.arange(len(weight)), times)] != 0

        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            which, found = features(batch.column("text"), useful)
            weighed = weight[found] != 0
            pairs = np.unique((which[weighed].astype(np.int64) << FEATURE_BITS) | found[weighed])
            sums = np.bincount(
                pairs >> FEATURE_BITS, weight[pairs & ((1 << FEATURE_BITS) - 1)], minlength=batch.num_rows
            )
            scores = 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

        return in_chunks(run)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << FEATURE_BITS)
        weight[kept] = values
        return make(weight)(batches)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels the model never saw."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, fit(docs, read_table(spark, data_dir, "labels")))
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    return scored.select(
        "doc_id",
        (F.coalesce(fold, F.lit(0)) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
