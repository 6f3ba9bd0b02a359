"""Words of whole text columns as numpy arrays, for tasks that see millions of words.

A word is a maximal run of bytes other than space and the control characters 9 to 13. These
separators are single bytes in UTF-8, so splitting bytes and splitting characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True

#: Everything but ASCII letters and the bytes of non-ASCII characters.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[128:] = False
NOT_LETTERS[ord("a") : ord("z") + 1] = NOT_LETTERS[ord("A") : ord("Z") + 1] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS


class Words(NamedTuple):
    """``data[start[i]:end[i]]`` is word i; text t has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, separators: np.ndarray = SEPARATORS) -> Words:
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def hash_words(words: Words, bytes_as: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word; ``bytes_as`` maps bytes first, for example to lower case."""
    out = np.empty(len(words.start), np.uint64)
    values = _BYTE_VALUES if bytes_as is None else _BYTE_VALUES[bytes_as]
    i = 0
    while i < len(out):
        low = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, low + CHUNK_BYTES, "right")))
        high = words.end[j - 1]
        up, down = _powers(int(high - low) + 1)
        total = np.zeros(int(high - low) + 1, np.uint64)
        np.cumsum(values[words.data[low:high]] * up[: high - low], out=total[1:])
        s, e = words.start[i:j] - low, words.end[i:j] - low
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbours, built from runs of 1, 2, 4, ... of them."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    step, size, done, out = hashes, 1, 0, None
    count = len(hashes) - length + 1
    left = length
    while True:
        if left & 1:
            part = step[done : done + count]
            out = part if out is None else mix(out * np.uint64(0xD6E8FEB86659FD93) + part)
            done += size
        left >>= 1
        if not left:
            return out
        step = mix(step[:-size] * np.uint64(0xA0761D6478BD642F) + step[size:])
        size *= 2


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Marks the words at which a run of ``length`` words of one text starts."""
    n = int(first[-1])
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(n) + length <= last


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` cut into row ranges of about ``CHUNK_BYTES`` of text each, none of them empty."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def in_chunks(make, column: str = "text"):
    """A ``mapInArrow`` function that calls ``make`` on each chunk of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, column):
                yield make(chunk)

    return run
