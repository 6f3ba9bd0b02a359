"""A bit map of fixed size that tells most rows whose key is not in a set of keys.

It lets texts that no later join needs stay where they are. Its size doesn't depend on the
number of keys: the more there are, the fewer rows it spares, and never a row too many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
#: Bits in one of the maps that Spark's bitmap functions build.
MAP_BITS = 1 << 15


def spot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


class KeyFilter:
    """Built from the ``key`` column of a table; usable in tasks on the ``spot`` of a key."""

    def __init__(self, keys: DataFrame):
        at = spot("key")
        maps = keys.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
        )
        self.maps = {r["bucket"]: bytes(r["bits"]) for r in maps.collect()}

    def table(self) -> np.ndarray:
        table = np.zeros((BITS // MAP_BITS + 2, MAP_BITS // 8), np.uint8)
        for bucket, bits in self.maps.items():
            table[bucket] = np.frombuffer(bits, np.uint8)
        return table

    @staticmethod
    def hits(table: np.ndarray, spots: np.ndarray) -> np.ndarray:
        bucket, position = 1 + (spots - 1) // MAP_BITS, (spots - 1) % MAP_BITS
        return ((table[bucket, position // 8] >> (position % 8).astype(np.uint8)) & 1).astype(bool)


def likely_rows(
    rows: DataFrame, key: str, keys: KeyFilter, inside: bool = True, then: Callable = iter, schema: str | None = None
) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``keys``, or else all the others.

    With ``then`` and its ``schema``: what it makes of their batches.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = keys.table()
        for batch in batches:
            hit = KeyFilter.hits(table, batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(hit == inside))

    return rows.select("*", spot(key)).mapInArrow(lambda batches: then(kept(batches)), schema or rows.schema)


def likely_texts(keyed: DataFrame, keys: KeyFilter) -> DataFrame:
    """(key, text) of the rows of ``keyed`` whose key may be in ``keys``."""
    return likely_rows(keyed.select("key", "text"), "key", keys)


def from_likely_texts(keyed: DataFrame, keys: KeyFilter, make: Callable, schema: str) -> DataFrame:
    """What ``make`` yields for the batches of ``likely_texts``, in the same Python worker."""
    return likely_rows(keyed.select("key", "text"), "key", keys, then=make, schema=schema)
