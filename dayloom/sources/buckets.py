"""Tables cut into buckets of their key, for upserts that touch a part of the keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.sources.store import PartitionedZone

BUCKET = "_bucket"
BUCKETS = 64


class BucketedTable:
    """A table whose rows lie in buckets by the hash of ``key``, each versioned on its own.

    An upsert reads and writes only the buckets that hold one of its keys; the files of all
    others stay as they are. A table keeps the number of buckets that it was first written
    with. Choose it so that a bucket fills a few files: more buckets help when an upsert
    brings few keys, and change nothing when it brings most of them.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, schema, buckets: int = BUCKETS):
        self.spark, self.key, self.schema = spark, key, schema
        self.zone = PartitionedZone(spark, root, name, BUCKET)
        self.path = self.zone.path
        live = next(iter(self.zone.manifest()), None)
        self.buckets = int(live.rsplit("-", 1)[1]) if live else buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("string")
        return df.withColumn(BUCKET, F.concat(bucket, F.lit(f"-of-{self.buckets}")))

    def exists(self) -> bool:
        return self.zone.exists()

    def changed_at(self) -> int:
        return self.zone.changed_at()

    def start_from(self, df: DataFrame) -> None:
        """Let ``df``, a table stored elsewhere, be the state until buckets are written.

        It is read where it lies and not copied. A later process has to name it again.
        """
        self.zone.start_from(self._bucketed(df), [f"{b}-of-{self.buckets}" for b in range(self.buckets)])

    def read(self, buckets: list[str] | None = None) -> DataFrame:
        """The whole table, or only the rows of some buckets."""
        rows = self.zone.read(buckets)
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.drop(BUCKET)

    def write(self, df: DataFrame) -> DataFrame:
        """Replace all rows by those of ``df`` and return the table."""
        self.zone.write_all(self._bucketed(df))
        return self.read()

    def update(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the buckets of all ``keys`` and return the table.

        ``change`` gets the rows that these buckets hold and returns those they hold next. It
        may add rows only for ``keys``.
        """
        touched = [bucket for (bucket,) in self._bucketed(keys.select(self.key)).select(BUCKET).distinct().collect()]
        if touched:
            self.zone.change(drop=touched, replace=self._bucketed(change(self.read(touched))))
        return self.read()
