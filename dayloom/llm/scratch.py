"""Intermediate tables of one run, kept in the folder the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.session import run_root
from dayloom.sources.store import _jvm_fs


class Scratch:
    """Parquet tables that a run writes below ``spark.checkpoint.dir``.

    Storing a step cuts its lineage: an executor lost later costs a re-read of these files,
    not a recomputation. ``drop`` removes a table once nothing reads it any more; it only
    ever touches tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_root(spark, job)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                path, fs = _jvm_fs(self.spark, self.path(name))
                fs.delete(path, True)
                self._written.discard(name)
        self.free_shuffles()

    def free_shuffles(self) -> None:
        """Have Spark remove the shuffle files of finished steps now.

        It does so when their plans are collected as garbage, which may otherwise be long after
        the disks have filled up.
        """
        self.spark.sparkContext._jvm.System.gc()

    def drop_others(self, *keep: str) -> None:
        self.drop(*(self._written - set(keep)))
