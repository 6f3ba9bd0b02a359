"""Shared pieces of the streaming jobs: table streams, runs to completion, batch ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dayloom.session import use_utc
from dayloom.sources.store import SnapshotTable


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files of table ``name`` arriving in ``folder``: ``<name>.parquet`` or ``<name>-*.parquet``.

    Each of these may also be a folder of Parquet files, as Spark writes tables.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything there is, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class BatchLedger:
    """Which micro-batches have been committed, so a replayed batch is recognised.

    Each commit writes a new version of a small table ``(batch_id, rows, folder)``; a
    batch's data is visible only once its ledger entry exists.
    """

    SCHEMA = "batch_id long, rows long, folder string"

    def __init__(self, spark: SparkSession, root: str, name: str = "batch_ledger"):
        self.spark = spark
        self.table = SnapshotTable(spark, root, name)

    def entries(self) -> list:
        if not self.table.exists():
            return []
        return sorted(self.table.read().collect(), key=lambda r: r.batch_id)

    def committed(self, batch_id: int) -> bool:
        return any(e.batch_id == batch_id for e in self.entries())

    def rows_before(self) -> int:
        return sum(e.rows for e in self.entries())

    def folders(self) -> list[str]:
        return [e.folder for e in self.entries()]

    def commit(self, batch_id: int, rows: int, folder: str) -> None:
        new = self.spark.createDataFrame([(batch_id, rows, folder)], self.SCHEMA)
        old = self.table.read() if self.table.exists() else self.spark.createDataFrame([], self.SCHEMA)
        self.table.write(old.unionByName(new).coalesce(1))
