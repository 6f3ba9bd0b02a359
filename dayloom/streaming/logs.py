"""Continuous log indexing and error counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import logs
from dayloom.schemas import LOG_LINES
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable
from dayloom.streaming.common import run_available, table_stream

INDEXED_COLUMNS = ["path", "line", "ingested_at", "event_time", "log_level", "message", "tags", "index"]


def stream_logs(lines: DataFrame, sink: str, checkpoint: str) -> None:
    """Parse and index a stream of log lines into a Parquet folder partitioned by index.

    The file sink records every committed batch in its own log, and the checkpoint keeps
    the read positions, so a restart neither re-reads processed files nor writes a batch
    twice. Late lines simply land in their own day's index: nothing is dropped.
    """
    indexed = logs.index_logs(logs.parse_logs(lines))
    query = (
        indexed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("index")
        .trigger(availableNow=True)
        .start(sink)
    )
    run_available(query)


def stream_error_counts(lines: DataFrame, results: SnapshotTable, checkpoint: str, minutes: int = 5) -> None:
    """Count error lines per event-time window and file over a stream of log lines.

    A streaming aggregation keeps the running counts in the checkpointed state store; each
    batch's updated counts replace their keys in ``results``. A replayed batch restores
    the state and rewrites the same counts, so nothing is counted twice. There is no
    watermark, because no row may be dropped for arriving late.
    """
    counts = logs.error_counts_by_window(logs.parse_logs(lines), minutes)
    spark = lines.sparkSession

    def merge(updated: DataFrame, batch_id: int) -> None:
        current = results.read() if results.exists() else spark.createDataFrame([], updated.schema)
        kept = current.join(updated.select("window_start", "path"), ["window_start", "path"], "left_anti")
        results.write(kept.unionByName(updated))

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def stream_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_root(spark, "stream-logs")
    lines = table_stream(spark, data_dir, "log_lines", LOG_LINES)
    stream_logs(lines, f"{root}/etl_logs", f"{root}/checkpoint")
    # Without any line there is no file to take the schema from.
    schema = logs.index_logs(logs.parse_logs(lines)).schema
    return spark.read.schema(schema).parquet(f"{root}/etl_logs").select(*INDEXED_COLUMNS)


def stream_error_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_root(spark, "stream-errors")
    results = SnapshotTable(spark, root, "error_counts")
    stream_error_counts(table_stream(spark, data_dir, "log_lines", LOG_LINES), results, f"{root}/checkpoint")
    if not results.exists():
        return spark.createDataFrame([], "window_start timestamp, path string, error_lines bigint")
    return results.read().select("window_start", "path", F.col("error_lines").cast("bigint"))
