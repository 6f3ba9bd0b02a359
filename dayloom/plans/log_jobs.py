"""Log jobs: parse task logs, file them into daily indexes, and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators import logs
from dayloom.schemas import LOG_LINES
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable
from dayloom.sources.tables import read_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines", LOG_LINES)


def parse_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_logs(log_lines(spark, data_dir))


def indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.index_logs(logs.parse_logs(log_lines(spark, data_dir)))


def index_logs_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line from the start and write the rows partitioned by daily index."""
    table = SnapshotTable(spark, run_root(spark, "log-index"), "etl_logs")
    out = table.write(indexed(spark, data_dir), partition_by=["index"])
    return out.select(*(c for c in indexed(spark, data_dir).columns))


def log_errors_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.errors_per_index(indexed(spark, data_dir))


def log_parse_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_failures(parse_logs_job(spark, data_dir))


def late_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.late_lines(parse_logs_job(spark, data_dir))


def approx_top_log_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_error_messages(parse_logs_job(spark, data_dir), 20)
