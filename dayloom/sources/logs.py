"""Task log files: every line of ``*.log`` files, from the beginning, with its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.session import use_utc


def scan_log_files(spark: SparkSession, folder: str, pattern: str = "*.log") -> DataFrame:
    """Lines of the log files below ``folder`` as ``(path, line, ingested_at)``.

    The whole text of every file is read (not only what was appended since a previous
    read); ``ingested_at`` is the time of this read.
    """
    use_utc(spark)
    lines = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("ingested_at"),
    )


def stream_log_files(spark: SparkSession, folder: str, pattern: str = "*.log") -> DataFrame:
    """The same rows as ``scan_log_files``, as a stream of newly arriving files."""
    use_utc(spark)
    lines = spark.readStream.option("pathGlobFilter", pattern).text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("ingested_at"),
    )
