"""Reading the input tables: one Parquet dataset per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayloom.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder laid out as ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet under a declared schema; a column missing from the files reads as NULL."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def scan_zone(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema stored in its footers."""
    use_utc(spark)
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Table ``name`` of a data folder, under ``schema`` when one is given."""
    path = table_path(data_dir, name)
    return scan_typed(spark, path, schema) if schema is not None else scan_zone(spark, path)
