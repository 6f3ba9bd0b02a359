"""Dated CSV extracts that give back every value when read again.

The writer quotes an empty string as ``""`` and leaves NULL empty; the reader maps a quoted
empty field to '' and an unquoted one to NULL. Whitespace is never trimmed, fields may hold
commas, quotes and line breaks, and times are written with microseconds and an offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
EMPTY_MARK = "\u0001"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a folder of CSV parts with a header line."""
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(folder)
    )
    return folder


def read_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an extract written by ``export_csv`` back under ``schema``."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.StringType) else f.dataType)
         for f in schema.fields]
    )
    raw = (
        spark.read.schema(text_schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", EMPTY_MARK)
        .csv(folder)
    )
    return raw.select(
        *[
            (F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name))
            for f in schema.fields
        ]
    )
