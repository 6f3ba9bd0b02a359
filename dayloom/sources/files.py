"""Files found in the landing directory: pick them up, land them, and read their records.

A file version is a row ``(path, modified_at, length, content)``. CSV and JSON versions are
split into lines and parsed with ``from_csv`` and ``from_json``; Parquet versions are decoded
with pyarrow inside the tasks. Every version is parsed on its own.
"""

from __future__ import annotations

import io

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.records import is_json_object, is_text_field, parse_json_record, typed_record
from dayloom.schemas import RAW_COLUMNS, RAW_CUSTOMERS

# Data files are picked up when the whole path matches this (case-sensitive) pattern.
PICK_UP_PATTERN = r".*\.(csv|json|parquet)"
INCOMING_ROOT = "/data/incoming"
# Routes a JSON record may name; CSV and Parquet records are customer records.
ROUTES = ("customer", "transaction", "event")
UNMATCHED = "unmatched"
# Marks a quoted empty CSV field while reading, so it stays '' and never becomes NULL.
EMPTY_MARK = "\u0001"

CSV_FIELDS = ", ".join(f"{c} string" for c in (*RAW_COLUMNS, "_corrupt"))
CSV_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "quote": '"', "escape": '"', "emptyValue": EMPTY_MARK,
    "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Fields are quoted if they start with a quote. Every repetition is possessive, so lines and
# fields of any length match without recursion.
_QUOTED = r'"(?:[^"]++|"")*+"[^,\n]*+'
CSV_LINE = rf"(?=[^\r\n]|\r[^\n])(?:{_QUOTED}|[^,\n]*+)(?:,(?:{_QUOTED}|[^,\n]*+))*+"
CLOSED_LINE = rf'\A(?:{_QUOTED}|(?!")[^,\n]*+)(?:,(?:{_QUOTED}|(?!")[^,\n]*+))*+\z'


def picked_up(files: DataFrame, pattern: str = PICK_UP_PATTERN) -> DataFrame:
    """File versions whose whole path matches ``pattern``."""
    return files.filter(F.col("path").rlike(f"^(?:{pattern})$"))


def latest_versions(files: DataFrame) -> DataFrame:
    """Only the newest version of each path: a repeated name replaces the old file."""
    newest = files.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    return files.join(newest, ["path", "modified_at"], "left_semi")


def source_name(path, root: str = INCOMING_ROOT):
    """The directory right under the landing root."""
    return F.regexp_extract(path, "^" + root.rstrip("/") + r"/([^/]+)/", 1)


def csv_lines(files: DataFrame) -> DataFrame:
    """(path, modified_at, line) for every data line of CSV file versions.

    A line ends at LF or CRLF outside of quoted fields. Blank lines don't count, and the
    first other line is the header. A quote that is never closed is an ordinary character,
    so it costs its own line and not the rest of the file.
    """
    lines = files.select(
        "path", "modified_at", F.posexplode(F.regexp_extract_all(F.col("content").cast("string"), F.lit(CSV_LINE), 0)).alias("at", "line")
    )
    return lines.filter("at > 0").select("path", "modified_at", F.regexp_replace("line", r"\r\z", "").alias("line"))


def _csv_field(name: str):
    c = F.col(name)
    return F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)


def scan_csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected lines) of CSV file versions.

    A data line with exactly eight fields is a record; any other line, and one with an
    unclosed quote, is rejected with its path and text. An empty unquoted field is NULL, a
    quoted one is ''.
    """
    parsed = F.from_csv("line", CSV_FIELDS, CSV_OPTIONS)
    # As the rows of an array, the fields are parsed once for the filter and all columns.
    rows = csv_lines(files).select("path", "modified_at", "line", F.inline(F.array(parsed)))
    closed = ~F.contains("line", F.lit('"')) | F.col("line").rlike(CLOSED_LINE)
    is_record = F.col("_corrupt").isNull() & closed
    fields = {c: _csv_field(c) for c in RAW_COLUMNS}
    records = rows.filter(is_record).select("path", "modified_at", *typed_record(fields, id_is_text=True))
    return records, rows.filter(~is_record).select("path", "modified_at", "line")


def json_lines(files: DataFrame) -> DataFrame:
    """Non-blank lines of JSON-lines file versions, with their path and version."""
    lines = files.select(
        "path",
        "modified_at",
        F.explode(F.split(F.col("content").cast("string"), r"\r?\n")).alias("line"),
    )
    return lines.filter(F.trim(F.col("line")) != "")


def scan_json(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with their data_type, rejected lines) of JSON-lines file versions."""
    lines = json_lines(files)
    is_object = is_json_object(F.col("line"))
    parsed = lines.filter(is_object).select(
        "path", "modified_at", parse_json_record(F.col("line")).alias("r"), is_text_field(F.col("line"), "data_type").alias("typed")
    )
    fields = {c: F.col(f"r.{c}") for c in RAW_COLUMNS}
    records = parsed.select(
        "path", "modified_at", *typed_record(fields, id_is_text=False), F.when(F.col("typed"), F.col("r.data_type")).alias("data_type")
    )
    rejected = lines.filter(~is_object).select("path", "modified_at", "line")
    return records, rejected


PARQUET_OUT = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType())]
    + RAW_CUSTOMERS.fields
)


def _parquet_table(content: bytes):
    """The raw customer columns of one Parquet file; None if it can't be read as one."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    ts = pa.timestamp("us", tz="UTC")
    target = pa.schema(
        [("id", pa.int64()), ("name", pa.string()), ("email", pa.string()), ("phone", pa.string()),
         ("created_at", ts), ("updated_at", ts), ("status", pa.string()), ("value", pa.float64())]
    )
    try:
        table = pq.read_table(io.BytesIO(content))
        columns = [
            table.column(f.name).cast(f.type) if f.name in table.column_names else pa.nulls(table.num_rows, f.type)
            for f in target
        ]
    except (pa.ArrowException, OSError):
        return None
    return pa.Table.from_arrays(columns, schema=target)


def _decode_parquet(batches):
    import pyarrow as pa

    for batch in batches:
        for path, modified_at, content in zip(*(batch.column(c) for c in ("path", "modified_at", "content"))):
            table = _parquet_table(content.as_py())
            if table is not None:
                for name, value in (("modified_at", modified_at), ("path", path)):
                    table = table.add_column(0, name, pa.repeat(value, table.num_rows))
                yield from table.to_batches()


def _unreadable_parquet(batches):
    import pyarrow as pa

    for batch in batches:
        yield batch.filter(pa.array([_parquet_table(c.as_py()) is None for c in batch.column("content")], pa.bool_()))


def scan_parquet(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected files) of Parquet file versions, under the raw customer columns.

    A file that can't be read as Parquet, such as a CSV export under the wrong name, gives no
    record and doesn't stop the others. It is rejected as a whole, with its text as the line.
    """
    versions = files.select("path", "modified_at", "content")
    rejected = versions.mapInArrow(_unreadable_parquet, versions.schema)
    return (
        versions.mapInArrow(_decode_parquet, PARQUET_OUT),
        rejected.select("path", "modified_at", F.col("content").cast("string").alias("line")),
    )
