"""Extraction jobs: landed files, REST pages and the source database table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import as_date, midnight, ts_lit
from dayloom.plans.customer_etl import raw_customers
from dayloom.schemas import API_RESPONSES, INCOMING_FILES, INGESTED_RECORDS, RAW_COLUMNS, RAW_CUSTOMERS
from dayloom.session import run_root
from dayloom.sources import extracts, files, rest
from dayloom.sources.store import PartitionedZone, SnapshotTable
from dayloom.sources.tables import read_table

EXTRACT_DAY = dt.date(2026, 3, 15)
HIGH_WATER_MARK = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
INGEST_COLUMNS = INGESTED_RECORDS.fieldNames()


def incoming_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_files", INCOMING_FILES)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses", API_RESPONSES)


def with_extension(df: DataFrame, ext: str) -> DataFrame:
    return df.filter(F.col("path").endswith(ext))


# Landed files -------------------------------------------------------------------------


def ingest_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with source and route, rejected lines) of the given file versions.

    An unreadable Parquet file counts as one rejected line.
    """
    csv_records, csv_rejected = files.scan_csv(with_extension(versions, ".csv"))
    json_records, json_rejected = files.scan_json(with_extension(versions, ".json"))
    parquet_records, parquet_rejected = files.scan_parquet(with_extension(versions, ".parquet"))
    routed_json = json_records.withColumn(
        "route",
        F.when(F.col("data_type").isin(*files.ROUTES), F.col("data_type")).otherwise(F.lit(files.UNMATCHED)),
    ).drop("data_type")
    records = (
        csv_records.withColumn("route", F.lit("customer"))
        .unionByName(routed_json)
        .unionByName(parquet_records.withColumn("route", F.lit("customer")))
    )
    records = records.withColumn("source_name", files.source_name(F.col("path")))
    rejected = csv_rejected.unionByName(json_rejected).unionByName(parquet_rejected)
    rejected = rejected.withColumn("source_name", files.source_name(F.col("path")))
    return records.select(*INGEST_COLUMNS), rejected


def ingest_incoming(spark: SparkSession, all_files: DataFrame, root: str) -> DataFrame:
    """The file ingest flow over a set of file versions.

    Data files are picked up, only the newest version of each path lands (stored raw,
    partitioned by source), its records are routed by type, and unreadable lines are
    quarantined.
    """
    landed = files.latest_versions(files.picked_up(all_files)).withColumn(
        "source_name", files.source_name(F.col("path"))
    )
    raw_zone = PartitionedZone(spark, root, "landed_files", "source_name")
    raw_zone.write_partitions(landed.select("path", "modified_at", "length", "content", "source_name"))
    records, rejected = ingest_versions(landed.drop("source_name"))
    SnapshotTable(spark, root, "ingest_quarantine").write(rejected)
    return SnapshotTable(spark, root, "ingested_records").write(records)


def scan_customer_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every CSV file version; malformed lines are quarantined."""
    root = run_root(spark, "scan-csv")
    records, rejected = files.scan_csv(with_extension(incoming_files(spark, data_dir), ".csv"))
    SnapshotTable(spark, root, "csv_quarantine").write(rejected)
    return records


def scan_customer_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every JSON-lines file version; unparseable lines are quarantined."""
    root = run_root(spark, "scan-json")
    records, rejected = files.scan_json(with_extension(incoming_files(spark, data_dir), ".json"))
    SnapshotTable(spark, root, "json_quarantine").write(rejected)
    return records


def ingest_incoming_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_incoming(spark, incoming_files(spark, data_dir), run_root(spark, "ingest"))


def file_ingest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing source: versions, pick-ups, replacements, landed files, records, rejects."""
    root = run_root(spark, "ingest-audit")
    all_files = incoming_files(spark, data_dir).withColumn("source_name", files.source_name(F.col("path")))
    newest = all_files.groupBy("path").agg(F.max("modified_at").alias("_newest"))
    pick = F.col("path").rlike(f"^(?:{files.PICK_UP_PATTERN})$")
    versions = (
        all_files.join(newest, "path")
        .groupBy("source_name")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(pick).alias("picked_up"),
            F.count_if(pick & (F.col("modified_at") < F.col("_newest"))).alias("replaced"),
            F.count_distinct(F.when(pick, F.col("path"))).alias("landed_files"),
        )
        .withColumn("ignored", F.col("versions") - F.col("picked_up"))
    )
    landed = files.latest_versions(files.picked_up(all_files.drop("source_name")))
    records, rejected = ingest_versions(landed)
    per_source_records = records.groupBy("source_name").agg(F.count(F.lit(1)).alias("records"))
    # Only CSV and JSON files have lines to count.
    rejected_lines = rejected.filter(~F.col("path").endswith(".parquet"))
    per_source_rejects = rejected_lines.groupBy("source_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    return (
        versions.join(per_source_records, "source_name", "left")
        .join(per_source_rejects, "source_name", "left")
        .select(
            "source_name",
            "versions",
            "picked_up",
            "ignored",
            "replaced",
            "landed_files",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
        )
    )


# REST pages ---------------------------------------------------------------------------


def extract_rest_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the fetched API pages; failed or unparseable pages are quarantined."""
    pages = api_responses(spark, data_dir)
    SnapshotTable(spark, run_root(spark, "rest"), "rest_quarantine").write(rest.rejected_pages(pages))
    return rest.page_records(pages)


def api_fetch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rest.page_health(api_responses(spark, data_dir))


# Source database table ----------------------------------------------------------------


def extract_interval(df: DataFrame, d, col: str = "updated_at", days: int = 1) -> DataFrame:
    """Rows with ``col`` in ``(d - days 00:00, d 00:00]``; NULL times are excluded."""
    day = as_date(d)
    lo, hi = midnight(day - dt.timedelta(days=days)), midnight(day)
    return df.filter((F.col(col) > lo) & (F.col(col) <= hi))


def extract_since(df: DataFrame, mark, col: str = "updated_at") -> DataFrame:
    """Rows with ``col`` strictly after the high-water mark."""
    return df.filter(F.col(col) > ts_lit(mark))


def next_mark(extracted: DataFrame, mark, col: str = "updated_at"):
    """The greatest extracted time, or the old mark when nothing was extracted."""
    latest = extracted.agg(F.max(col)).first()[0]
    return latest if latest is not None else mark


def extract_source_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's changed source rows as a dated CSV extract and read it back."""
    folder = f"{run_root(spark, 'extract-interval')}/source_data_{EXTRACT_DAY.isoformat()}"
    extracts.export_csv(extract_interval(raw_customers(spark, data_dir), EXTRACT_DAY), folder)
    return extracts.read_export(spark, folder, RAW_CUSTOMERS)


def extract_source_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows after the mark, store them, then store the next mark."""
    root = run_root(spark, "extract-since")
    rows = SnapshotTable(spark, root, "extract").write(extract_since(raw_customers(spark, data_dir), HIGH_WATER_MARK))
    mark = next_mark(rows, HIGH_WATER_MARK)
    SnapshotTable(spark, root, "high_water_mark").write(
        spark.createDataFrame([(mark,)], "mark timestamp")
    )
    return rows


def merge_sources(database: DataFrame, api: DataFrame, landed: DataFrame) -> DataFrame:
    """Fan-in of the three sources, duplicates kept, tagged with their source."""
    return (
        database.select(F.lit("database").alias("source_name"), *RAW_COLUMNS)
        .unionByName(api.select(F.lit("api").alias("source_name"), *RAW_COLUMNS))
        .unionByName(
            landed.filter(F.col("route") == "customer").select(F.lit("files").alias("source_name"), *RAW_COLUMNS)
        )
    )


def merge_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_sources(
        raw_customers(spark, data_dir),
        rest.page_records(api_responses(spark, data_dir)),
        ingest_incoming_files_job(spark, data_dir),
    )
