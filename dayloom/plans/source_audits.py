"""Audits across the three sources: who is the same person, who disagrees, and what came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.customers import clean_customers
from dayloom.operators.identities import golden_customers, link_customers
from dayloom.operators.reconciliation import missed_changes, reconcile_sources
from dayloom.plans.ingest_jobs import api_responses, incoming_files, ingest_versions, merge_sources_job
from dayloom.plans.transaction_jobs import customer_transactions
from dayloom.schemas import RAW_COLUMNS
from dayloom.session import run_root
from dayloom.sources import files, rest
from dayloom.sources.store import SnapshotTable


def link_customer_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of all sources that are one person under several ids."""
    root = run_root(spark, "identities")
    clean = SnapshotTable(spark, root, "cleaned").write(clean_customers(merge_sources_job(spark, data_dir)))
    return link_customers(clean, root)


def build_golden_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the golden customer table: one record per person over all ids and sources."""
    root = run_root(spark, "golden-customers")
    clean = SnapshotTable(spark, root, "cleaned").write(clean_customers(merge_sources_job(spark, data_dir)))
    golden = golden_customers(clean, link_customers(clean, root), customer_transactions(spark, data_dir))
    return SnapshotTable(spark, root, "golden_customers").write(golden)


def reconcile_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where database, API and files disagree about a customer."""
    return reconcile_sources(merge_sources_job(spark, data_dir))


def arrivals(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """API and file records under the raw columns, each with the time it ``arrived_at``.

    All file versions count, also those replaced since: each may have been the first to tell
    of a change.
    """
    pages = rest.page_records(api_responses(spark, data_dir)).withColumnRenamed("fetched_at", "arrived_at")
    versions = files.picked_up(incoming_files(spark, data_dir))
    landed, _ = ingest_versions(versions)
    landed = landed.filter(F.col("route") == "customer").withColumnRenamed("modified_at", "arrived_at")
    columns = [*RAW_COLUMNS, "arrived_at"]
    return pages.select(*columns).unionByName(landed.select(*columns))


def loads_to_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates whose load must be repeated, as API or file records for them came after it."""
    return missed_changes(arrivals(spark, data_dir, run_root(spark, "late-records")))
