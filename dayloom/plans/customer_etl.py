"""The three customer Spark jobs: clean the raw zone, enrich it, aggregate daily metrics.

Each job reads the tables of a data folder, runs its operators as one Catalyst plan and
writes its zone as a new snapshot below the session's checkpoint folder. It returns the
zone as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators.customers import aggregate_customers, clean_customers, enrich_customers, tier_table
from dayloom.operators.history import customer_history
from dayloom.schemas import RAW_CUSTOMERS
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable
from dayloom.sources.tables import read_table


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone under the declared 8-column nullable schema."""
    return read_table(spark, data_dir, "raw_customers", RAW_CUSTOMERS)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(raw_customers(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_customers(cleaned(spark, data_dir), tier_table(spark))


def clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw zone and write the cleaned zone."""
    return SnapshotTable(spark, run_root(spark, "clean"), "cleaned").write(cleaned(spark, data_dir))


def enrich_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the raw zone and write the enriched zone."""
    return SnapshotTable(spark, run_root(spark, "enrich"), "enriched").write(enriched(spark, data_dir))


def aggregate_customer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics with 7-row rolling windows, written as the aggregated zone."""
    out = aggregate_customers(enriched(spark, data_dir), calendar=False)
    return SnapshotTable(spark, run_root(spark, "aggregate"), "aggregated").write(out)


def aggregate_calendar_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics with rolling windows over 7 calendar days."""
    return aggregate_customers(enriched(spark, data_dir), calendar=True)


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table: every state of each customer with its time span."""
    history = customer_history(raw_customers(spark, data_dir), tier_table(spark))
    return SnapshotTable(spark, run_root(spark, "history"), "customer_history").write(history)
