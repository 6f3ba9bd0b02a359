"""Warehouse jobs: upsert customers, compute and upsert metrics, record quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import as_date, as_timestamp
from dayloom.operators import quality, warehouse
from dayloom.plans.customer_etl import enriched, raw_customers
from dayloom.schemas import CUSTOMER_METRICS, DQ_CHECKS, METRIC_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_CUSTOMERS
from dayloom.session import run_root, use_utc
from dayloom.sources.buckets import BucketedTable
from dayloom.sources.store import SnapshotTable
from dayloom.sources.tables import read_table


class Warehouse:
    """The warehouse tables of one environment below ``root``; customers are kept in buckets."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.customers = BucketedTable(spark, root, "customers", "customer_id", WAREHOUSE_CUSTOMERS)
        self.metrics = SnapshotTable(spark, root, "customer_metrics")
        self.quarantine = SnapshotTable(spark, root, "quarantine")
        self.dq_checks = SnapshotTable(spark, root, "dq_checks")
        self.backup = SnapshotTable(spark, root, "customers_backup")

    def _read_or_empty(self, table: SnapshotTable, schema) -> DataFrame:
        if table.exists():
            return table.read()
        return self.spark.createDataFrame([], schema)

    def current_customers(self) -> DataFrame:
        """The customers table; an absent table is created empty with its declared types."""
        return self.customers.read().select(*WAREHOUSE_COLUMNS)

    def change_customers(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``change`` to the customers that share a bucket with ``keys``; return all."""
        return self.customers.update(keys, change)

    def current_metrics(self) -> DataFrame:
        return self._read_or_empty(self.metrics, CUSTOMER_METRICS).select(*METRIC_COLUMNS)

    def current_checks(self) -> DataFrame:
        return self._read_or_empty(self.dq_checks, DQ_CHECKS)

    def current_backup(self) -> DataFrame:
        return self._read_or_empty(self.backup, WAREHOUSE_CUSTOMERS).select(*WAREHOUSE_COLUMNS)

    def seed(self, customers: DataFrame | None = None, metrics: DataFrame | None = None,
             backup: DataFrame | None = None) -> None:
        """Let existing tables (earlier loads) be the first state of those that are absent.

        They are read where they lie; the first write makes the first version of its own.
        """
        if customers is not None:
            self.customers.start_from(customers.select(*WAREHOUSE_COLUMNS))
        if metrics is not None and not self.metrics.exists():
            self.metrics.start_from(metrics.select(*METRIC_COLUMNS))
        if backup is not None and not self.backup.exists():
            self.backup.start_from(backup.select(*WAREHOUSE_COLUMNS))


def accepted_source(checked: DataFrame) -> DataFrame:
    """Warehouse-shaped source rows of those checked that are within the column limits."""
    return warehouse.to_warehouse_schema(checked.filter(F.size("reasons") == 0))


def load_customers(wh: Warehouse, enriched_df: DataFrame, load_ts) -> DataFrame:
    """Upsert enriched customers into the customers table; quarantine those that don't fit.

    The checked rows are stored first, since the quarantine, the choice of buckets and the
    merge all read them.
    """
    checked = SnapshotTable(wh.spark, wh.root, "checked_load").write(quality.with_limit_reasons(enriched_df))
    wh.quarantine.write(checked.filter(F.size("reasons") > 0))
    source = accepted_source(checked)
    return wh.change_customers(source, lambda held: warehouse.upsert_customers(held, source, load_ts))


def load_metrics(wh: Warehouse, customers: DataFrame, d) -> DataFrame:
    """Upsert the metrics snapshot of ``d`` into customer_metrics and write it."""
    snapshot = warehouse.metrics_snapshot(customers, d)
    return wh.metrics.write(warehouse.upsert_metrics(wh.current_metrics(), snapshot))


def record_checks(wh: Warehouse, customers: DataFrame, d) -> DataFrame:
    """Append the checks of ``d`` to the check log, replacing an earlier run of ``d``."""
    day = as_date(d)
    checks = quality.run_checks(customers, day)
    kept = wh.current_checks().filter(~F.col("check_date").eqNullSafe(F.lit(day)))
    wh.dq_checks.write(kept.unionByName(checks), partition_by=["check_date"])
    return checks


# Jobs over a data folder -------------------------------------------------------------

UPSERT_LOAD_TS = dt.datetime(2026, 4, 1, 2, 0, tzinfo=dt.timezone.utc)
SNAPSHOT_DAY = dt.date(2026, 2, 15)
LOAD_DAY = dt.date(2026, 4, 1)


def warehouse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_customers").select(*WAREHOUSE_COLUMNS)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_metrics").select(*METRIC_COLUMNS)


def shaped_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched raw customers within the column limits, shaped for the warehouse."""
    return accepted_source(quality.with_limit_reasons(enriched(spark, data_dir)))


def check_column_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine enriched customers that do not fit the warehouse columns."""
    rejected = quality.check_column_limits(enriched(spark, data_dir))
    return SnapshotTable(spark, run_root(spark, "column-limits"), "quarantine").write(rejected)


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_key(raw_customers(spark, data_dir), ["id"])


def duplicate_customer_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_report(raw_customers(spark, data_dir))


def profile_raw_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_columns(raw_customers(spark, data_dir))


def upsert_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all enriched raw customers into the given warehouse customers table."""
    wh = Warehouse(spark, run_root(spark, "upsert-customers"))
    wh.seed(customers=warehouse_customers(spark, data_dir))
    return load_customers(wh, enriched(spark, data_dir), UPSERT_LOAD_TS)


def diff_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.diff_customers(warehouse_customers(spark, data_dir), shaped_source(spark, data_dir))


def segment_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.segment_transitions(warehouse_customers(spark, data_dir), shaped_source(spark, data_dir))


def metrics_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.metrics_snapshot(warehouse_customers(spark, data_dir), SNAPSHOT_DAY)


def upsert_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, run_root(spark, "upsert-metrics"))
    wh.seed(metrics=customer_metrics(spark, data_dir))
    return load_metrics(wh, warehouse_customers(spark, data_dir), SNAPSHOT_DAY)


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load job for 2026-04-01: upsert all customers, then upsert that day's metrics."""
    wh = Warehouse(spark, run_root(spark, "load-warehouse"))
    wh.seed(customers=warehouse_customers(spark, data_dir), metrics=customer_metrics(spark, data_dir))
    customers = load_customers(wh, enriched(spark, data_dir), as_timestamp(dt.datetime(2026, 4, 1, 2, 0)))
    return load_metrics(wh, customers, LOAD_DAY)


def data_quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, run_root(spark, "dq-checks"))
    return record_checks(wh, warehouse_customers(spark, data_dir), SNAPSHOT_DAY)


def data_quality_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_history(warehouse_customers(spark, data_dir))
