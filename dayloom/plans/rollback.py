"""Rollback jobs: back up a day's load, delete it, restore from backup, roll back the zone."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import as_date, utc_day
from dayloom.operators import rollback
from dayloom.plans.warehouse import Warehouse, customer_metrics, warehouse_customers
from dayloom.schemas import CUSTOMER_METRICS, METRIC_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_CUSTOMERS
from dayloom.session import run_root
from dayloom.sources.buckets import BucketedTable
from dayloom.sources.store import PartitionedZone, SnapshotTable, write_text
from dayloom.sources.tables import read_table

BACKUP_DAY = dt.date(2026, 2, 15)
ROLLBACK_DAY = dt.date(2026, 3, 10)
ZONE_COLUMN = "run_date"


class RollbackStore(Warehouse):
    """A warehouse whose tables can be rolled back by day.

    Besides the snapshot tables, it keeps the customers table partitioned by load day and
    the metrics partitioned by metric date, plus the backup and the stored customers zone,
    both partitioned by run date. Rolling a day back then drops partitions and rewrites at
    most the previous day's, instead of rewriting whole tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        given: dict[str, DataFrame] = {}
        self.backup_zone = PartitionedZone(spark, root, "customers_backup_zone", ZONE_COLUMN, given)
        self.live_zone = PartitionedZone(spark, root, "customers_zone", ZONE_COLUMN, given)
        self.customers_by_day = PartitionedZone(spark, root, "customers_by_load_day", ZONE_COLUMN, given)
        self.metrics_by_day = PartitionedZone(spark, root, "metrics_by_date", "metric_date")
        self.log = f"{root}/rollback_log"
        self._zone_matches_customers = False

    def seed_zones(self, customers: DataFrame | None = None, backup: DataFrame | None = None) -> None:
        """Let tables be zones partitioned by the UTC day of ``load_date``, without a copy."""
        if customers is not None:
            self._zone_matches_customers = not self.live_zone.manifest() and not self.customers_by_day.manifest()
            self.live_zone.start_from(by_run_date(customers))
        if backup is not None:
            self.backup_zone.start_from(by_run_date(backup))

    def _partitioned_tables(self) -> None:
        """Hold customers by load day and metrics by date, ready for day-wise rollback.

        When the stored zone was made from the same customers table, its files are taken
        over as they are instead of being written again.
        """
        if not self._is_newer(self.customers_by_day, self.customers):
            if self._zone_matches_customers and self._is_newer(self.live_zone, self.customers):
                self.customers_by_day.change(take=(self.live_zone, list(self.live_zone.manifest())))
            else:
                self.customers_by_day.write_all(by_run_date(self.current_customers()))
            self._zone_matches_customers = False
        if not self._is_newer(self.metrics_by_day, self.metrics):
            self.metrics_by_day.write_all(self.current_metrics())

    @staticmethod
    def _is_newer(by_day: PartitionedZone, table: BucketedTable | SnapshotTable) -> bool:
        """Whether rollbacks changed a table since its last load, so that its days are current."""
        return by_day.exists() and by_day.changed_at() >= table.changed_at()

    def current_customers(self) -> DataFrame:
        if self._is_newer(self.customers_by_day, self.customers):
            rows = self.customers_by_day.read()
            return self.spark.createDataFrame([], WAREHOUSE_CUSTOMERS) if rows is None else rows.select(*WAREHOUSE_COLUMNS)
        return super().current_customers()

    def change_customers(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if self._is_newer(self.customers_by_day, self.customers):
            return self.customers.write(change(self.current_customers()))
        return super().change_customers(keys, change)

    def current_metrics(self) -> DataFrame:
        if self._is_newer(self.metrics_by_day, self.metrics):
            rows = self.metrics_by_day.read()
            if rows is None:
                return self.spark.createDataFrame([], CUSTOMER_METRICS)
            return rows.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(METRIC_COLUMNS, CUSTOMER_METRICS.fields)])
        return super().current_metrics()

    def backup_rows(self, days: list[str] | None = None) -> DataFrame:
        rows = self.backup_zone.read(days)
        if rows is None:
            return self.spark.createDataFrame([], WAREHOUSE_CUSTOMERS)
        return rows.select(*WAREHOUSE_COLUMNS)


def by_run_date(customers: DataFrame) -> DataFrame:
    return customers.select(*WAREHOUSE_COLUMNS).withColumn(ZONE_COLUMN, utc_day(F.col("load_date")))


def backup_day(store: RollbackStore, customers: DataFrame, d) -> DataFrame:
    """Save the customers loaded on ``d`` as the backup's ``d`` partition (replacing it)."""
    rows = rollback.loaded_on(customers.select(*WAREHOUSE_COLUMNS), d)
    dated, day = rows.withColumn(ZONE_COLUMN, F.lit(as_date(d))), [as_date(d).isoformat()]
    store.backup_zone.write_partitions(dated, day)
    return store.backup_zone.read_written(dated, day)


def rollback_days(store: RollbackStore, dates, lookback_days: int = 1) -> DataFrame:
    """Roll back each of ``dates`` in ascending order: one rollback run per date.

    Each run deletes its day from customer_metrics, rolls the stored zone back (drop the
    day, take the backup's previous day) and is recorded as done, in date order. The
    customers table after all runs is computed in one pass by ``split_over_dates``,
    which gives exactly the state the runs one after another would leave, and is written
    before anything reads it: the rolled-back days' partitions (the deleted rows) are
    dropped and the restored rows appended. Rerunning the same dates changes nothing further.
    """
    days = sorted({as_date(d) for d in dates})
    if not days:
        return store.current_customers()
    store._partitioned_tables()
    current = store.customers_by_day.read()
    live = current.select(*WAREHOUSE_COLUMNS) if current is not None else store.spark.createDataFrame([], WAREHOUSE_CUSTOMERS)
    window = sorted({(d - dt.timedelta(days=i)).isoformat() for d in days for i in range(1, lookback_days + 1)})
    backup = store.backup_rows([v for v in window if v in store.backup_zone.manifest()])
    _, restored = rollback.split_over_dates(live, backup, days, lookback_days)
    restored = by_run_date(restored)
    for day in days:
        store.metrics_by_day.drop_partitions([day.isoformat()])
    store.customers_by_day.change(drop=[d.isoformat() for d in days], append=restored)
    for day in days:
        partitions = rollback.rollback_zone(store.live_zone, store.backup_zone, day)
        write_text(store.spark, f"{store.log}/{day.isoformat()}.json",
                   json.dumps({"rollback_date": day.isoformat(), "state": "done", "zone_partitions": len(partitions)}))
    return store.current_customers()


def rollback_day(store: RollbackStore, d, lookback_days: int = 1) -> DataFrame:
    """Delete ``d`` from customers and metrics, restore from backup, roll back the zone."""
    return rollback_days(store, [d], lookback_days)


# Jobs over a data folder -------------------------------------------------------------


def customers_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers_backup").select(*WAREHOUSE_COLUMNS)


def seeded_store(spark: SparkSession, data_dir: str, job: str) -> RollbackStore:
    store = RollbackStore(spark, run_root(spark, job))
    customers = warehouse_customers(spark, data_dir)
    backup = customers_backup(spark, data_dir)
    store.seed(customers=customers, metrics=customer_metrics(spark, data_dir))
    store.seed_zones(customers=customers, backup=backup)
    return store


def backup_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the customers loaded on 2026-02-15 into the day-partitioned backup."""
    store = RollbackStore(spark, run_root(spark, "backup"))
    store.seed_zones(backup=customers_backup(spark, data_dir))
    return backup_day(store, warehouse_customers(spark, data_dir), BACKUP_DAY).select(*WAREHOUSE_COLUMNS)


def delete_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 2026-03-10 load from customers and metrics, as new snapshots."""
    store = Warehouse(spark, run_root(spark, "delete-load"))
    live = store.customers.write(rollback.delete_load(warehouse_customers(spark, data_dir), ROLLBACK_DAY))
    store.metrics.write(rollback.delete_metrics(customer_metrics(spark, data_dir), ROLLBACK_DAY))
    return live


def restore_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After deleting 2026-03-10, restore missing customers from the previous day's backup."""
    store = Warehouse(spark, run_root(spark, "restore"))
    live = rollback.delete_load(warehouse_customers(spark, data_dir), ROLLBACK_DAY)
    return store.customers.write(
        rollback.restore_rows(live, customers_backup(spark, data_dir), ROLLBACK_DAY, 1)
    )


def rollback_storage_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the customers zone for 2026-03-10 from the backup zone."""
    store = seeded_store(spark, data_dir, "rollback-zone")
    rollback.rollback_zone(store.live_zone, store.backup_zone, ROLLBACK_DAY)
    return store.live_zone.read().select(*WAREHOUSE_COLUMNS, ZONE_COLUMN)


def rollback_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollback job for 2026-03-10 with a one-day lookback."""
    store = seeded_store(spark, data_dir, "rollback-load")
    return rollback_day(store, ROLLBACK_DAY, 1)


def rollback_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each possible rollback would do, before any is run; changes no table."""
    return rollback.rollback_impact(
        warehouse_customers(spark, data_dir), customer_metrics(spark, data_dir), customers_backup(spark, data_dir)
    )
