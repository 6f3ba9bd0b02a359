"""Repair the warehouse after records came too late for their daily load.

Only customers with late records can differ from what the loads left, so only their days
are computed again; every table is then corrected for the run dates that change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import as_date
from dayloom.operators import warehouse
from dayloom.operators.reconciliation import came_late, run_date_of
from dayloom.plans import pipeline
from dayloom.plans.customer_etl import raw_customers
from dayloom.plans.source_audits import arrivals
from dayloom.schemas import RAW_COLUMNS, WAREHOUSE_COLUMNS
from dayloom.session import run_root
from dayloom.sources.store import PartitionedZone, SnapshotTable

CORRECTION_COLUMNS = ["customer_id", "change", *WAREHOUSE_COLUMNS[1:]]


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that are not the same in both tables, with ``change``: insert, update or delete.

    ``keys`` are unique and never NULL. Deleted rows are shown as they were, others as they are.
    """
    rest = [c for c in after.columns if c not in keys]
    packed = lambda df, name: df.select(*keys, F.struct(*rest).alias(name))
    both = packed(before, "_old").join(packed(after, "_new"), keys, "full")
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return (
        both.filter(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(*keys, change.alias("change"), F.coalesce("_new", "_old").alias("_row"))
        .select(*keys, "change", "_row.*")
    )


def correct_zone(zone: PartitionedZone, rows: DataFrame, ids: DataFrame, key: str, days: list[dt.date]) -> None:
    """Let ``rows`` replace all rows of the customers ``ids`` in the partitions of ``days``."""
    values = [d.isoformat() for d in days]
    rows = rows.filter(F.col("run_date").isin(days))
    stored = zone.read(values)
    if stored is not None:
        rows = stored.join(ids.select(F.col("id").alias(key)), key, "left_anti").unionByName(rows)
    zone.write_partitions(rows, values)


def repair(pipe: pipeline.Pipeline, sources: DataFrame, late: DataFrame, first, last,
           hour: int = pipeline.LOAD_HOUR) -> DataFrame:
    """Bring the backfilled ``pipe`` to the state it would have had with the ``late`` records.

    ``sources`` has all records, late ones included; ``first`` to ``last`` are the days that
    were backfilled. Returns the customers that changed. Run dates are collected: there is
    at most one per day of the span.
    """
    spark, lo, hi = pipe.spark, as_date(first), as_date(last)
    days_of = lambda df: sorted(r[0] for r in df.distinct().collect())
    table = lambda name: SnapshotTable(spark, pipe.root, name)
    ids = table("late_customers").write(late.filter(F.col("id").isNotNull()).select("id").distinct())
    late_days = days_of(late.select(run_date_of(F.col("updated_at")).alias("d")).filter(F.col("d").between(lo, hi)))
    checked, upserts = pipeline.daily_upserts(spark, sources.join(ids, "id", "left_semi"), lo, hi, hour)
    upserts = table("repaired_loads").write(upserts)

    of_late = ids.select(F.col("id").alias("customer_id"))
    stored = pipe.backup_zone.read()
    loads = upserts.limit(0) if stored is None else stored.join(of_late, "customer_id", "left_semi")
    days = days_of(changed_rows(loads, upserts, ["customer_id", "run_date"]).select("run_date"))
    before = pipe.current_customers()
    changes = changed_rows(
        before.join(of_late, "customer_id", "left_semi"), pipeline.latest_loads(upserts), ["customer_id"]
    )
    changes = table("corrections").write(changes.select(*CORRECTION_COLUMNS))
    corrected = changes.filter("change <> 'delete'").select(*WAREHOUSE_COLUMNS)
    pipe.change_customers(changes, lambda held: held.join(changes, "customer_id", "left_anti").unionByName(corrected))

    if late_days:
        correct_zone(pipe.enriched_zone, checked.drop("reasons"), ids, "id", late_days)
        rejected = checked.filter(F.size("reasons") > 0)
        if pipe.quarantine.exists():
            rejected = pipe.quarantine.read().join(ids, "id", "left_anti").unionByName(rejected)
        pipe.quarantine.write(rejected)
    if days:
        correct_zone(pipe.backup_zone, upserts, ids, "customer_id", days)
        correct_days(pipe, upserts.limit(0), days, hi)
    return changes


def correct_days(pipe: pipeline.Pipeline, no_loads: DataFrame, days: list[dt.date], hi: dt.date) -> None:
    """Compute the checks and metrics of ``days`` again from their stored loads.

    A row loaded at midnight also counts in the next day's metrics, so these change too, and
    need the loads of the day before.
    """
    one = dt.timedelta(days=1)
    metric_dates = sorted({d for day in days for d in (day, day + one) if d <= hi})
    needed = sorted({d for day in metric_dates for d in (day - one, day)})
    loads = pipe.backup_zone.read_written(no_loads, [d.isoformat() for d in needed])
    checks = pipe.current_checks().filter(~F.col("check_date").isin(days))
    again = pipeline.checks_of_days(loads, days)
    pipe.dq_checks.write(checks.unionByName(again), partition_by=["check_date"])
    counted = pipeline.metric_days(loads, hi).filter(F.col("metric_date").isin(metric_dates))
    metrics = pipe.current_metrics().filter(~F.col("metric_date").isin(metric_dates))
    pipe.metrics.write(metrics.unionByName(warehouse.summarize_metrics(counted)))


def apply_late_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records that came in time, then repair the warehouse for those that did not.

    Database rows are never late; API and file records are when they arrived after the load of
    their run date.
    """
    root = run_root(spark, "apply-late-records")
    database = raw_customers(spark, data_dir)
    arrived = SnapshotTable(spark, root, "arrivals").write(
        arrivals(spark, data_dir, root).withColumn("late", came_late(F.col("updated_at"), F.col("arrived_at")))
    )
    pipe, span = pipeline.Pipeline(spark, root), (pipeline.BACKFILL_FIRST, pipeline.BACKFILL_LAST)
    in_time = arrived.filter(~F.col("late")).select(*RAW_COLUMNS)
    pipeline.backfill(pipe, database.select(*RAW_COLUMNS).unionByName(in_time), *span)
    everything = database.select(*RAW_COLUMNS).unionByName(arrived.select(*RAW_COLUMNS))
    return repair(pipe, everything, arrived.filter("late"), *span)
