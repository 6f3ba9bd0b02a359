"""Backup and rollback of a day's load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.dates import as_date, between_days, on_day
from dayloom.schemas import WAREHOUSE_COLUMNS
from dayloom.sources.store import PartitionedZone


def loaded_on(customers: DataFrame, d, col: str = "load_date") -> DataFrame:
    """Rows whose load time falls on UTC day ``d``."""
    return customers.filter(on_day(F.col(col), d))


def delete_load(df: DataFrame, d, col: str = "load_date") -> DataFrame:
    """Rows not loaded on UTC day ``d``; rows with a NULL time stay."""
    return df.filter(~F.coalesce(on_day(F.col(col), d), F.lit(False)))


def delete_metrics(metrics: DataFrame, d) -> DataFrame:
    """Metric rows of every date but ``d``."""
    return metrics.filter(~F.col("metric_date").eqNullSafe(F.lit(as_date(d))))


def restore_candidates(live: DataFrame, backup: DataFrame, d, lookback_days: int = 1) -> DataFrame:
    """Per customer missing from ``live``, its latest backup row saved in the lookback days.

    Latest means the greatest load_date, then the greatest updated_at (NULL last); exact
    repeats collapse. The backup is filtered to the lookback days before the anti join,
    so only those days are shuffled.
    """
    day = as_date(d)
    window = backup.filter(
        between_days(F.col("load_date"), day - dt.timedelta(days=lookback_days), day - dt.timedelta(days=1))
    )
    missing = window.join(live.select("customer_id"), "customer_id", "left_anti")
    order = ["load_date", "updated_at"] + [c for c in WAREHOUSE_COLUMNS if c not in ("customer_id", "load_date", "updated_at")]
    best = missing.groupBy("customer_id").agg(F.max(F.struct(*order)).alias("_b"))
    return best.select("customer_id", *[F.col(f"_b.{c}").alias(c) for c in order]).select(*WAREHOUSE_COLUMNS)


def restore_rows(live: DataFrame, backup: DataFrame, d, lookback_days: int = 1) -> DataFrame:
    """``live`` plus the restored backup rows of the customers it lacks."""
    return live.select(*WAREHOUSE_COLUMNS).unionByName(restore_candidates(live, backup, d, lookback_days))


def restore_over_dates(live: DataFrame, backup: DataFrame, dates, lookback_days: int = 1) -> DataFrame:
    """The customers after rolling back each of ``dates`` in ascending order."""
    kept, restored = split_over_dates(live, backup, dates, lookback_days)
    return kept.unionByName(restored)


def split_over_dates(live: DataFrame, backup: DataFrame, dates, lookback_days: int = 1) -> tuple[DataFrame, DataFrame]:
    """(rows of ``live`` that survive, restored backup rows) after rolling back ``dates``.

    Rolling back ``d`` deletes the rows loaded on ``d`` and gives each customer then
    missing its latest backup row of the ``lookback_days`` before ``d``. Per customer this
    is exact without replaying the dates: a row is deleted only on the date equal to its
    load day, and a restored row's load day lies before every later date, so it stays.
    A customer therefore keeps its row if its load day is not rolled back; otherwise (or
    if it was never in ``live``) it takes the best backup row of the first date, at or
    after its deletion, whose window holds one. Dates and window days are small tables
    (one row per calendar day), joined by broadcast.
    """
    spark = live.sparkSession
    days = sorted({as_date(d) for d in dates})
    order = ["load_date", "updated_at"] + [c for c in WAREHOUSE_COLUMNS if c not in ("customer_id", "load_date", "updated_at")]
    if not days:
        return live.select(*WAREHOUSE_COLUMNS), live.select(*WAREHOUSE_COLUMNS).limit(0)
    steps = spark.createDataFrame([(i + 1, d) for i, d in enumerate(days)], "step int, rollback_date date")
    windows = spark.createDataFrame(
        [(i + 1, d - dt.timedelta(days=k)) for i, d in enumerate(days) for k in range(1, lookback_days + 1)],
        "step int, backup_day date",
    )
    live_day = live.select(*WAREHOUSE_COLUMNS).withColumn("_day", F.to_date("load_date"))
    deleted_at = live_day.join(F.broadcast(steps), live_day["_day"] == steps["rollback_date"], "left")
    kept = deleted_at.filter(F.col("step").isNull()).select(*WAREHOUSE_COLUMNS)
    starts = deleted_at.filter(F.col("step").isNotNull()).select("customer_id", F.col("step").alias("_from"))
    tagged = backup.select(*WAREHOUSE_COLUMNS).withColumn("backup_day", F.to_date("load_date")).join(
        F.broadcast(windows), "backup_day"
    )
    eligible = tagged.join(kept.select("customer_id"), "customer_id", "left_anti").join(
        starts, "customer_id", "left"
    ).filter(F.col("_from").isNull() | (F.col("step") >= F.col("_from")))
    best = eligible.groupBy("customer_id").agg(
        F.max(F.struct((-F.col("step")).alias("_first"), *[F.col(c) for c in order])).alias("_b")
    )
    restored = best.select("customer_id", *[F.col(f"_b.{c}").alias(c) for c in order]).select(*WAREHOUSE_COLUMNS)
    return kept, restored


def rollback_impact(customers: DataFrame, metrics: DataFrame, backup: DataFrame) -> DataFrame:
    """Per loaded day: what rolling back that day alone would delete, restore and lose.

    One join tells it for all days. A backup row restores its customer only in the rollback
    of the day after its own, and only if no row of the customer stays: when the warehouse
    lacks the customer, or all its rows were loaded on the day rolled back.
    """
    rows = customers.select("customer_id", F.to_date("load_date").alias("day"))
    held = rows.groupBy("customer_id").agg(
        F.when(F.count("*") == F.count("day"), F.min("day")).alias("first"), F.max("day").alias("last"), F.lit(True).alias("held")
    )
    saved = backup.select("customer_id", F.date_add(F.to_date("load_date"), 1).alias("day")).filter(F.col("day").isNotNull()).distinct()
    alone = (F.col("first") == F.col("day")) & (F.col("last") == F.col("day"))
    restored = saved.join(held, "customer_id", "left").filter(F.col("held").isNull() | alone).groupBy("day").agg(
        F.count("*").alias("restored"), F.count("held").alias("again")
    )
    deleted = rows.filter(F.col("day").isNotNull()).distinct().groupBy("day").agg(F.count("*").alias("deleted"))
    dated = metrics.filter(F.col("metric_date").isNotNull()).groupBy(F.col("metric_date").alias("day")).agg(F.count("*").alias("metric_rows"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return deleted.join(dated, "day", "full").join(restored, "day", "left").select(
        "day",
        number(F.col("deleted")).alias("customers_deleted"),
        number(F.col("restored")).alias("customers_restored"),
        (number(F.col("deleted")) - number(F.col("again"))).alias("customers_lost"),
        number(F.col("metric_rows")).alias("metric_rows_deleted"),
    )


def rollback_zone(live: PartitionedZone, backup: PartitionedZone, d) -> list[str]:
    """Drop partition ``d`` of ``live`` and put the backup's ``d - 1`` partition back.

    Only those two partitions change, and the backup's files are taken over as they are:
    no data is copied or rewritten. When the backup has no ``d - 1`` partition, the live
    one is left as it is. Returns the live partition values after the rollback.
    """
    day = as_date(d)
    previous = (day - dt.timedelta(days=1)).isoformat()
    return live.change(drop=[day.isoformat()], take=(backup, [previous]))
