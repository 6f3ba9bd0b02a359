"""The daily load, its replay over a span of days, and the rollback it can be undone with.

``daily_load`` is the whole daily flow in one Spark session: extract the day's changed
records from the database table, the REST pages and the landed files; clean and enrich
them; write the dated enriched zone; quarantine rows that do not fit the warehouse; upsert
the customers; upsert that day's metrics; record the quality checks; back up the
customers loaded that day. Every table is written as a new snapshot, so a rerun of the
same day gives the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import as_date
from dayloom.operators import quality, warehouse
from dayloom.operators.customers import clean_customers, enrich_customers, tier_table
from dayloom.plans import ingest_jobs
from dayloom.plans.customer_etl import raw_customers
from dayloom.plans.rollback import RollbackStore, backup_day, customers_backup
from dayloom.plans.warehouse import customer_metrics, load_customers, load_metrics, record_checks, warehouse_customers
from dayloom.schemas import RAW_COLUMNS, WAREHOUSE_COLUMNS
from dayloom.session import run_root
from dayloom.sources import rest
from dayloom.sources.store import PartitionedZone, path_exists, write_text

UTC = dt.timezone.utc
LOAD_HOUR = 2
DAILY_LOAD_DAY = dt.date(2026, 3, 15)
BACKFILL_FIRST = dt.date(2026, 1, 2)
BACKFILL_LAST = dt.date(2026, 4, 1)
AS_OF_DAY = dt.date(2026, 2, 15)
#: Days that a backfill stores and marks as finished at once.
DAYS_AT_ONCE = 30


def load_time(d, hour: int = LOAD_HOUR) -> dt.datetime:
    day = as_date(d)
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


class Pipeline(RollbackStore):
    """The warehouse, its backup and zones, plus the dated enriched zone."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.enriched_zone = PartitionedZone(spark, root, "enriched_zone", "run_date")
        self.progress = f"{root}/progress"

    def finished(self, d) -> bool:
        return path_exists(self.spark, f"{self.progress}/{as_date(d).isoformat()}.done")

    def mark_finished(self, d) -> None:
        write_text(self.spark, f"{self.progress}/{as_date(d).isoformat()}.done", "done")


def daily_load(pipe: Pipeline, sources: DataFrame, d, load_ts=None) -> DataFrame:
    """Run the daily load of day ``d`` over raw-shaped source records.

    ``sources`` is the fan-in of every source; only records with ``updated_at`` in
    ``(d - 1 day, d]`` are loaded. Returns the customers table after the load.
    """
    day = as_date(d)
    load_ts = load_ts or load_time(day)
    changed = ingest_jobs.extract_interval(sources.select(*RAW_COLUMNS), day)
    enriched = pipe.enriched_zone
    enriched_rows = enrich_customers(clean_customers(changed), tier_table(pipe.spark))
    dated = enriched_rows.withColumn("run_date", F.lit(day))
    enriched.write_partitions(dated, [day.isoformat()])
    todays = enriched.read_written(dated, [day.isoformat()]).drop("run_date")
    customers = load_customers(pipe, todays, load_ts)
    load_metrics(pipe, customers, day)
    record_checks(pipe, customers, day)
    backup_day(pipe, customers, day)
    pipe.mark_finished(day)
    return customers


def replay_days(pipe: Pipeline, sources: DataFrame, first, last, hour: int = LOAD_HOUR) -> DataFrame:
    """Run ``daily_load`` for every day from ``first`` to ``last``, in order, one at a time.

    Days already finished in ``pipe`` are skipped. Each day costs several Spark jobs, so
    long spans should use ``backfill``, which computes the same state in one pass.
    """
    day, end = as_date(first), as_date(last)
    while day <= end:
        if not pipe.finished(day):
            daily_load(pipe, sources, day, load_time(day, hour))
        day += dt.timedelta(days=1)
    return pipe.current_customers()


def load_day(col: Column) -> Column:
    """The run date whose extract window ``(d - 1 day, d]`` holds the timestamp."""
    return F.date_add(F.to_date(col - F.expr("INTERVAL 1 MICROSECOND")), 1)


def _days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def daily_upserts(spark: SparkSession, sources: DataFrame, lo, hi, hour: int = LOAD_HOUR):
    """(enriched daily winners with limit reasons, warehouse rows each day would upsert).

    Every record goes to the run date whose window holds its ``updated_at``; per id and
    run date the winner is chosen and cleaned as a daily load would, then enriched and
    checked. A kept winner is upserted that day with ``load_date`` at ``hour`` and the
    ``created_at`` of the id's first kept day.
    """
    rows = sources.select(*RAW_COLUMNS).filter(F.col("updated_at").isNotNull())
    rows = rows.withColumn("run_date", load_day(F.col("updated_at")))
    rows = rows.filter(F.col("run_date").between(F.lit(as_date(lo)), F.lit(as_date(hi))))
    enriched = enrich_customers(clean_customers(rows, per=("run_date",)), tier_table(spark))
    checked = quality.with_limit_reasons(enriched)
    kept = warehouse.to_warehouse_schema(checked.filter(F.size("reasons") == 0), keep=("run_date",))
    by_day = Window.partitionBy("customer_id").orderBy("run_date")
    upserts = kept.withColumn("created_at", F.first("created_at").over(by_day)).withColumn(
        "load_date", F.col("run_date").cast("timestamp") + F.expr(f"INTERVAL {hour} HOURS")
    )
    return checked, upserts.select(*WAREHOUSE_COLUMNS, "run_date")


def metric_days(loads: DataFrame, hi) -> DataFrame:
    """Each day's upserted rows, placed on the metric dates whose snapshot counts them.

    The snapshot of day ``d`` counts the rows with ``updated_at`` at or after ``d - 1``
    00:00. A row upserted on day ``k`` has ``updated_at`` in ``(k - 1, k]``, so it counts
    on day ``k``, and on ``k + 1`` too when it is exactly ``k`` 00:00 and no newer upsert
    of the same id replaced it on ``k + 1``.
    """
    nxt = F.lead("run_date").over(Window.partitionBy("customer_id").orderBy("run_date"))
    with_next = loads.withColumn("_next", nxt)
    day_after = F.date_add("run_date", 1)
    also_next = (
        (F.col("updated_at") == F.col("run_date").cast("timestamp"))
        & (day_after <= F.lit(as_date(hi)))
        & (F.col("_next").isNull() | (F.col("_next") > day_after))
    )
    dates = F.when(also_next, F.array("run_date", day_after)).otherwise(F.array("run_date"))
    return with_next.select(*WAREHOUSE_COLUMNS, F.explode(dates).alias("metric_date"))


def latest_loads(loads: DataFrame) -> DataFrame:
    """The customers table that the daily upserts lead to: each id's row of its last day."""
    rest = [c for c in WAREHOUSE_COLUMNS if c != "customer_id"]
    return (
        loads.groupBy("customer_id")
        .agg(F.max_by(F.struct(*rest), "run_date").alias("_r"))
        .select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


def checks_of_days(loads: DataFrame, days: list[dt.date]) -> DataFrame:
    """The quality checks of each of ``days`` over its upserts, also where it has none."""
    calendar = loads.sparkSession.createDataFrame([(d,) for d in days], "check_date date")
    per_day = loads.groupBy(F.col("run_date").alias("check_date")).agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(F.col("email").isNull()).alias("null_emails")
    )
    counts = calendar.join(per_day, "check_date", "left").fillna(0, ["loaded", "null_emails"])
    return counts.select(quality.check_rows(F.col("check_date"), F.col("loaded"), F.col("null_emails")))


def customers_as_of(pipe: Pipeline, d) -> DataFrame:
    """The customers table after day ``d``, read from the daily upserts up to ``d``."""
    loads = pipe.backup_zone.read([x for x in pipe.backup_zone.manifest() if x <= as_date(d).isoformat()])
    if loads is None:
        return pipe.spark.createDataFrame([], pipe.current_customers().schema)
    return latest_loads(loads)


def store_loads(pipe: Pipeline, sources: DataFrame, days: list[dt.date], hour: int = LOAD_HOUR) -> None:
    """Store what the daily loads of ``days``, which follow each other, enrich and upsert.

    An id that an earlier stored day has loaded keeps the ``created_at`` of its first one.
    """
    checked, upserts = daily_upserts(pipe.spark, sources, days[0], days[-1], hour)
    values = [d.isoformat() for d in days]
    earlier = pipe.backup_zone.read([v for v in pipe.backup_zone.manifest() if v < values[0]])
    if earlier is not None:
        first = earlier.groupBy("customer_id").agg(F.min_by(F.struct("created_at"), "run_date").alias("_first"))
        created = F.when(F.col("_first").isNotNull(), F.col("_first.created_at")).otherwise(F.col("created_at"))
        upserts = upserts.join(first, "customer_id", "left").withColumn("created_at", created).drop("_first")
    pipe.enriched_zone.write_partitions(checked.drop("reasons"), values)
    pipe.backup_zone.write_partitions(upserts, values)
    for d in days:
        pipe.mark_finished(d)


def backfill(
    pipe: Pipeline, sources: DataFrame, first, last, hour: int = LOAD_HOUR, days_at_once: int = DAYS_AT_ONCE
) -> DataFrame:
    """The state that ``daily_load`` reaches after every day from ``first`` to ``last``.

    Instead of one load per day (as ``replay_days`` does), ``days_at_once`` days are computed
    in one pass over the sources by ``daily_upserts``, stored and marked as finished. From the
    stored days come: the quarantine; the log of every day's state (``customers_as_of``); the
    final customers table; the checks and metrics of every day. Finished days keep their
    stored partitions, so a stopped backfill resumes at the first day that was not stored.
    The warehouse starts empty.
    """
    lo, hi = as_date(first), as_date(last)
    spark = pipe.spark
    todo: list[dt.date] = []
    for d in _days(lo, hi):
        done = pipe.finished(d)
        if not done:
            todo.append(d)
        if todo and (done or d == hi or len(todo) == days_at_once):
            store_loads(pipe, sources, todo, hour)
            todo = []
    span = [d.isoformat() for d in _days(lo, hi)]
    enriched = pipe.enriched_zone.read(span)
    if enriched is not None:
        pipe.quarantine.write(quality.with_limit_reasons(enriched).filter(F.size("reasons") > 0))
    loads = pipe.backup_zone.read(span)
    if loads is None:
        loads = daily_upserts(spark, sources.limit(0), lo, hi, hour)[1]

    customers = pipe.customers.write(latest_loads(loads))
    pipe.dq_checks.write(checks_of_days(loads, _days(lo, hi)), partition_by=["check_date"])
    pipe.metrics.write(warehouse.summarize_metrics(metric_days(loads, hi)))
    return customers


# Jobs over a data folder -------------------------------------------------------------


def all_sources(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Database rows, REST records and landed customer records, duplicates kept."""
    landed = ingest_jobs.ingest_incoming(spark, ingest_jobs.incoming_files(spark, data_dir), root)
    return ingest_jobs.merge_sources(
        raw_customers(spark, data_dir), rest.page_records(ingest_jobs.api_responses(spark, data_dir)), landed
    )


def daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily load of 2026-03-15 on top of the warehouse left by earlier loads."""
    root = run_root(spark, "daily-load")
    pipe = Pipeline(spark, root)
    pipe.seed(customers=warehouse_customers(spark, data_dir), metrics=customer_metrics(spark, data_dir))
    pipe.seed_zones(backup=customers_backup(spark, data_dir))
    return daily_load(pipe, all_sources(spark, data_dir, root), DAILY_LOAD_DAY)


def backfill_daily_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily load over the whole span from an empty warehouse."""
    pipe = Pipeline(spark, run_root(spark, "backfill"))
    return backfill(pipe, raw_customers(spark, data_dir), BACKFILL_FIRST, BACKFILL_LAST)


def customers_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table after the load of 2026-02-15, from the stored loads of the whole span."""
    pipe = Pipeline(spark, run_root(spark, "customers-as-of"))
    backfill(pipe, raw_customers(spark, data_dir), BACKFILL_FIRST, BACKFILL_LAST)
    return customers_as_of(pipe, AS_OF_DAY)
