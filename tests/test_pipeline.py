import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayloom.plans import pipeline
from dayloom.plans.customer_etl import raw_customers
from dayloom.plans.reference_sql import reference_sql
from dayloom.plans.rollback import customers_backup
from dayloom.plans.warehouse import customer_metrics, warehouse_customers
from dayloom.session import run_root

from oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_reference_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(pipeline.backfill_daily_loads_job(spark, data), duck(data), reference_sql("backfill_daily_loads"))


def same(a, b):
    return spark_rows(a) == spark_rows(b)


def test_one_pass_backfill_equals_day_by_day_replay(spark, sf0001):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 6)
    source = raw_customers(spark, sf0001)
    replayed = pipeline.Pipeline(spark, run_root(spark, "replay-check"))
    batch = pipeline.Pipeline(spark, run_root(spark, "batch-check"))
    a = pipeline.replay_days(replayed, source, first, last)
    b = pipeline.backfill(batch, source, first, last)
    assert same(a, b)
    assert same(replayed.current_metrics(), batch.current_metrics())
    assert same(replayed.current_checks().select("check_date", "check_name", "passed", "records_checked"),
                batch.current_checks().select("check_date", "check_name", "passed", "records_checked"))
    mid = dt.date(2026, 3, 3)
    as_of = pipeline.customers_as_of(batch, mid)
    again = pipeline.replay_days(pipeline.Pipeline(spark, run_root(spark, "replay-mid")), source, first, mid)
    assert same(as_of, again)


def test_backfill_resumes_after_a_stop(spark, sf0001):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 5)
    source = raw_customers(spark, sf0001)
    fresh = pipeline.backfill(pipeline.Pipeline(spark, run_root(spark, "fresh")), source, first, last)
    stopped = pipeline.Pipeline(spark, run_root(spark, "stopped"))
    pipeline.replay_days(stopped, source, first, dt.date(2026, 3, 2))
    assert stopped.finished(dt.date(2026, 3, 2)) and not stopped.finished(dt.date(2026, 3, 3))
    resumed = pipeline.backfill(stopped, source, first, last)
    assert same(fresh, resumed)


def test_stopped_backfill_keeps_its_finished_days(spark, sf0001, monkeypatch):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 5)
    source = raw_customers(spark, sf0001)
    whole = pipeline.Pipeline(spark, run_root(spark, "whole"))
    fresh = pipeline.backfill(whole, source, first, last)
    stopped = pipeline.Pipeline(spark, run_root(spark, "stopped-halfway"))
    write = stopped.backup_zone.write_partitions

    def write_until_third(df, values=()):
        if "2026-03-03" in values:
            raise RuntimeError("stopped")
        return write(df, values)

    monkeypatch.setattr(stopped.backup_zone, "write_partitions", write_until_third)
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.backfill(stopped, source, first, last, days_at_once=2)
    monkeypatch.undo()
    assert [stopped.finished(dt.date(2026, 3, d)) for d in range(1, 6)] == [True, True, False, False, False]
    unfinished = source.filter(F.col("updated_at") > F.lit(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)))
    assert same(fresh, pipeline.backfill(stopped, unfinished, first, last, days_at_once=2))
    assert same(whole.current_metrics(), stopped.current_metrics())
    rejected = ["run_date", "id", "reasons"]
    assert same(whole.quarantine.read().select(rejected), stopped.quarantine.read().select(rejected))


def test_daily_load_rerun_gives_same_state(spark, sf0001):
    pipe = pipeline.Pipeline(spark, run_root(spark, "rerun"))
    pipe.seed(customers=warehouse_customers(spark, sf0001), metrics=customer_metrics(spark, sf0001))
    pipe.seed_zones(backup=customers_backup(spark, sf0001))
    source = raw_customers(spark, sf0001)
    d = pipeline.DAILY_LOAD_DAY
    once = pipeline.daily_load(pipe, source, d)
    metrics_once = pipe.current_metrics()
    twice = pipeline.daily_load(pipe, source, d)
    assert same(once, twice) and same(metrics_once, pipe.current_metrics())
    checks = pipe.current_checks().filter(F.col("check_date") == F.lit(d))
    assert checks.count() == 2
    backed_up = pipe.backup_zone.read([d.isoformat()]).count()
    assert backed_up == once.filter(F.to_date("load_date") == F.lit(d)).count()
