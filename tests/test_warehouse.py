import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dayloom.operators import quality, warehouse
from dayloom.plans import warehouse as jobs
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import WAREHOUSE_CUSTOMERS

from oracle import assert_same, duck

UTC = dt.timezone.utc

JOBS = [
    ("check_column_limits", jobs.check_column_limits_job),
    ("check_primary_key", jobs.check_primary_key_job),
    ("duplicate_customer_report", jobs.duplicate_customer_report_job),
    ("profile_raw_customers", jobs.profile_raw_customers_job),
    ("upsert_customers", jobs.upsert_customers_job),
    ("diff_customers", jobs.diff_customers_job),
    ("segment_transitions", jobs.segment_transitions_job),
    ("metrics_snapshot", jobs.metrics_snapshot_job),
    ("upsert_metrics", jobs.upsert_metrics_job),
    ("load_warehouse", jobs.load_warehouse_job),
    ("data_quality_checks", jobs.data_quality_checks_job),
    ("data_quality_history", jobs.data_quality_history_job),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


def customer(cid, email="a@b.co", created=None, updated=None, loaded=None, ov="10.00", dv="8.00",
             segment="low_value", tier="premium"):
    return (cid, f"N{cid}", email, "1", "active", tier, segment,
            None if ov is None else Decimal(ov), None if dv is None else Decimal(dv),
            created, updated, loaded)


def test_upsert_keeps_created_at_and_overwrites_nulls(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    target = spark.createDataFrame(
        [customer(1, created=t0, updated=t0 + dt.timedelta(days=5), loaded=t0),
         customer(2, created=t0, updated=t0, loaded=t0)], WAREHOUSE_CUSTOMERS)
    source = spark.createDataFrame(
        [customer(1, email=None, created=t0 + dt.timedelta(days=9), updated=t0 + dt.timedelta(days=2)),
         customer(3, created=t0, updated=t0)], WAREHOUSE_CUSTOMERS).drop("load_date")
    load_ts = dt.datetime(2024, 2, 1, 3, tzinfo=UTC)
    out = {r.customer_id: r for r in warehouse.upsert_customers(target, source, load_ts).collect()}
    assert out[1].email is None
    assert out[1].created_at == t0.replace(tzinfo=None)
    assert out[1].updated_at == (t0 + dt.timedelta(days=2)).replace(tzinfo=None)
    assert out[1].load_date == load_ts.replace(tzinfo=None)
    assert out[2].load_date == t0.replace(tzinfo=None)
    assert sorted(out) == [1, 2, 3]


def test_upsert_twice_equals_once(spark, sf001):
    target = jobs.warehouse_customers(spark, sf001)
    source = jobs.shaped_source(spark, sf001)
    ts = dt.datetime(2026, 4, 1, 2, tzinfo=UTC)
    once = warehouse.upsert_customers(target, source, ts)
    twice = warehouse.upsert_customers(once, source, ts)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_snapshot_of_two_customers(spark):
    d = dt.date(2024, 1, 2)
    loaded = dt.datetime(2024, 1, 2, 3, tzinfo=UTC)
    rows = [customer(6, ov="0.00", dv="0.00", updated=loaded, loaded=loaded),
            customer(-3, ov="100.00", dv="80.00", updated=loaded, loaded=loaded)]
    snap = warehouse.metrics_snapshot(spark.createDataFrame(rows, WAREHOUSE_CUSTOMERS), d).collect()
    assert len(snap) == 1
    assert (snap[0].customer_count, snap[0].total_value, snap[0].avg_discount) == (2, Decimal("80.00"), Decimal("20.00"))


def test_checks_on_empty_day(spark):
    empty = spark.createDataFrame([], WAREHOUSE_CUSTOMERS)
    rows = {r.check_name: (r.passed, r.records_checked) for r in quality.run_checks(empty, "2024-01-02").collect()}
    assert rows == {"customer_count": (False, 0), "null_emails": (True, 0)}


def test_limits_reject_big_value_and_long_phone(spark):
    from dayloom.operators.customers import enrich_customers, tier_table
    from dayloom.schemas import RAW_CUSTOMERS
    raw = spark.createDataFrame(
        [(1, "a", None, "1" * 51, None, None, "active", 1.0),
         (2, "b", None, "1", None, None, "active", 100000000.0),
         (3, "c", None, "1", None, None, "active", 99999999.994),
         (4, "d", None, "1", None, None, "active", float("nan"))], RAW_CUSTOMERS)
    enriched = enrich_customers(raw, tier_table(spark))
    out = {r.id: r.reasons for r in quality.check_column_limits(enriched).collect()}
    assert out == {1: ["phone"], 2: ["original_value", "discounted_value"], 4: ["original_value", "discounted_value"]}


def test_metrics_upsert_broadcasts_snapshot(spark, sf001):
    target = jobs.customer_metrics(spark, sf001)
    snap = warehouse.metrics_snapshot(jobs.warehouse_customers(spark, sf001), jobs.SNAPSHOT_DAY)
    plan = warehouse.upsert_metrics(target, snap)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
