"""Late records, erasure, golden customers, incidents, facts and retention; short rows are made up here."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dayloom.operators import incidents, transactions
from dayloom.operators.alerts import parse_alerts
from dayloom.operators.as_of import counts_before, with_state_at
from dayloom.operators.customers import VERSION_ORDER, clean_customers
from dayloom.operators.identities import golden_customers
from dayloom.plans import alerting, erasure, late_records, pipeline, transaction_jobs
from dayloom.plans.ingest_jobs import merge_sources_job
from dayloom.plans.customer_etl import raw_customers
from dayloom.plans.reference_sql import reference_sql
from dayloom.plans.transaction_jobs import customer_transactions
from dayloom.schemas import CUSTOMER_TRANSACTIONS, RAW_CUSTOMERS, WAREHOUSE_CUSTOMERS
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable

from oracle import assert_same, duck, spark_rows

JOBS = {
    "build_transaction_facts": transaction_jobs.build_transaction_facts_job,
    "customer_retention": transaction_jobs.customer_retention_job,
    "erase_customers": erasure.erase_customers_job,
    "incident_report": alerting.incident_report_job,
}


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    assert_same(JOBS[name](spark, data), duck(data), reference_sql(name))


def test_state_at_a_moment(spark):
    states = spark.createDataFrame([(1, at(1), "a"), (1, at(1, 0, 30), None), (1, at(9), "c"), (2, at(2), "x")], "k long, since timestamp, s string")
    events = [(1, at(1)), (1, at(1)), (1, at(1, 0, 29)), (1, at(1, 0, 30)), (1, at(8)), (1, at(20)), (2, at(1)), (3, at(5)), (None, at(5)), (1, None)]
    found = with_state_at(spark.createDataFrame(events, "k long, t timestamp").repartition(3), "t", states, "since", "k")
    assert found.columns == ["k", "t", "since", "s"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, at(1), at(1), "a"), (1, at(1), at(1), "a"), (1, at(1, 0, 29), at(1), "a"), (1, at(1, 0, 30), at(1, 0, 30), None),
        (1, at(8), at(1, 0, 30), None), (1, at(20), at(9), "c"), (2, at(1), None, None), (3, at(5), None, None),
        (None, at(5), None, None), (1, None, None, None),
    ], key=str)


def test_counts_before_points(spark):
    times = spark.createDataFrame([(at(1),), (at(1),), (at(1, 0, 5),), (at(3),)], "at timestamp")
    points = spark.createDataFrame([(at(1),), (at(1, 0, 5),), (at(1, 0, 6),), (at(2),), (at(2),), (at(9),)], "at timestamp")
    assert {r.at: r.before for r in counts_before(times, points).collect()} == {
        at(1): 0, at(1, 0, 5): 2, at(1, 0, 6): 3, at(2): 3, at(9): 4
    }
    assert [r.before for r in counts_before(times.limit(0), points.limit(1)).collect()] == [0]


def test_incidents_open_and_close(spark):
    def told(time, status, name="Down", instance="a:1", severity="warning"):
        labels = {k: v for k, v in (("alertname", name), ("instance", instance), ("severity", severity)) if v is not None}
        return time, json.dumps({"status": status, "labels": labels})

    rows = [
        told(at(1), "resolved"), told(at(2), "firing"), told(at(2), "firing"), told(at(4), "firing", severity="critical"),
        told(at(5), "FIRING"), told(at(6), "resolved", severity="critical"), told(at(7), "resolved"),
        told(at(8), "resolved"), told(at(8), "firing"),  # opens and closes at once
        told(at(9), "firing"),
        told(at(3), "firing", None, None, None), told(at(5), "resolved", None, None, "critical"),
        told(at(3), "firing", None, "b:1", "Critical"), (at(3), None), (at(3), "[]"),
    ]
    alerts = parse_alerts(spark.createDataFrame(rows, "received_at timestamp, body string").repartition(4))
    errors = spark.createDataFrame([(at(1),), (at(2),), (at(5, 23),), (at(6),), (at(30),)], "event_time timestamp")
    found = incidents.with_error_lines(incidents.alert_incidents(incidents.alert_moments(alerts)), errors)
    assert found.columns == [
        "alertname", "instance", "opened_at", "resolved_at", "firing_notifications", "rollback_requested", "error_lines"
    ]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("Down", "a:1", at(2), at(6), 3, True, 2), ("Down", "a:1", at(8), at(8), 1, False, 0),
        ("Down", "a:1", at(9), None, 1, False, 1), (None, None, at(3), at(5), 1, False, 0),
        (None, "b:1", at(3), None, 1, False, 3),
    ], key=str)


def test_golden_customers_take_the_best_of_each_column(spark):
    nan = float("nan")
    clean = [
        (1, None, None, "", at(1), at(9), "unknown", 1.0),
        (2, "", "old@x.com", "55", at(1), at(2), "active", 2.0),
        (3, "Ann", "new@x.com", None, at(1), at(3), "pending", nan),
        (4, None, None, None, None, None, "unknown", None),
    ]
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4)], "id long, person_id long")
    spent = [(1, 2.0, None, None), (1, 2.0, None, None), (3, None, None, None), (9, 7.0, None, None), (None, 7.0, None, None)]
    found = golden_customers(
        spark.createDataFrame(clean, RAW_CUSTOMERS), persons, spark.createDataFrame(spent, CUSTOMER_TRANSACTIONS)
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, [1, 2, 3], "Ann", "new@x.com", "55", "pending", 3, 4.0),
        (4, [4], None, None, None, "unknown", 0, None),
    ]


def test_golden_customers_of_all_sources(spark, sf0001):
    """Persons here are ids modulo 50, to get some of many ids."""
    clean = clean_customers(merge_sources_job(spark, sf0001))
    persons = clean.select("id", (F.col("id") % 50).alias("person_id"))
    found = {r.person_id: r for r in golden_customers(clean, persons, customer_transactions(spark, sf0001)).collect()}
    order = lambda r: [(r[c] is not None, r[c] == r[c] and r[c] or 0, r[c] != r[c]) if r[c] is not None else (False,) for c in VERSION_ORDER]
    groups = defaultdict(list)
    for r in sorted(clean.collect(), key=order, reverse=True):
        groups[int(r.id - 50 * int(r.id / 50))].append(r)
    assert set(found) == set(groups)
    for person, rows in groups.items():
        first = lambda c, none: next((r[c] for r in rows if r[c] not in none), None)
        g = found[person]
        assert g.ids == sorted(r.id for r in rows)
        assert (g.name, g.email, g.phone) == (first("name", [None]), first("email", [None]), first("phone", [None, ""]))
        assert g.status == (first("status", ["unknown"]) or "unknown")


def test_erased_customers_stay_erased(spark, scratch_dir):
    record = lambda i, day, status: (i, "A", None, None, at(1), at(day), status, 1.0)
    raw = [record(1, 2, "deleted"), record(1, 1, "active"), record(2, 1, "deleted"), record(2, 2, "active"),
           record(3, 1, " deleted"), record(None, 1, "deleted"), record(4, 1, "deleted"), record(4, 1, "deleted")]
    stored = lambda *ids: spark.createDataFrame([(i, *[None] * (len(WAREHOUSE_CUSTOMERS) - 1)) for i in ids], WAREHOUSE_CUSTOMERS)
    spent = [(i, 1.0, at(1), "food") for i in (1, 1, 2, None)]
    given = (spark.createDataFrame(raw, RAW_CUSTOMERS), stored(1, 2), stored(1, 1, 3), spark.createDataFrame(spent, CUSTOMER_TRANSACTIONS))
    found = erasure.erase_customers(*given, scratch_dir)
    assert found.columns == ["customer_id", "raw_rows", "warehouse_rows", "backup_rows", "transactions"]
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 2, 2), (4, 2, 0, 0, 0)]
    names = ("raw_customers", "warehouse_customers", "customers_backup", "customer_transactions")
    left = [SnapshotTable(spark, scratch_dir, n).read() for n in names]
    assert [df.columns for df in left] == [df.columns for df in given]
    ids = [sorted((r[0] for r in df.collect()), key=str) for df in left]
    assert ids == [[2, 2, 3, None], [2], [3], [2, None, None, None]]
    assert erasure.erase_customers(*left, f"{scratch_dir}/again").isEmpty()


def test_retention_counts_customers_once_a_week(spark):
    rows = [(1, 1.0, at(1), ""), (1, None, at(7, 23), ""), (1, 1.0, at(15), ""), (2, 1.0, at(3), ""), (3, 1.0, at(8), ""), (None, 1.0, at(8), ""), (4, 1.0, None, "")]
    found = transactions.customer_retention(spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert sorted(map(tuple, found.collect())) == [(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def late_rows(raw):
    """Made-up late records: newer, older and rejected versions, exact copies and new customers."""
    known = raw.filter(F.col("updated_at").between(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 4)) & F.col("id").isNotNull())
    n = F.col("id") % 6
    later = known.filter(n < 4).withColumn("name", F.concat(F.lit("late "), F.col("id"))).withColumn(
        "updated_at", F.when(n == 0, F.date_trunc("day", "updated_at")).otherwise(F.col("updated_at") + F.expr("INTERVAL 5 HOURS"))
    )
    too_large = later.withColumn("value", F.when(n == 1, F.lit(1e12)).otherwise(F.col("value")))
    unknown = too_large.filter(n == 3).withColumn("id", F.col("id") + 10**9)
    return too_large.unionByName(unknown).unionByName(known.filter(n == 4))


def test_repaired_warehouse_equals_one_without_late_records(spark, sf0001):
    span = dt.date(2026, 3, 1), dt.date(2026, 3, 5)
    raw = raw_customers(spark, sf0001)
    late = SnapshotTable(spark, run_root(spark, "late-rows"), "late").write(late_rows(raw))
    everything = raw.unionByName(late)
    repaired, whole = (pipeline.Pipeline(spark, run_root(spark, name)) for name in ("repaired", "whole"))
    before = {r.customer_id: r for r in pipeline.backfill(repaired, raw, *span).collect()}
    after = {r.customer_id: r for r in pipeline.backfill(whole, everything, *span).collect()}
    found = late_records.repair(repaired, everything, late, *span)
    expected = {
        i: ("insert" if i not in before else "delete" if i not in after else "update", after.get(i) or before[i])
        for i in before.keys() | after.keys() if before.get(i) != after.get(i)
    }
    rows = found.collect()
    assert len(rows) == len(expected) and {c for c, _ in expected.values()} >= {"insert", "update"}
    for r in rows:
        change, row = expected[r.customer_id]
        assert r.change == change and all(r[c] == row[c] for c in row.asDict())
    for state in ("current_customers", "current_metrics", "current_checks"):
        assert spark_rows(getattr(repaired, state)()) == spark_rows(getattr(whole, state)()), state
    for zone in ("backup_zone", "enriched_zone"):
        a, b = getattr(repaired, zone).read(), getattr(whole, zone).read()
        assert spark_rows(a) == spark_rows(b.select(a.columns)), zone
    a, b = repaired.quarantine.read(), whole.quarantine.read()
    assert spark_rows(a) == spark_rows(b.select(a.columns))


def test_late_copies_change_nothing(spark, sf0001):
    span = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    raw = raw_customers(spark, sf0001)
    pipe = pipeline.Pipeline(spark, run_root(spark, "late-copies"))
    pipeline.backfill(pipe, raw, *span)
    assert late_records.repair(pipe, raw.unionByName(raw), raw, *span).isEmpty()
    assert late_records.repair(pipe, raw, raw.limit(0), *span).isEmpty()
