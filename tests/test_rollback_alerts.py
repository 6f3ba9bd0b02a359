import datetime as dt
from decimal import Decimal

import pytest

from dayloom.operators import alerts, rollback
from dayloom.plans import alerting, rollback as jobs
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import ALERT_PAYLOADS, WAREHOUSE_CUSTOMERS

from dayloom.sources.store import list_dirs

from oracle import assert_same, duck

UTC = dt.timezone.utc

JOBS = [
    ("backup_customers", jobs.backup_customers_job),
    ("delete_load", jobs.delete_load_job),
    ("restore_customers", jobs.restore_customers_job),
    ("rollback_storage_zone", jobs.rollback_storage_zone_job),
    ("rollback_load", jobs.rollback_load_job),
    ("rollback_impact", jobs.rollback_impact_job),
    ("route_alerts", alerting.route_alerts_job),
    ("group_alerts", alerting.group_alerts_job),
    ("rollback_requests", alerting.rollback_requests_job),
    ("alert_counts_daily", alerting.alert_counts_daily_job),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


def row(cid, loaded, updated=None):
    return (cid, "n", None, "1", "active", "basic", "low_value", Decimal("1.00"), Decimal("1.00"),
            loaded, updated or loaded, loaded)


def test_restore_reaches_back_lookback_days(spark):
    d = dt.date(2024, 1, 10)
    at = lambda day: dt.datetime(2024, 1, day, 3, tzinfo=UTC)
    live = spark.createDataFrame([row(1, at(10))], WAREHOUSE_CUSTOMERS)
    backup = spark.createDataFrame([row(1, at(7))], WAREHOUSE_CUSTOMERS)
    after_delete = rollback.delete_load(live, d)
    assert after_delete.count() == 0
    assert rollback.restore_rows(after_delete, backup, d, 1).count() == 0
    restored = rollback.restore_rows(after_delete, backup, d, 3).collect()
    assert [r.load_date for r in restored] == [at(7).replace(tzinfo=None)]


def test_rollback_twice_changes_nothing(spark, sf001):
    store = jobs.seeded_store(spark, sf001, "rollback-law")
    once = jobs.rollback_day(store, jobs.ROLLBACK_DAY, 1)
    zone_once = store.live_zone.manifest()
    twice = jobs.rollback_day(store, jobs.ROLLBACK_DAY, 1)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert sorted(zone_once) == sorted(store.live_zone.manifest())


def test_zone_rollback_rewrites_only_two_partitions(spark, sf001):
    store = jobs.seeded_store(spark, sf001, "rollback-zone-files")
    before = store.live_zone.manifest()
    rollback.rollback_zone(store.live_zone, store.backup_zone, jobs.ROLLBACK_DAY)
    after = store.live_zone.manifest()
    assert "2026-03-10" not in after
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed <= {"2026-03-09"}


def test_routing_examples(spark):
    # Made-up alert bodies for the test.
    bodies = [
        '{"status": "firing", "labels": {"alertname": "A", "severity": "critical"}, "fingerprint": "f1"}',
        '{"status": "resolved", "labels": {"alertname": "A", "severity": "critical"}, "fingerprint": "f1"}',
        '{"status": "resolved", "labels": {"alertname": "B", "severity": "warning"}, "fingerprint": "f2"}',
        '{"status": "firing", "labels": {"alertname": "C"',
        None,
    ]
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(t, b) for b in bodies], ALERT_PAYLOADS)
    routed = alerts.route_alerts(alerts.parse_alerts(df)).collect()
    assert sorted((r.alertname, r.status, r.receiver) for r in routed) == [
        ("A", "firing", "rollback-automation"),
        ("B", "resolved", "rollback-team"),
    ]


def test_alert_trigger_rolls_back_each_requested_date(spark, sf001):
    dates = sorted(r.rollback_date for r in alerting.rollback_requests_job(spark, sf001).collect())
    store = jobs.seeded_store(spark, sf001, "trigger-check")
    expected = store.current_customers()
    for d in dates:
        live = rollback.delete_load(expected, d)
        restored = rollback.restore_rows(live, store.backup_rows(), d, 1).collect()
        expected = spark.createDataFrame(restored, WAREHOUSE_CUSTOMERS)
    got = alerting.alert_rollback_trigger_job(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_rollback_impact_is_what_a_rollback_does(spark):
    at = lambda day: dt.datetime(2024, 1, day, 3, tzinfo=UTC)
    live = spark.createDataFrame([row(1, at(10)), row(2, at(10)), row(3, at(9)), row(4, at(8)), row(5, None)], WAREHOUSE_CUSTOMERS)
    saved = [row(1, at(9)), row(1, at(9)), row(3, at(9)), row(5, at(9)), row(6, at(9)), row(6, at(8)), row(3, at(8)), row(7, at(1))]
    backup = spark.createDataFrame(saved, WAREHOUSE_CUSTOMERS)
    day = lambda d: dt.date(2024, 1, d)
    metrics = spark.createDataFrame([(day(10),), (day(10),), (day(5),), (None,)], "metric_date date")
    impact = {r.day: tuple(r)[1:] for r in rollback.rollback_impact(live, metrics, backup).collect()}
    assert impact == {day(10): (2, 2, 1, 2), day(9): (1, 2, 0, 0), day(8): (1, 0, 1, 0), day(5): (0, 0, 0, 1)}
    for d, (deleted, restored, _, _) in impact.items():
        left = rollback.delete_load(live, d)
        assert (live.count() - left.count(), rollback.restore_candidates(left, backup, d).count()) == (deleted, restored)


def test_rolling_back_a_day_copies_no_other_day(spark, sf001):
    """Only restored customers are written; all else is read from the given tables."""
    store = jobs.seeded_store(spark, sf001, "rollback-writes")
    customers = store.current_customers()
    after = jobs.rollback_day(store, jobs.ROLLBACK_DAY, 1)
    kept = rollback.delete_load(customers, jobs.ROLLBACK_DAY)
    assert not list_dirs(spark, f"{store.customers.path}/data") and not list_dirs(spark, f"{store.live_zone.path}/data")
    folders = list_dirs(spark, f"{store.customers_by_day.path}/data")
    written = sum(spark.read.parquet(f"{store.customers_by_day.path}/data/{f}").count() for f in folders)
    assert 0 < written == after.count() - kept.count() < kept.count() / 10
    again = jobs.RollbackStore(spark, store.customers.path.rsplit("/", 1)[0])
    with pytest.raises(FileNotFoundError, match="named again"):
        again.current_customers()
    again.seed_zones(customers=customers)
    again.seed_zones(backup=jobs.customers_backup(spark, sf001))
    assert again.current_customers().count() == after.count()
