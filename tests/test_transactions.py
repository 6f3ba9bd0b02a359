import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayloom.operators import transactions
from dayloom.plans import transaction_jobs as jobs
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import CUSTOMER_TRANSACTIONS

from oracle import assert_same, duck

JOBS = [
    ("create_transaction_partitions", jobs.create_transaction_partitions_job),
    ("partition_calendar", jobs.partition_calendar_job),
    ("transactions_by_segment_daily", jobs.transactions_by_segment_daily_job),
    ("customer_spend_summary", jobs.customer_spend_summary_job),
    ("top_customers_by_spend", jobs.top_customers_by_spend_job),
    ("category_rolling_7d", jobs.category_rolling_7d_job),
    ("orphan_transactions", jobs.orphan_transactions_job),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


def test_ids_are_dense_and_follow_time(spark, sf001):
    table = jobs.create_transaction_partitions_job(spark, sf001)
    n = table.count()
    stats = table.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id")).first()
    assert tuple(stats) == (1, n, n)
    rows = table.select("transaction_id", "transaction_date").orderBy("transaction_id").collect()
    assert all(a.transaction_date <= b.transaction_date for a, b in zip(rows, rows[1:]))


def test_ids_across_minute_buckets(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1.0, t0 + dt.timedelta(seconds=37 * i), "x") for i in range(200)][::-1]
    df = spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS).repartition(5)
    out = transactions.assign_ids(spark, df).orderBy("transaction_id").collect()
    assert [r.customer_id for r in out] == list(range(200))
    assert [r.transaction_id for r in out] == list(range(1, 201))


def test_rejections_are_quarantined(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1.0, None, "a"), (2, float("nan"), t0, "a"), (3, 1e9, t0, "a"),
            (4, 1.0, t0, "c" * 101), (5, None, t0, None)]
    ok, rejected = transactions.split_loadable(spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS))
    assert [r.customer_id for r in ok.collect()] == [5]
    assert sorted(r.customer_id for r in rejected.collect()) == [1, 2, 3, 4]


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.day: r.approx_customers for r in jobs.approx_distinct_customers_daily_job(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE), count(DISTINCT customer_id) "
        "FROM customer_transactions WHERE transaction_date IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_amount_quantiles_rank_error(spark, sf001):
    got = {r.category: (r.p50, r.p90, r.p99) for r in jobs.approx_amount_quantiles_job(spark, sf001).collect()}
    values = duck(sf001).execute(
        "SELECT category, list(amount ORDER BY amount) FROM customer_transactions "
        "WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY category").fetchall()
    assert set(got) == {c for c, _ in values}
    for cat, vals in values:
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[cat]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
