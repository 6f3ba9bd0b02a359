import datetime as dt

import pytest
from pyspark.sql import Row

from dayloom.operators.customers import aggregate_customers, clean_customers, enrich_customers, tier_table
from dayloom.plans import customer_etl
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import RAW_CUSTOMERS

from oracle import assert_same, duck


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Hand-made customer rows covering the cleaning and enrichment edge cases.
EDGE_ROWS = [
    (1, "Ana", "ana@example.com", "+33 (0)6 12-34", ts(1), ts(2), "active", 1000.0),
    (1, "Ana", "old@example.com", "1", ts(1), ts(1), "pending", 10.0),
    (2, "Bo", "bo@example.c", "n/a", ts(1), ts(1), "Active", 500.0),
    (3, None, None, None, ts(2), ts(2), None, 1000.5),
    (4, "Di", "di@example.com", "555", ts(20), ts(20), "inactive", 600.0),
    (5, "Ed", "ed.example.com", "5-5", ts(1), ts(1), "pending", None),
    (6, "Flo", "F+x@Example.COM", "6", ts(2), ts(2), "active", 0.0),
    (-1, "Gil", "gil@example.com", "7", ts(2), ts(2), "active", 700.0),
    (-3, "Hal", "hal@example.com", "8", ts(2), ts(2), "deleted", 100.0),
    (None, "Ivy", "ivy@example.com", "9", ts(2), ts(2), "active", 50.0),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_CUSTOMERS)


def test_edge_rows_clean_and_enrich(spark, edge):
    out = {
        r.id: r
        for r in enrich_customers(clean_customers(edge), tier_table(spark)).collect()
    }
    assert sorted(out) == [-3, -1, 1, 2, 3, 4, 5, 6]
    assert (out[1].email, out[1].phone, out[1].status) == ("ana@example.com", "33061234", "active")
    assert (out[1].tier_name, out[1].discounted_value, out[1].customer_segment) == ("standard", 900.0, "medium_value")
    assert (out[2].email, out[2].phone, out[2].status, out[2].tier_name) == (None, "", "unknown", "basic")
    assert out[3].full_name is None and out[3].customer_segment == "high_value"
    assert out[3].discounted_value == pytest.approx(800.4)
    assert out[-1].tier_name is None and out[-1].discounted_value is None and out[-1].tier_id is None
    assert out[-3].status == "unknown" and out[-3].tier_name == "premium" and out[-3].full_name == "Hal (ID: -3)"
    assert out[5].discounted_value is None and out[5].customer_segment == "low_value" and out[5].phone == "55"
    assert out[6].email == "F+x@Example.COM"


def test_edge_rows_rolling_counts_rows_not_days(spark, edge):
    rows = aggregate_customers(enrich_customers(clean_customers(edge), tier_table(spark))).collect()
    by_key = {(r.metric_date, r.customer_segment, r.tier_name): r for r in rows}
    assert len(rows) == 6
    last = by_key[("2024-01-20", "medium_value", "standard")]
    assert last.rolling_7d_value == pytest.approx(1440.0)
    cal = {
        (r.metric_date, r.customer_segment, r.tier_name): r
        for r in aggregate_customers(
            enrich_customers(clean_customers(edge), tier_table(spark)), calendar=True
        ).collect()
    }
    assert cal[("2024-01-20", "medium_value", "standard")].rolling_7d_value == pytest.approx(540.0)
    assert by_key[("2024-01-02", "medium_value", None)].total_value is None


def test_email_trailing_newline_only(spark):
    rows = [(1, "a", "a@b.co\n", None, None, None, None, None),
            (2, "a", "a@b.co\r\n", None, None, None, None, None),
            (3, "a", "a@b.co\n\n", None, None, None, None, None),
            (4, "a", " a@b.co", None, None, None, None, None)]
    out = {r.id: r.email for r in clean_customers(spark.createDataFrame(rows, RAW_CUSTOMERS)).collect()}
    assert out == {1: "a@b.co\n", 2: None, 3: None, 4: None}


def test_version_choice_nan_and_nulls(spark):
    # NULL updated_at loses; on a tie NaN value beats any number.
    rows = [(7, "x", None, None, ts(1), None, None, 5.0),
            (7, "y", None, None, ts(1), ts(3), None, 1.0),
            (7, "z", None, None, ts(1), ts(3), None, float("nan"))]
    out = clean_customers(spark.createDataFrame(rows, RAW_CUSTOMERS)).collect()
    assert len(out) == 1 and out[0].name == "z"


def test_clean_is_idempotent(spark, sf001):
    once = customer_etl.cleaned(spark, sf001)
    twice = clean_customers(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_clean_ignores_partitioning(spark, sf001):
    raw = customer_etl.raw_customers(spark, sf001)
    a = clean_customers(raw)
    b = clean_customers(raw.repartition(3).union(raw.limit(50)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,job",
    [
        ("clean_customers", customer_etl.clean_customers_job),
        ("enrich_customers", customer_etl.enrich_customers_job),
        ("aggregate_customer_metrics", customer_etl.aggregate_customer_metrics_job),
        ("aggregate_calendar_window", customer_etl.aggregate_calendar_window_job),
    ],
)
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


def test_plan_pushes_partial_aggregate_before_shuffle(spark, sf001):
    plan = customer_etl.cleaned(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
