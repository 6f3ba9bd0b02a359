"""Bucketed tables: upserts touch only the buckets of their keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayloom.operators.customers import enrich_customers, tier_table
from dayloom.plans import rollback, warehouse
from dayloom.schemas import RAW_CUSTOMERS
from dayloom.sources.buckets import BucketedTable

UTC = dt.timezone.utc
SCHEMA = "id long, name string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def replace_with(new):
    return lambda held: held.join(new, "id", "left_anti").unionByName(new)


def test_an_upsert_keeps_the_files_of_other_buckets(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, "t", "id", SCHEMA, buckets=16)
    table.write(spark.range(1000).withColumn("name", F.lit("old")))
    before = table.zone.manifest()
    new = spark.createDataFrame([(7, "new"), (5000, "new")], SCHEMA)
    for _ in range(2):
        after = table.update(new, replace_with(new))
        assert rows(after.filter("name = 'new'")) == [(5000, "new"), (7, "new")]
        assert after.count() == 1001
    changed = [b for b, folders in table.zone.manifest().items() if folders != before[b]]
    assert len(before) == 16 and 1 <= len(changed) <= 2
    again = BucketedTable(spark, scratch_dir, "t", "id", SCHEMA, buckets=3)
    assert again.buckets == 16 and rows(again.read()) == rows(after)


def test_bucketed_tables_without_rows_null_keys_and_given_tables(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, "t", "id", SCHEMA)
    assert not table.exists() and table.read().columns == ["id", "name"]
    none = spark.createDataFrame([], SCHEMA)
    assert table.update(none, replace_with(none)).count() == 0
    assert table.write(none).count() == 0 and table.exists()

    given = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (2, "c")], SCHEMA)
    started = BucketedTable(spark, scratch_dir, "given", "id", SCHEMA)
    started.start_from(given)
    new = spark.createDataFrame([(1, "x")], SCHEMA)
    assert rows(started.update(new, replace_with(new))) == [(1, "x"), (2, "c"), (None, "a"), (None, "a")]
    later = BucketedTable(spark, scratch_dir, "given", "id", SCHEMA)
    with pytest.raises(FileNotFoundError, match="named again"):
        later.read()
    later.start_from(given)
    assert rows(later.read()) == [(1, "x"), (2, "c"), (None, "a"), (None, "a")]


def test_loads_after_a_rollback_and_rollbacks_after_a_load(spark, scratch_dir):
    """Each step starts from what the one before it left, also when a rollback empties the table."""
    at = lambda day: dt.datetime(2024, 1, day, 3, tzinfo=UTC)
    store = rollback.RollbackStore(spark, scratch_dir)

    def load(day, *ids):
        raw = spark.createDataFrame([(i, f"n{i}", None, None, at(day), at(day), "active", 10.0) for i in ids], RAW_CUSTOMERS)
        customers = warehouse.load_customers(store, enrich_customers(raw, tier_table(spark)), at(day))
        warehouse.load_metrics(store, customers, at(day).date())

    def state():
        days = {r.metric_date.day for r in store.current_metrics().collect()}
        return {r.customer_id: r.load_date.day for r in store.current_customers().collect()}, days

    load(5, 1, 2)
    rollback.rollback_day(store, dt.date(2024, 1, 5))
    assert state() == ({}, set())
    load(6, 1, 3)
    assert state() == ({1: 6, 3: 6}, {6})
    load(7, 3, 4)
    rollback.rollback_day(store, dt.date(2024, 1, 7))
    assert state() == ({1: 6}, {6})
    load(8, 4)
    assert state() == ({1: 6, 4: 8}, {6, 8})
