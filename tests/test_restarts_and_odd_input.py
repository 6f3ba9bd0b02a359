"""Restarts after a stop, days without data, and unusual but valid input (made up here)."""

import datetime as dt
import io
import urllib.request

import pytest
from pyspark.sql import functions as F

from dayloom.functions.labels import label, parse_labels
from dayloom.functions.records import is_json_object
from dayloom.operators import transactions
from dayloom.plans import ingest_jobs, metric_jobs, pipeline
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import INCOMING_FILES, RAW_CUSTOMERS
from dayloom.sources import files, rest
from dayloom.sources.store import PartitionedZone, SnapshotTable
from dayloom.streaming import records

from oracle import assert_same, duck, spark_rows


def test_ingest_stream_replays_a_batch_that_stopped(spark, scratch_dir, monkeypatch):
    landing = f"{scratch_dir}/incoming"
    line = b'{"id": 1, "name": "a", "data_type": "customer"}\n'
    row = ("/data/incoming/crm/a.json", dt.datetime(2026, 1, 1), len(line), bytearray(line))
    spark.createDataFrame([row], INCOMING_FILES).write.parquet(landing)
    stream = lambda: spark.readStream.schema(INCOMING_FILES).parquet(landing)
    root, write = f"{scratch_dir}/state", PartitionedZone.write_partitions

    def stop(self, *args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(PartitionedZone, "write_partitions", stop)
    with pytest.raises(Exception, match="stopped"):
        records.stream_ingest(stream(), root, f"{root}/checkpoint")
    monkeypatch.setattr(PartitionedZone, "write_partitions", write)
    records.stream_ingest(stream(), root, f"{root}/checkpoint")
    assert records.ingested_records(spark, root).read().count() == 1
    assert PartitionedZone(spark, root, "landed_files", "source_name").read().count() == 1


def test_daily_load_of_a_day_without_changes(spark, scratch_dir):
    pipe = pipeline.Pipeline(spark, scratch_dir)
    at = lambda day: dt.datetime(2026, 2, day, 12)
    row = (7, "Ann", "ann@example.com", "555", at(1), at(1), "active", 10.0)
    full, none = spark.createDataFrame([row], RAW_CUSTOMERS), spark.createDataFrame([], RAW_CUSTOMERS)
    assert pipeline.daily_load(pipe, none, dt.date(2026, 2, 1)).count() == 0
    assert pipeline.daily_load(pipe, full, dt.date(2026, 2, 2)).count() == 1
    assert pipeline.daily_load(pipe, none, dt.date(2026, 2, 3)).count() == 1


def test_writing_no_rows_clears_the_named_partition(spark, scratch_dir):
    zone = PartitionedZone(spark, scratch_dir, "zone", "day")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, day string")
    zone.write_partitions(rows)
    zone.write_partitions(rows.limit(0), ["a"])
    assert [r.x for r in zone.read().collect()] == [2]
    assert zone.read_written(rows, ["a"]).count() == 0


def test_partition_names_stay_text(spark, scratch_dir):
    columns = [F.lit(None).cast("string").alias(c) for c in transactions.TRANSACTION_COLUMNS if c != "partition"]
    path = f"{scratch_dir}/transactions"
    spark.range(1).select(*columns, F.lit("2026-01-01").alias("partition")).write.partitionBy("partition").parquet(path)
    assert dict(transactions.read_back(spark.read.parquet(path)).dtypes)["partition"] == "string"


def test_label_values_with_separators(spark):
    text = r'{job="x",path="a,b=c",note="say \"hi\", ok"}'
    row = spark.createDataFrame([(text,)], "labels string").select(
        parse_labels(F.col("labels")).alias("m"), label(F.col("labels"), "path").alias("path"),
        parse_labels(F.lit("{}")).alias("none"),
    ).first()
    assert row.m == {"job": "x", "path": "a,b=c", "note": r"say \"hi\", ok"}
    assert (row.path, row.none) == ("a,b=c", {})


def test_only_whole_json_objects_count(spark):
    cases = {'{"a": 1}': True, ' {"a": [1, 2]} ': True, '{"a": 1} oops': False, '{"a": 1}, {"b": 2}': False, "[1]": False, '{"a"': False, None: False}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases


def test_many_transactions_of_one_time_spread_over_tasks(spark):
    """Merging of small partitions is off here, as these few rows would end up in one task."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    at = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    same = spark.range(4000).select(
        F.lit(1).cast("long").alias("customer_id"), F.lit(2.5).alias("amount"),
        F.lit(at).alias("transaction_date"), F.lit("food").alias("category"),
    )
    numbered = transactions.assign_ids(spark, same)
    spark.conf.set(merging, before)
    assert sorted(r.transaction_id for r in numbered.select("transaction_id").collect()) == list(range(1, 4001))
    assert len(numbered.inputFiles()) > 1
    assert transactions.assign_ids(spark, same.limit(0)).count() == 0


def incoming(spark, name, content):
    return spark.createDataFrame([(name, dt.datetime(2026, 1, 1), len(content), bytearray(content))], INCOMING_FILES)


@pytest.mark.parametrize("header_end,line_end", [(b"\n", b"\r\n"), (b"\r\n", b"\n"), (b"\r\n", b"\r\n")])
def test_csv_files_may_mix_line_ends(spark, header_end, line_end):
    lines = [b'1,"An\r\nn",a@b.co,5,,,active,1.5', b"2,Bo,,,,,active,2.5", b"3,short", b'4,"say ""hi""",,,,,active,3.5']
    content = b"id,name,email,phone,created_at,updated_at,status,value" + header_end + line_end.join(lines) + line_end
    records_, rejected = files.scan_csv(incoming(spark, "/data/incoming/crm/a.csv", content))
    assert {(r.id, r.name, r.value) for r in records_.collect()} == {(1, "An\r\nn", 1.5), (2, "Bo", 2.5), (4, 'say "hi"', 3.5)}
    assert [r.line for r in rejected.collect()] == ["3,short"]


def test_csv_quotes_within_fields_and_never_closed(spark):
    long_name = "x\n" * 100_000
    lines = ['1,5" pipe,,,,,active,1', "", f'2,"{long_name}",,,,,"",2', "\r", ",,,,,,,", '3,"never closed,,,,,active,3', "4,Bo,,,,,active,4"]
    content = "\n".join(["id,name,email,phone,created_at,updated_at,status,value", *lines]).encode()
    found, rejected = files.scan_csv(incoming(spark, "/data/incoming/crm/a.csv", content))
    assert {(r.id, r.name, r.status) for r in found.collect()} == {
        (1, '5" pipe', "active"), (2, long_name, ""), (None, None, None), (4, "Bo", "active")}
    assert [r.line for r in rejected.collect()] == [lines[5]]


def test_csv_versions_without_data_lines(spark):
    for content in (b"", b"\n\r\n", b"id,name,email,phone,created_at,updated_at,status,value\r\n"):
        found, rejected = files.scan_csv(incoming(spark, "/data/incoming/crm/a.csv", content))
        assert found.count() == rejected.count() == 0


def test_data_type_counts_only_as_text(spark):
    content = b'{"id": 1, "data_type": 5}\n{"id": 2, "data_type": "event"}\n{"id": 3}\n{"id": 4, "data_type": null}\n'
    found, _ = files.scan_json(incoming(spark, "/data/incoming/crm/a.json", content))
    assert {r.id: r.data_type for r in found.collect()} == {1: None, 2: "event", 3: None, 4: None}


def test_fetched_page_sends_the_key_and_becomes_records(spark, monkeypatch):
    """The page and its key are made up; no request leaves the process."""
    seen = []

    class Page(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        seen.append((request.full_url, request.get_header("X-api-key"), timeout))
        return Page(b'{"data": [{"id": 9, "name": "Ann", "value": "3.5"}]}')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    reader = rest.RestPagesReader(
        {"urls": '["https://example.com/customers?page=1"]', "headers": '{"X-API-Key": "made-up"}', "timeout": "5"}
    )
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert seen == [("https://example.com/customers?page=1", "made-up", 5.0)]
    record = rest.page_records(spark.createDataFrame(rows, rest.PAGE_SCHEMA)).first()
    assert (record.id, record.name, record.value) == (9, "Ann", 3.5)


def test_three_sources_are_merged_and_loaded(spark, scratch_dir):
    at = lambda hour: dt.datetime(2026, 2, 1, hour)
    row = lambda i, name, hour: (i, name, "a@example.com", "555", at(hour), at(hour), "active", 10.0)
    table = lambda *rows: spark.createDataFrame(list(rows), RAW_CUSTOMERS)
    landed = table(row(3, "file", 3), row(1, "file", 9)).withColumn("route", F.lit("customer"))
    event = table(row(4, "event", 4)).withColumn("route", F.lit("event"))
    merged = ingest_jobs.merge_sources(
        table(row(1, "database", 1), row(1, "database", 1)), table(row(2, "api", 2)), landed.union(event)
    )
    assert sorted((r.source_name, r.id) for r in merged.collect()) == [
        ("api", 2), ("database", 1), ("database", 1), ("files", 1), ("files", 3)
    ]
    loaded = pipeline.daily_load(pipeline.Pipeline(spark, scratch_dir), merged, dt.date(2026, 2, 2))
    assert {r.customer_id: r.full_name for r in loaded.collect()} == {
        1: "file (ID: 1)", 2: "api (ID: 2)", 3: "file (ID: 3)"
    }


def test_customers_as_of_a_day_match_the_reference_sql(spark, sf0001):
    sql = reference_sql("backfill_daily_loads").replace("2026-04-01", pipeline.AS_OF_DAY.isoformat())
    assert_same(pipeline.customers_as_of_job(spark, sf0001), duck(sf0001), sql)


def test_any_day_of_the_span_is_read_from_the_stored_loads(spark, sf0001, monkeypatch):
    as_of = pipeline.customers_as_of
    monkeypatch.setattr(pipeline, "customers_as_of", lambda pipe, d: pipe)
    pipe = pipeline.customers_as_of_job(spark, sf0001)
    for day in (dt.date(2026, 1, 20), pipeline.BACKFILL_LAST):
        sql = reference_sql("backfill_daily_loads").replace("2026-04-01", day.isoformat())
        assert_same(as_of(pipe, day), duck(sf0001), sql)


def test_cpu_usage_series_ends_with_cpu_usage(spark, sf0001):
    series = metric_jobs.cpu_usage_series_job(spark, sf0001)
    last = series.filter(F.col("t") == F.lit(metric_jobs.EVALUATION_TIME)).drop("t")
    want = metric_jobs.cpu_usage_job(spark, sf0001)
    assert last.columns == want.columns and want.count() > 0
    assert spark_rows(last) == spark_rows(want)
