"""Streams must end equal to the batch jobs, whatever the batch boundaries and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dayloom.plans import alerting, customer_etl, ingest_jobs, log_jobs, transaction_jobs
from dayloom.operators import logs, transactions
from dayloom.schemas import ALERT_PAYLOADS, CUSTOMER_TRANSACTIONS, INCOMING_FILES, LOG_LINES, RAW_CUSTOMERS
from dayloom.session import run_root
from dayloom.sources.buckets import BucketedTable
from dayloom.sources.store import SnapshotTable
from dayloom.streaming import logs as slogs
from dayloom.streaming import records as srec
from dayloom.streaming.common import table_stream

from oracle import spark_rows


def split_table(src_dir, name, parts, dest):
    """Cut a table into ``parts`` files, as if it had arrived in pieces."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{dest}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arrivals(spark):
    """A landing folder and a staging folder; files are moved in to make them arrive."""
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    landing, staging = f"{base}/landing", f"{base}/staging"
    os.makedirs(landing)
    os.makedirs(staging)
    return landing, staging


def arrive(paths, landing):
    for p in paths:
        os.rename(p, f"{landing}/{os.path.basename(p)}")


def in_two_rounds(spark, src, name, schema, arrivals, run):
    landing, staging = arrivals
    parts = split_table(src, name, 4, staging)
    arrive(parts[:2], landing)
    run(table_stream(spark, landing, name, schema, files_per_batch=1))
    arrive(parts[2:], landing)
    run(table_stream(spark, landing, name, schema, files_per_batch=1))


def test_stream_logs_equals_batch_index_after_restart(spark, sf001, arrivals):
    root = run_root(spark, "t-stream-logs")
    run = lambda s: slogs.stream_logs(s, f"{root}/sink", f"{root}/ckpt")
    in_two_rounds(spark, sf001, "log_lines", LOG_LINES, arrivals, run)
    got = spark.read.parquet(f"{root}/sink").select(*slogs.INDEXED_COLUMNS)
    assert spark_rows(got) == spark_rows(log_jobs.indexed(spark, sf001))


def test_stream_error_counts_after_restart(spark, sf001, arrivals):
    root = run_root(spark, "t-stream-errors")
    results = SnapshotTable(spark, root, "counts")
    run = lambda s: slogs.stream_error_counts(s, results, f"{root}/ckpt")
    in_two_rounds(spark, sf001, "log_lines", LOG_LINES, arrivals, run)
    want = logs.error_counts_by_window(log_jobs.parse_logs_job(spark, sf001))
    assert spark_rows(results.read().select("window_start", "path", "error_lines")) == spark_rows(want)


def test_stream_clean_equals_batch_clean(spark, sf001, arrivals):
    root = run_root(spark, "t-stream-clean")
    winners = BucketedTable(spark, root, "w", "id", RAW_CUSTOMERS)
    run = lambda s: srec.stream_clean_customers(s, winners, f"{root}/ckpt")
    in_two_rounds(spark, sf001, "raw_customers", RAW_CUSTOMERS, arrivals, run)
    from dayloom.operators.customers import clean_customers
    assert spark_rows(clean_customers(winners.read())) == spark_rows(customer_etl.cleaned(spark, sf001))


def test_stream_transactions_match_batch_rows(spark, sf001, arrivals):
    root = run_root(spark, "t-stream-tx")
    lo, hi = transactions.managed_range(transaction_jobs.RUN_DAY)
    holder = {}
    run = lambda s: holder.update(ledger=srec.stream_transactions(s, root, f"{root}/ckpt", lo, hi))
    in_two_rounds(spark, sf001, "customer_transactions", CUSTOMER_TRANSACTIONS, arrivals, run)
    got = srec.committed_transactions(spark, root, holder["ledger"])
    n = got.count()
    ids = got.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id")).first()
    assert tuple(ids) == (1, n, n)
    cols = ["customer_id", "amount", "transaction_date", "category", "partition"]
    want = transaction_jobs.create_transaction_partitions_job(spark, sf001).select(*cols)
    assert spark_rows(got.select(*cols)) == spark_rows(want)


def test_stream_alerts_equal_batch_requests(spark, sf001, arrivals):
    root = run_root(spark, "t-stream-alerts")
    results = SnapshotTable(spark, root, "req")
    run = lambda s: srec.stream_rollback_requests(s, results, f"{root}/ckpt")
    in_two_rounds(spark, sf001, "alert_payloads", ALERT_PAYLOADS, arrivals, run)
    assert spark_rows(results.read()) == spark_rows(alerting.rollback_requests_job(spark, sf001))


def test_stream_ingest_equals_batch_ingest(spark, sf001, arrivals):
    root = run_root(spark, "t-stream-ingest")
    run = lambda s: srec.stream_ingest(s, root, f"{root}/ckpt")
    in_two_rounds(spark, sf001, "incoming_files", INCOMING_FILES, arrivals, run)
    got = srec.ingested_records(spark, root).read().select(*ingest_jobs.INGEST_COLUMNS)
    assert spark_rows(got) == spark_rows(ingest_jobs.ingest_incoming_files_job(spark, sf001))


@pytest.mark.parametrize("job,batch", [
    (slogs.stream_logs_job, log_jobs.index_logs_daily_job),
    (srec.stream_alert_rollback_job, alerting.rollback_requests_job),
    (srec.stream_clean_customers_job, customer_etl.clean_customers_job),
])
def test_stream_jobs_over_whole_tables(spark, sf001, job, batch):
    assert spark_rows(job(spark, sf001)) == spark_rows(batch(spark, sf001))


@pytest.mark.parametrize("rows", [12, 0])
def test_streams_read_tables_that_are_folders(spark, scratch_dir, rows):
    # The log lines are made up.
    text = F.format_string("2026-03-0%d 10:00:00 ERROR - made up", F.col("id") % 3 + 1)
    lines = spark.range(rows).select(F.lit("/logs/a.log").alias("path"), text.alias("line"), F.current_timestamp().alias("ingested_at"))
    lines.repartition(3).write.parquet(f"{scratch_dir}/log_lines.parquet")
    streamed = slogs.stream_logs_job(spark, scratch_dir)
    assert streamed.count() == rows
    assert spark_rows(streamed) == spark_rows(log_jobs.indexed(spark, scratch_dir).select(*streamed.columns))
