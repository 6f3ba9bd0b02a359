"""A landed file whose name says Parquet but whose content is not must not stop any job.

All files, records and people here are made up for these tests.
"""

import datetime as dt
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dayloom.plans import ingest_jobs, late_records, pipeline, source_audits
from dayloom.plans.ingest_jobs import incoming_files, ingest_incoming
from dayloom.schemas import API_RESPONSES, CUSTOMER_METRICS, CUSTOMER_TRANSACTIONS, INCOMING_FILES, RAW_CUSTOMERS, WAREHOUSE_CUSTOMERS
from dayloom.sources.store import SnapshotTable

UPDATED = dt.datetime(2026, 3, 14, 12, tzinfo=dt.timezone.utc)
LANDED = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
MISNAMED = "id,name\n8,Made Up"


def parquet_file() -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table({"id": [7], "name": ["Invented Person"], "updated_at": [UPDATED]}), out)
    return out.getvalue()


@pytest.fixture()
def data(spark, scratch_dir) -> str:
    """One customer in the database, one in a good Parquet file, and a CSV text named .parquet."""
    versions = [("/data/incoming/shop/good.parquet", parquet_file()), ("/data/incoming/shop/bad.parquet", MISNAMED.encode())]
    page = json.dumps({"data": []})
    tables = {
        "incoming_files": ([(path, LANDED, len(content), content) for path, content in versions], INCOMING_FILES),
        "raw_customers": ([(2, "Another Person", None, None, UPDATED, UPDATED, "active", 1.0)], RAW_CUSTOMERS),
        "api_responses": ([("http://api.example/1", LANDED, 200, page)], API_RESPONSES),
        "customer_transactions": ([(7, 5.0, UPDATED, "books")], CUSTOMER_TRANSACTIONS),
        "warehouse_customers": ([], WAREHOUSE_CUSTOMERS),
        "customers_backup": ([], WAREHOUSE_CUSTOMERS),
        "customer_metrics": ([], CUSTOMER_METRICS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_misnamed_file_is_set_aside_with_its_text(spark, data):
    records = ingest_incoming(spark, incoming_files(spark, data), f"{data}/run")
    assert [(r.id, r.name, r.modified_at.timestamp()) for r in records.collect()] == [(7, "Invented Person", LANDED.timestamp())]
    rejected = SnapshotTable(spark, f"{data}/run", "ingest_quarantine").read().collect()
    assert [(r.path, r.line) for r in rejected] == [("/data/incoming/shop/bad.parquet", MISNAMED)]


def test_late_records_are_applied_beside_a_misnamed_file(spark, data):
    changed = late_records.apply_late_records_job(spark, data).collect()
    assert [(r.customer_id, r.change) for r in changed] == [(7, "insert")]


def test_golden_customers_beside_a_misnamed_file(spark, data):
    golden = source_audits.build_golden_customers_job(spark, data).collect()
    assert sorted((r.person_id, r.transactions) for r in golden) == [(2, 0), (7, 1)]


def test_daily_load_beside_a_misnamed_file(spark, data):
    assert sorted(r.customer_id for r in pipeline.daily_load_job(spark, data).collect()) == [2, 7]


def test_audit_counts_a_misnamed_file_but_no_lines_of_it(spark, data):
    audit = [r.asDict() for r in ingest_jobs.file_ingest_audit_job(spark, data).collect()]
    assert audit == [{"source_name": "shop", "versions": 2, "picked_up": 2, "ignored": 0, "replaced": 0,
                      "landed_files": 2, "records": 1, "rejected_lines": 0}]


def test_ingest_beside_a_misnamed_file(spark, data):
    records = ingest_jobs.ingest_incoming_files_job(spark, data).collect()
    assert [(r.source_name, r.route, r.id) for r in records] == [("shop", "customer", 7)]


def test_identities_beside_a_misnamed_file(spark, data):
    linked = source_audits.link_customer_identities_job(spark, data).collect()
    assert sorted((r.id, r.person_id, r.ids_of_person) for r in linked) == [(2, 2, 1), (7, 7, 1)]


def test_loads_to_rerun_beside_a_misnamed_file(spark, data):
    missed = source_audits.loads_to_rerun_job(spark, data).collect()
    assert [(r.run_date, r.missed_changes, r.customers) for r in missed] == [(dt.date(2026, 3, 15), 1, 1)]


def test_merged_sources_beside_a_misnamed_file(spark, data):
    merged = ingest_jobs.merge_sources_job(spark, data).collect()
    assert sorted((r.source_name, r.id) for r in merged) == [("database", 2), ("files", 7)]


def test_reconciled_sources_beside_a_misnamed_file(spark, data):
    found = source_audits.reconcile_sources_job(spark, data).collect()
    assert sorted((r.id, r.sources) for r in found) == [(2, ["database"]), (7, ["files"])]
