"""File, REST and source-table extraction, checked against plain-Python parsers of the rules."""

import csv
import datetime as dt
import io
import json
import math
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from dayloom.plans import ingest_jobs as jobs
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import RAW_CUSTOMERS
from dayloom.sources import extracts

from oracle import _norm, assert_same, duck

UTC = dt.timezone.utc
WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def as_time(v):
    if not isinstance(v, str) or not TIME.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def as_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def csv_records(path, modified_at, content):
    reader = csv.reader(io.StringIO(content.decode("utf-8"), newline=""), quoting=csv.QUOTE_NOTNULL)
    next(reader, None)
    good, bad = [], 0
    for fields in reader:
        if not fields:
            continue
        if len(fields) != 8:
            bad += 1
            continue
        i, name, email, phone, created, updated, status, value = fields
        good.append((path, modified_at, int(i) if i is not None and WHOLE.fullmatch(i) else None, name, email,
                     phone, as_time(created), as_time(updated), status, as_value(value)))
    return good, bad


def json_records(path, modified_at, content):
    good, bad = [], 0
    for line in re.split(r"\r?\n", content.decode("utf-8")):
        if not line.strip():
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            bad += 1
            continue
        s = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
        i = obj.get("id")
        good.append((path, modified_at, i if isinstance(i, int) and not isinstance(i, bool) else None,
                     s("name"), s("email"), s("phone"), as_time(obj.get("created_at")),
                     as_time(obj.get("updated_at")), s("status"), as_value(obj.get("value")), s("data_type")))
    return good, bad


def files_of(folder):
    rows = duckdb.sql(f"SELECT path, modified_at, content FROM '{folder}/incoming_files.parquet'").fetchall()
    return [(p, m.astimezone(UTC).replace(tzinfo=None), bytes(c)) for p, m, c in rows]


def rows_of(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def expect(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_matches_python_parser(spark, data_root, folder):
    want = []
    for p, m, c in files_of(f"{data_root}/{folder}"):
        if p.endswith(".csv"):
            want += csv_records(p, m, c)[0]
    assert rows_of(jobs.scan_customer_csv_job(spark, f"{data_root}/{folder}")) == expect(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_matches_python_parser(spark, data_root, folder):
    want = []
    for p, m, c in files_of(f"{data_root}/{folder}"):
        if p.endswith(".json"):
            want += json_records(p, m, c)[0]
    assert rows_of(jobs.scan_customer_json_job(spark, f"{data_root}/{folder}")) == expect(want)


def ingest_expected(folder):
    latest = {}
    for p, m, c in files_of(folder):
        if re.fullmatch(r".*\.(csv|json|parquet)", p) and (p not in latest or m > latest[p][0]):
            latest[p] = (m, c)
    out, rejected = [], Counter()
    for p, (m, c) in latest.items():
        source = re.match(r"/data/incoming/([^/]+)/", p).group(1)
        if p.endswith(".csv"):
            recs, bad = csv_records(p, m, c)
            out += [(source, "customer", *r) for r in recs]
        elif p.endswith(".json"):
            recs, bad = json_records(p, m, c)
            for r in recs:
                route = r[-1] if r[-1] in ("customer", "transaction", "event") else "unmatched"
                out.append((source, route, *r[:-1]))
        else:
            bad = 0
            t = pq.read_table(io.BytesIO(c)).to_pylist()
            for r in t:
                out.append((source, "customer", p, m, r["id"], r["name"], r["email"], r["phone"],
                            r["created_at"], r["updated_at"], r["status"], r["value"]))
        rejected[source] += bad
    return out, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_flow(spark, data_root, folder):
    want, _ = ingest_expected(f"{data_root}/{folder}")
    assert rows_of(jobs.ingest_incoming_files_job(spark, f"{data_root}/{folder}")) == expect(want)


def test_audit_counts(spark, sf001):
    want, rejected = ingest_expected(sf001)
    audit = {r.source_name: r for r in jobs.file_ingest_audit_job(spark, sf001).collect()}
    records = Counter(r[0] for r in want)
    versions = Counter(re.match(r"/data/incoming/([^/]+)/", p).group(1) for p, _, _ in files_of(sf001))
    for source, r in audit.items():
        assert r.versions == versions[source]
        assert r.records == records[source] and r.rejected_lines == rejected[source]
        assert r.ignored == r.versions - r.picked_up


def rest_expected(folder):
    rows = duckdb.sql(f"SELECT request_url, fetched_at, status_code, body FROM '{folder}/api_responses.parquet'").fetchall()
    out = []
    for url, fetched, status, body in rows:
        try:
            page = json.loads(body)
        except ValueError:
            continue
        if status != 200 or not isinstance(page, dict) or not isinstance(page.get("data"), list):
            continue
        for rec in page["data"]:
            rec = rec if isinstance(rec, dict) else {}
            s = lambda k: rec.get(k) if isinstance(rec.get(k), str) else None
            i = rec.get("id")
            out.append((url, fetched.astimezone(UTC).replace(tzinfo=None),
                        i if isinstance(i, int) and not isinstance(i, bool) else None,
                        s("name"), s("email"), s("phone"), as_time(rec.get("created_at")),
                        as_time(rec.get("updated_at")), s("status"), as_value(rec.get("value"))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rest_pages_match_python_parser(spark, data_root, folder):
    got = rows_of(jobs.extract_rest_pages_job(spark, f"{data_root}/{folder}"))
    assert got == expect(rest_expected(f"{data_root}/{folder}"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [
    ("extract_source_interval", jobs.extract_source_interval_job),
    ("extract_source_since", jobs.extract_source_since_job),
    ("api_fetch_summary", jobs.api_fetch_summary_job),
])
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


def test_csv_extract_round_trip_keeps_every_value(spark, scratch_dir):
    t = dt.datetime(2026, 3, 14, 1, 2, 3, 456789, tzinfo=UTC)
    # Made-up rows with awkward text for the round trip.
    rows = [(1, "", None, 'a "quoted", value', t, t, "line\nbreak", float("nan")),
            (2, None, "  padded  ", "ünïcødé", None, t, "", 1e-7),
            (3, "x,y", "\r\n", "'", t, None, None, 125000000.0)]
    df = spark.createDataFrame(rows, RAW_CUSTOMERS)
    folder = extracts.export_csv(df, f"{scratch_dir}/extract")
    back = extracts.read_export(spark, folder, RAW_CUSTOMERS)
    assert rows_of(back) == rows_of(df)


def test_since_then_again_from_next_mark_is_empty(spark, sf001):
    raw = jobs.raw_customers(spark, sf001)
    first = jobs.extract_since(raw, jobs.HIGH_WATER_MARK)
    mark = jobs.next_mark(first, jobs.HIGH_WATER_MARK)
    assert jobs.extract_since(raw, mark).count() == 0
