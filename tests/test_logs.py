import datetime as dt

import pytest

from dayloom.operators import logs
from dayloom.plans import log_jobs
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import LOG_LINES

from oracle import assert_same, duck

JOBS = [
    ("parse_logs", log_jobs.parse_logs_job),
    ("index_logs_daily", log_jobs.index_logs_daily_job),
    ("log_errors_daily", log_jobs.log_errors_daily_job),
    ("log_parse_failures", log_jobs.log_parse_failures_job),
    ("late_log_lines", log_jobs.late_log_lines_job),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


INGEST = dt.datetime(2024, 1, 5, 12, 0)


def parse(spark, line):
    df = spark.createDataFrame([("/logs/a.log", line, INGEST)], LOG_LINES)
    return logs.index_logs(logs.parse_logs(df)).collect()[0]


def test_offset_moves_event_to_next_utc_day(spark):
    r = parse(spark, "2024-01-01T23:30:00-02:00 ERROR - disk full")
    assert r.tags == ["error"] and r["index"] == "etl-logs-2024.01.02"
    assert r.event_time == dt.datetime(2024, 1, 2, 1, 30) and r.message == "disk full"


def test_lower_case_level_and_milliseconds(spark):
    r = parse(spark, "2024-01-01 10:00:00,123 error - x")
    assert r.log_level == "error" and r.tags == []
    assert r.event_time == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)


def test_unmatched_line_is_kept_and_tagged(spark):
    r = parse(spark, "Traceback (most recent call last):")
    assert r.tags == ["_grokparsefailure"] and r.log_level is None and r.event_time == INGEST


def test_impossible_date(spark):
    r = parse(spark, "2024-02-30 10:00:00 ERROR - boom")
    assert r.tags == ["error", "_dateparsefailure"] and r.event_time == INGEST


def test_prefix_and_message_kept_unchanged(spark):
    r = parse(spark, "[worker] 2024-01-01 10:00 WARN - a - b\t")
    assert (r.log_level, r.message) == ("WARN", "a - b\t")
    assert r.event_time == dt.datetime(2024, 1, 1, 10, 0)


def test_double_space_is_no_match(spark):
    assert parse(spark, "2024-01-01 10:00:00  INFO - x").tags == ["_grokparsefailure"]


def test_top_messages_are_exact_top_20(spark, sf001):
    got = log_jobs.approx_top_log_messages_job(spark, sf001).collect()
    con = duck(sf001)
    truth = con.execute(
        f"SELECT message, count(*) c FROM ({reference_sql('parse_logs')}) "
        "WHERE log_level = 'ERROR' GROUP BY message ORDER BY c DESC").fetchall()
    n = sum(c for _, c in truth)
    true = dict(truth)
    assert len(got) == min(20, len(truth))
    twentieth = truth[min(20, len(truth)) - 1][1]
    for r in got:
        assert abs(r.approx_count - true[r.message]) <= 0.01 * n
        assert true[r.message] >= twentieth - 0.01 * n
    for m, c in truth:
        if c > 0.05 * n:
            assert m in {r.message for r in got}


def test_scan_log_files_reads_whole_files_with_their_path(spark, scratch_dir):
    from dayloom.sources.logs import scan_log_files
    import os
    os.makedirs(f"{scratch_dir}/logs/a")
    # Made-up log lines for the test.
    with open(f"{scratch_dir}/logs/a/task.log", "w") as f:
        f.write("2024-01-01 10:00:00 INFO - start\nTraceback (most recent call last):\n")
    with open(f"{scratch_dir}/logs/a/notes.txt", "w") as f:
        f.write("ignored\n")
    rows = scan_log_files(spark, f"{scratch_dir}/logs").collect()
    assert sorted(r.line for r in rows) == ["2024-01-01 10:00:00 INFO - start", "Traceback (most recent call last):"]
    assert all(r.path.endswith("/a/task.log") for r in rows)


def test_route_content_first_match_wins(spark):
    from pyspark.sql import functions as F
    from dayloom.functions.records import route_content
    df = spark.createDataFrame([("a1",), ("b2",), ("zz",)], "v string")
    rule = route_content([("alpha", F.col("v").startswith("a")), ("digit", F.col("v").rlike("[0-9]"))])
    assert [r.r for r in df.select(rule.alias("r")).collect()] == ["alpha", "digit", "unmatched"]
