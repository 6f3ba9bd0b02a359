import datetime as dt
import math
import random
from collections import Counter

import pytest

from dayloom.functions.labels import label
from dayloom.operators import alert_rules, metrics
from dayloom.plans import metric_jobs as jobs
from dayloom.plans.reference_sql import reference_sql
from dayloom.schemas import METRIC_SAMPLES

from oracle import assert_same, duck

UTC = dt.timezone.utc

JOBS = [
    ("sample_series", jobs.sample_series_job),
    ("runs_by_state", jobs.runs_by_state_job),
    ("cpu_usage", jobs.cpu_usage_job),
    ("memory_usage", jobs.memory_usage_job),
    ("task_durations", jobs.task_durations_job),
    ("records_processed", jobs.records_processed_job),
    ("records_processed_increase", jobs.records_processed_increase_job),
    ("dq_check_summary", jobs.dq_check_summary_job),
    ("dq_null_values", jobs.dq_null_values_job),
    ("label_values", jobs.label_values_job),
    ("relabel_targets", jobs.relabel_targets_job),
    ("add_external_labels", jobs.add_external_labels_job),
    ("target_availability", jobs.target_availability_job),
    ("counter_resets", jobs.counter_resets_job),
    ("records_processed_drop_alerts", jobs.records_processed_drop_alerts_job),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS)
def test_matches_reference_sql(spark, data_root, folder, name, job):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), duck(data), reference_sql(name))


T0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)


def frame(spark, rows):
    return spark.createDataFrame(rows, METRIC_SAMPLES)


@pytest.mark.parametrize("later,busy", [(112.0, 20.0), (3.0, 80.0)])
def test_cpu_rate_and_reset(spark, later, busy):
    labels = '{instance="n:9100",mode="idle"}'
    df = frame(spark, [("node_cpu_seconds_total", labels, T0, 100.0),
                       ("node_cpu_seconds_total", labels, T0 + dt.timedelta(seconds=15), later)])
    out = metrics.cpu_usage(df, T0 + dt.timedelta(seconds=20)).collect()
    assert [(r.instance, round(r.cpu_usage_percent, 6)) for r in out] == [("n:9100", busy)]


def test_resample_lookback_and_stale_marker(spark):
    lab = '{a="1"}'
    df = frame(spark, [("m", lab, T0, 1.0),
                       ("m", lab, T0 + dt.timedelta(seconds=40), float("nan"))])
    out = {r.t: r.value for r in metrics.sample_series(df, T0, T0 + dt.timedelta(minutes=6)).collect()}
    naive = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert out == {naive(0): 1.0, naive(15): 1.0, naive(30): 1.0}


@pytest.mark.parametrize("step,lookback", [(15, 300), (60, 20), (7, 4000), (5000, 9000)])
def test_resampled_values_are_the_latest_within_the_lookback(spark, step, lookback):
    """Against every pair of step and sample, over chunk ends, gaps, stale markers and repeats."""
    pick = random.Random(step)
    seconds = sorted(pick.sample(range(-5000, 12000), 150)) + [0, 3600, 7200]
    rows = [("m", lab, T0 + dt.timedelta(seconds=s), pick.choice([float(s), float(s), float("nan")]))
            for lab in ("{}", '{a="1"}') for s in sorted(set(seconds))]
    want = {}
    for k in range(9000 // step + 1):
        at = T0 + dt.timedelta(seconds=k * step)
        for lab in ("{}", '{a="1"}'):
            held = [(ts, v) for _, own, ts, v in rows if own == lab and at - dt.timedelta(seconds=lookback) < ts <= at]
            if held and not math.isnan(max(held)[1]):
                want[lab, at.replace(tzinfo=None)] = max(held)[1]
    out = metrics.sample_series(frame(spark, rows + rows[:40]), T0, T0 + dt.timedelta(seconds=9000),
                                dt.timedelta(seconds=step), dt.timedelta(seconds=lookback)).collect()
    assert len(out) == len(want) and {(r.labels, r.t): r.value for r in out} == want


def test_pairs_cross_chunk_boundaries(spark):
    lab = '{a="1"}'
    rows = [("x_total", lab, T0 + dt.timedelta(minutes=20 * i), float(v))
            for i, v in enumerate([1, 5, 2, 8, 9, 1, 4])]
    out = metrics.with_previous(frame(spark, rows), chunk_seconds=1800).orderBy("ts").collect()
    assert [r.prev_value for r in out] == [None, 1.0, 5.0, 2.0, 8.0, 9.0, 1.0]
    resets = metrics.counter_resets(frame(spark, rows)).collect()[0].resets
    assert resets == 2


def test_relabel_examples(spark):
    rows = [("up", '{instance="host-1:9100",job="etl-nodes"}', T0, 1.0),
            ("up", '{instance="nifi:9090",job="etl-services"}', T0, 1.0),
            ("up", '{instance="a:b:77",job="etl-processes"}', T0, 1.0),
            ("up", '{instance="nohost",job="etl-nodes"}', T0, 1.0)]
    out = [r.labels for r in metrics.relabel(frame(spark, rows)).collect()]
    assert out == ['{instance="host-1",job="etl-nodes"}',
                   '{instance="nifi:9090",job="etl-services",service="nifi"}',
                   '{instance="a:b:77",job="a:b"}',
                   '{instance="nohost",job="etl-nodes"}']


def test_environment_variable_is_production(spark, sf001):
    assert [r.value for r in jobs.environment_values_job(spark, sf001).collect()] == ["production"]


def test_duration_percentiles_rank_error(spark, sf001):
    con = duck(sf001)
    got = {r.task_id: (r.p50, r.p95) for r in jobs.approx_task_duration_percentiles_job(spark, sf001).collect()}
    lab = "CASE WHEN regexp_matches(labels, '[{,]task_id=\"') THEN regexp_extract(labels, '[{,]task_id=\"([^\"]*)\"', 1) END"
    values = con.execute(
        f"SELECT {lab} AS task, list(value ORDER BY value) FROM metric_samples "
        "WHERE name = 'airflow_task_duration' AND NOT isnan(value) GROUP BY 1").fetchall()
    assert set(got) == {t for t, _ in values}
    for task, vals in values:
        n = len(vals)
        for q, v in zip((0.5, 0.95), got[task]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_rule_episodes_fire_after_for_and_resolve(spark):
    from dayloom.operators.alert_rules import Rule, evaluate_rules
    lab = '{instance="a:1",job="j"}'
    rows = [("up", lab, T0 + dt.timedelta(seconds=15 * i), 0.0 if 2 <= i <= 8 else 1.0) for i in range(13)]
    rule = Rule("TargetDown", "critical", "up", lambda v: v == 0, 60)
    out = evaluate_rules(frame(spark, rows), T0, T0 + dt.timedelta(seconds=180), rules=(rule,)).collect()
    naive = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert [(r.status, r.active_at, r.starts_at, r.ends_at) for r in out] == [
        ("resolved", naive(30), naive(90), naive(135))]
    short = Rule("TargetDown", "critical", "up", lambda v: v == 0, 120)
    assert evaluate_rules(frame(spark, rows), T0, T0 + dt.timedelta(seconds=180), rules=(short,)).count() == 0


def test_rules_over_table_run(spark, sf001):
    out = jobs.alert_rule_evaluation_job(spark, sf001)
    assert out.columns == ["alertname", "severity", "labels", "status", "active_at", "starts_at", "ends_at"]
    assert out.filter("status = 'firing' AND ends_at IS NOT NULL").count() == 0


def test_cpu_series_at_evaluation_time_equals_instant_query(spark, sf001):
    t = jobs.EVALUATION_TIME
    series = {r.instance: r.value for r in metrics.cpu_usage_series(jobs.samples(spark, sf001), t, t).collect()}
    instant = {r.instance: r.cpu_usage_percent for r in jobs.cpu_usage_job(spark, sf001).collect()}
    assert set(series) == set(instant)
    for k, v in instant.items():
        assert abs(series[k] - v) < 1e-9


def test_counter_drops_by_application(spark):
    """Two series of one application, with a reset, gaps and more samples than steps."""
    end = T0 + dt.timedelta(minutes=20)
    a, b, other, slow = '{app="x",i="1"}', '{app="x",i="2"}', '{i="3"}', '{app="y"}'
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    rows = [(a, s, s * 1.0) for s in range(-300, 600, 5)] + [(a, 600, 2.0), (a, 900, 3.0), (a, 1200, 500.0)]
    rows += [(b, s, 7.0 if s != 60 else float("nan")) for s in (0, 60, 90)] + [(other, -200, 1.0), (other, 1100, 9.0)]
    rows += [(slow, 60 * i, 10.0 * i if i < 7 else 1000.0 * i if i < 12 else 11000.0 + i) for i in range(21)]
    window, expected = 300, {}
    for step in range(0, 1201, 15):
        for labels in (a, b, other, slow):
            inside = [(s, v) for l, s, v in rows if l == labels and step - window < s <= step and v == v]
            if len(inside) > 1:
                grown = sum(y if y < x else y - x for (_, x), (_, y) in zip(inside, inside[1:]))
                key = {other: None, slow: "y"}.get(labels, "x"), step
                expected[key] = expected.get(key, 0) + grown
    spans = []
    for (app, step), grown in sorted(expected.items(), key=lambda e: (str(e[0][0]), e[0][1])):
        if grown < 200:
            if spans and spans[-1][0] == app and spans[-1][2] == step:
                spans[-1] = (app, spans[-1][1], step + 15, min(grown, spans[-1][3]))
            else:
                spans.append((app, step, step + 15, grown))
    df = frame(spark, [("m", labels, at(s), v) for labels, s, v in rows])
    found = alert_rules.counter_drops(df.repartition(3), "m", T0, end, 200, "Drop", dt.timedelta(seconds=window)).collect()
    seconds = lambda t: None if t is None else int((t - T0.replace(tzinfo=None)).total_seconds())
    got = [(r.app, seconds(r.fired_at), seconds(r.resolved_at), r.lowest_increase) for r in found]
    assert len(spans) == 3
    assert Counter(got) == Counter((app, a, b if b <= 1200 else None, low) for app, a, b, low in spans)


def test_a_label_is_not_read_from_another_ones_value(spark):
    rows = [(r'{note="x,job=",path="p"}',), (r'{a="\",job=\"no",job="yes"}',), ('{job="a,b"}',), ("{}",)]
    df = spark.createDataFrame(rows, "labels string")
    assert [r[0] for r in df.select(label(df.labels, "job")).collect()] == [None, "yes", "a,b", None]
