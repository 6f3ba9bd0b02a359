"""Alerting rules evaluated over the resampled metric series.

A rule is a condition on a series' value that must hold for ``for_seconds`` before the
alert fires; it resolves at the first step where the condition no longer holds (or the
series has no value). Each rule is evaluated at every step of the grid; consecutive true
steps of one series form an episode, found with a row-number difference per series, so
no series is ever compared with another.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import as_timestamp
from dayloom.functions.labels import label
from dayloom.operators import metrics


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    metric: str
    condition: Callable[[Column], Column]
    for_seconds: int = 0
    labels: dict[str, str] = field(default_factory=dict)


# The rules of the ETL platform, over the series it scrapes.
DEFAULT_RULES = (
    Rule("ETLTaskFailed", "critical", "airflow_dagrun", lambda v: v == 1, 0, {"state": "failed"}),
    Rule("DagRunStuck", "warning", "airflow_dagrun", lambda v: v == 1, 1800, {"state": "running"}),
    Rule("LoadRowCountZero", "critical", "dq_checks_passed", lambda v: v == 0, 0, {"check_name": "customer_count"}),
    Rule("HighNullEmails", "warning", "dq_checks_null_values", lambda v: v > 50, 300, {"column": "email"}),
    Rule("TargetDown", "critical", "up", lambda v: v == 0, 60),
    Rule("LowMemoryAvailable", "warning", "memory_used_percent", lambda v: v > 90, 300),
    Rule("HighCpuUsage", "warning", "cpu_usage_percent", lambda v: v > 90, 300),
)


def rule_series(samples: DataFrame, rule: Rule, start, end) -> DataFrame:
    """The rule's series on the grid, as (labels, t, value)."""
    if rule.metric == "memory_used_percent":
        grid = metrics.memory_usage(samples, start, end).withColumnRenamed("memory_used_percent", "value")
    elif rule.metric == "cpu_usage_percent":
        series = metrics.cpu_usage_series(samples, start, end).filter(F.col("instance").isNotNull())
        labels = F.concat(F.lit('{instance="'), F.col("instance"), F.lit('"}')).alias("labels")
        grid = series.select(labels, "t", "value")
    else:
        picked = samples.filter(F.col("name") == rule.metric)
        for k, v in rule.labels.items():
            picked = picked.filter(label(F.col("labels"), k) == v)
        grid = metrics.sample_series(picked, start, end).select("labels", "t", "value")
    return grid


def evaluate_rules(samples: DataFrame, start, end, rules=DEFAULT_RULES,
                   step: dt.timedelta = metrics.STEP) -> DataFrame:
    """Alerts that fired over ``[start, end]``: one row per episode of a series.

    ``status`` is ``firing`` when the condition still held at ``end``, else ``resolved``;
    ``active_at`` is the first step the condition held, ``starts_at`` when the alert
    fired and ``ends_at`` the step it resolved (NULL while firing).
    """
    s0 = as_timestamp(start)
    step_s = int(step.total_seconds())
    last_k = int((as_timestamp(end) - s0).total_seconds()) // step_s
    parts = []
    for rule in rules:
        grid = rule_series(samples, rule, start, end)
        parts.append(
            grid.filter(rule.condition(F.col("value")))
            .select(
                F.lit(rule.name).alias("alertname"),
                F.lit(rule.severity).alias("severity"),
                F.lit(rule.for_seconds).alias("for_seconds"),
                "labels",
                ((F.unix_seconds("t") - F.lit(int(s0.timestamp()))) / F.lit(step_s)).cast("long").alias("k"),
            )
        )
    true_steps = parts[0]
    for p in parts[1:]:
        true_steps = true_steps.unionByName(p)
    w = Window.partitionBy("alertname", "labels").orderBy("k")
    islands = true_steps.withColumn("_island", F.col("k") - F.row_number().over(w))
    episodes = islands.groupBy("alertname", "severity", "for_seconds", "labels", "_island").agg(
        F.min("k").alias("first_k"), F.max("k").alias("last_k")
    )
    fired = episodes.filter((F.col("last_k") - F.col("first_k")) * F.lit(step_s) >= F.col("for_seconds"))
    at = lambda k: F.timestamp_seconds(F.lit(int(s0.timestamp())) + k * F.lit(step_s))
    still = F.col("last_k") >= F.lit(last_k)
    return fired.select(
        "alertname",
        "severity",
        "labels",
        F.when(still, F.lit("firing")).otherwise(F.lit("resolved")).alias("status"),
        at(F.col("first_k")).alias("active_at"),
        F.timestamp_seconds(F.lit(int(s0.timestamp())) + F.col("first_k") * F.lit(step_s) + F.col("for_seconds"))
        .alias("starts_at"),
        F.when(~still, at(F.col("last_k") + 1)).alias("ends_at"),
    )


def counter_drops(samples: DataFrame, name: str, start, end, least: float, alertname: str,
                  window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Spans of grid steps at which an application's counter grew by less than ``least`` in ``window``.

    The increase over ``(t - window, t]`` counts through resets and needs two samples of a
    series. A series is reduced to one row per step interval with a running sum. The row
    that is the last of a window adds its sum, the row that is the first takes away what came
    before it; so each step costs two rows, however many samples its window holds.
    """
    s0, st = metrics._micros(start), int(metrics.STEP / dt.timedelta(microseconds=1))
    width, last_step = int(window / metrics.STEP), (metrics._micros(end) - s0) // st
    picked = samples.filter(
        (F.col("name") == name) & ~F.isnan("value")
        & (F.col("ts") > F.lit(as_timestamp(start) - window)) & (F.col("ts") <= F.lit(as_timestamp(end)))
    )
    grown = metrics.counter_increase(F.col("value"), F.col("prev_value"))
    steps = metrics.with_previous(picked, ["labels"]).select(
        "labels", "ts", (-F.floor(-(F.unix_micros("ts") - F.lit(s0)) / F.lit(st))).alias("k"), F.coalesce(grown, F.lit(0.0)).alias("grown")
    ).groupBy("labels", "k").agg(F.count("*").alias("n"), F.sum("grown").alias("grown"), F.min_by("grown", "ts").alias("first"))
    series = Window.partitionBy("labels").orderBy("k")
    running = steps.select(
        "labels", "k", "n", "grown", "first", F.sum("grown").over(series).alias("sum"), F.sum("n").over(series).alias("count"),
        F.lag("k").over(series).alias("before"), F.lead("k").over(series).alias("after"),
    )

    def part(first: Column, last: Column, increase: Column, count: Column) -> Column:
        low, high = F.greatest(first, F.lit(0)), F.least(last, F.col("k") + width - 1, F.lit(last_step))
        return F.struct(F.when(low <= high, F.sequence(low, high)).alias("at"), increase.alias("increase"), count.alias("n"))

    ends = part(F.col("k"), F.col("after") - 1, F.col("sum"), F.col("count"))
    begins = part(
        F.greatest("k", F.col("before") + width), F.col("k") + width, F.col("grown") - F.col("first") - F.col("sum"), F.col("n") - F.col("count")
    )
    parts = running.select("labels", F.inline(F.array(ends, begins))).select("labels", F.explode("at").alias("k"), "increase", "n")
    increases = parts.groupBy("labels", "k").agg(F.sum("increase").alias("increase"), F.sum("n").alias("n")).filter("n > 1")
    apps = increases.groupBy(label(F.col("labels"), "app").alias("app"), "k").agg(F.sum("increase").alias("increase"))
    # One row per step is left of each application, so its runs are found in one small window.
    run = F.col("k") - F.row_number().over(Window.partitionBy("app").orderBy("k"))
    runs = apps.filter(F.col("increase") < least).withColumn("run", run).groupBy("app", "run").agg(
        F.min("k").alias("fired"), (F.max("k") + 1).alias("resolved"), F.min("increase").alias("lowest_increase")
    )
    at = lambda k: F.timestamp_micros(F.lit(s0) + k * F.lit(st))
    return runs.select(
        F.lit(alertname).alias("alertname"), "app", at(F.col("fired")).alias("fired_at"),
        F.when(F.col("resolved") <= last_step, at(F.col("resolved"))).alias("resolved_at"), "lowest_increase",
    )
