"""Metric time series: resample onto a grid, instant values, rates and dashboard queries.

Samples are rows ``(name, labels, ts, value)``; a series is a name with its label string.
A NaN value is a stale marker: the series has no value there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import as_timestamp
from dayloom.functions.labels import add_missing, format_labels, label, parse_labels, set_label

SERIES = ["name", "labels"]
STEP = dt.timedelta(seconds=15)
LOOKBACK = dt.timedelta(minutes=5)
# Consecutive-sample logic works in chunks of this many seconds per series, so that one
# very long series is split over many tasks instead of sorted in one.
PAIR_CHUNK_SECONDS = 3600

EXTERNAL_LABELS = {"environment": "production", "team": "data_engineering"}

DAG_RUN_STATES = ("running", "failed", "success")
DASHBOARD_TASKS = ("clean_raw_data", "enrich_clean_data")


def _micros(t) -> int:
    t = as_timestamp(t)
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def sample_series(df: DataFrame, start, end, step: dt.timedelta = STEP,
                  lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Each series' value at every step ``t`` from ``start`` to ``end``.

    The value at ``t`` is the sample with the greatest ``ts`` in ``(t - lookback, t]``;
    none, or a NaN there, means no row. A sample holds from the first step at or after it
    until the next sample's first step, or until it is ``lookback`` old. Series are cut
    into chunks of steps, so one of any length is sorted in bounded pieces; only samples
    that reach into a later chunk are copied there.
    """
    s0, s1 = _micros(start), _micros(end)
    st, lb = int(step / dt.timedelta(microseconds=1)), int(lookback / dt.timedelta(microseconds=1))
    n_last = (s1 - s0) // st
    chunk_steps = max(1, PAIR_CHUNK_SECONDS * 1_000_000 // st)
    rel = F.unix_micros("ts") - F.lit(s0)
    covered = df.filter((F.col("ts") > F.lit(as_timestamp(start) - lookback)) & (F.col("ts") <= F.lit(as_timestamp(end))))
    spans = covered.select(
        *SERIES, "ts", "value",
        F.greatest(-F.floor(-rel / F.lit(st)), F.lit(0)).cast("long").alias("_first"),
        F.least(-F.floor(-(rel + F.lit(lb)) / F.lit(st)) - 1, F.lit(n_last)).cast("long").alias("_last"),
    ).filter("_first <= _last")
    chunk_of = lambda k: F.floor(k / F.lit(chunk_steps))
    pieces = spans.withColumn("_chunk", F.explode(F.sequence(chunk_of(F.col("_first")), chunk_of(F.col("_last")))))
    begin = F.greatest("_first", F.col("_chunk") * chunk_steps)
    following = F.lead(begin).over(Window.partitionBy(*SERIES, "_chunk").orderBy("ts"))
    until = F.least("_last", (F.col("_chunk") + 1) * chunk_steps - 1, following - 1)
    held = pieces.select(*SERIES, "value", begin.alias("_begin"), until.alias("_until"))
    steps = held.filter((F.col("_begin") <= F.col("_until")) & ~F.isnan("value"))
    return steps.select(*SERIES, F.explode(F.sequence("_begin", "_until")).alias("k"), "value").select(
        *SERIES, F.timestamp_micros(F.lit(s0) + F.col("k") * F.lit(st)).alias("t"), "value"
    )


def instant_values(df: DataFrame, t, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Each series' value at the single time ``t`` (latest sample in the lookback)."""
    at = as_timestamp(t)
    recent = df.filter((F.col("ts") > F.lit(at - lookback)) & (F.col("ts") <= F.lit(at)))
    return (
        recent.groupBy(*SERIES)
        .agg(F.max_by("value", "ts").alias("value"))
        .filter(~F.isnan("value"))
        .withColumn("t", F.lit(at))
    )


def with_previous(df: DataFrame, keys: list[str] = SERIES, order: str = "ts",
                  chunk_seconds: int = PAIR_CHUNK_SECONDS) -> DataFrame:
    """Each row with the ``value`` and ``order`` of the row before it in its series.

    Rows are first paired inside ``(series, chunk of time)``; the first row of a chunk is
    paired with the last row of the series' previous non-empty chunk, found from one row
    per chunk. A series of any length is thus sorted in bounded pieces.
    """
    chunk = F.floor(F.unix_seconds(F.col(order)) / F.lit(chunk_seconds))
    rows = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    inner = rows.withColumn("_prev_value", F.lag("value").over(w)).withColumn(
        "_prev_ts", F.lag(order).over(w)
    )
    ends = rows.groupBy(*keys, "_chunk").agg(
        F.max_by("value", order).alias("_last_value"), F.max(order).alias("_last_ts")
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carried = ends.select(
        *keys,
        "_chunk",
        F.lag("_last_value").over(by_chunk).alias("_carry_value"),
        F.lag("_last_ts").over(by_chunk).alias("_carry_ts"),
    )
    joined = inner.join(carried, [*keys, "_chunk"], "left")
    first_in_chunk = F.col("_prev_ts").isNull()
    return joined.select(
        *df.columns,
        F.when(first_in_chunk, F.col("_carry_value")).otherwise(F.col("_prev_value")).alias("prev_value"),
        F.when(first_in_chunk, F.col("_carry_ts")).otherwise(F.col("_prev_ts")).alias("prev_ts"),
    )


def counter_increase(value: Column, prev: Column) -> Column:
    """Increase between two counter samples; after a reset it is the later value."""
    return F.when(value < prev, value).otherwise(value - prev)


def runs_by_state(df: DataFrame, t, states=DAG_RUN_STATES) -> DataFrame:
    """Number of DAG-run series in each state that have a value at ``t``."""
    runs = instant_values(df.filter(F.col("name") == "airflow_dagrun"), t)
    state = label(F.col("labels"), "state")
    return (
        runs.filter(state.isin(*states))
        .groupBy(state.alias("state"))
        .agg(F.count(F.lit(1)).alias("series_count"))
    )


def cpu_usage(df: DataFrame, t, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Per instance: 100 - 100 * mean idle rate, from each series' last two samples."""
    at = as_timestamp(t)
    idle = df.filter(
        (F.col("name") == "node_cpu_seconds_total")
        & (label(F.col("labels"), "mode") == "idle")
        & (F.col("ts") > F.lit(at - lookback))
        & (F.col("ts") <= F.lit(at))
        & ~F.isnan("value")
    )
    w = Window.partitionBy(*SERIES).orderBy(F.col("ts").desc())
    last_two = idle.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    pairs = last_two.groupBy(*SERIES).agg(
        F.max_by(F.struct("ts", "value"), "_rn").alias("a"),
        F.min_by(F.struct("ts", "value"), "_rn").alias("b"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") == 2)
    seconds = (F.unix_micros("b.ts") - F.unix_micros("a.ts")) / F.lit(1_000_000.0)
    rate = counter_increase(F.col("b.value"), F.col("a.value")) / seconds
    return (
        pairs.select(label(F.col("labels"), "instance").alias("instance"), rate.alias("rate"))
        .filter(F.col("instance").isNotNull())
        .groupBy("instance")
        .agg((F.lit(100.0) - F.lit(100.0) * F.avg("rate")).alias("cpu_usage_percent"))
    )


def cpu_usage_series(df: DataFrame, start, end, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """CPU busy percent per instance at every grid step, from the idle counters' instant rate.

    Each sample carries its predecessor (``with_previous``); the latest sample of a series
    at a step then gives the rate between its last two samples, when both lie in the
    lookback window. Per instance and step: 100 - 100 * mean rate.
    """
    idle = df.filter(
        (F.col("name") == "node_cpu_seconds_total") & (label(F.col("labels"), "mode") == "idle")
        & ~F.isnan("value")
        & (F.col("ts") > F.lit(as_timestamp(start) - lookback)) & (F.col("ts") <= F.lit(as_timestamp(end)))
    )
    paired = with_previous(idle)
    packed = paired.withColumn(
        "value", F.struct(F.col("value").alias("v"), F.col("prev_value").alias("pv"), F.col("prev_ts").alias("pt"))
    )
    s0 = _micros(start)
    st = int(STEP / dt.timedelta(microseconds=1))
    rel = F.unix_micros("ts") - F.lit(s0)
    first_k = F.greatest(-F.floor(-rel / F.lit(st)), F.lit(0))
    last_k = F.least(-F.floor(-(rel + F.lit(int(lookback / dt.timedelta(microseconds=1)))) / F.lit(st)) - 1,
                     F.lit((_micros(end) - s0) // st))
    steps = packed.select(
        *SERIES, "ts", "value",
        F.explode(F.when(first_k <= last_k, F.sequence(first_k.cast("long"), last_k.cast("long")))).alias("k"),
    )
    latest = steps.groupBy(*SERIES, "k").agg(F.max_by("value", "ts").alias("s"), F.max("ts").alias("ts"))
    t = F.timestamp_micros(F.lit(s0) + F.col("k") * F.lit(st))
    in_window = F.col("s.pt").isNotNull() & (F.col("s.pt") > t - F.make_dt_interval(mins=F.lit(int(lookback.total_seconds() // 60))))
    seconds = (F.unix_micros("ts") - F.unix_micros("s.pt")) / F.lit(1_000_000.0)
    rate = counter_increase(F.col("s.v"), F.col("s.pv")) / seconds
    rates = latest.filter(in_window).select(label(F.col("labels"), "instance").alias("instance"), t.alias("t"), rate.alias("rate"))
    return rates.groupBy("instance", "t").agg(
        (F.lit(100.0) - F.lit(100.0) * F.avg("rate")).alias("value")
    )


def memory_usage(df: DataFrame, start, end) -> DataFrame:
    """Memory used percent per node and step, pairing total and available by label set.

    Both metrics are resampled together and pivoted per (labels, t) in one aggregate,
    instead of joining two resampled series.
    """
    total, avail = "node_memory_MemTotal_bytes", "node_memory_MemAvailable_bytes"
    grid = sample_series(df.filter(F.col("name").isin(total, avail)), start, end)
    paired = grid.groupBy("labels", "t").agg(
        F.max(F.when(F.col("name") == total, F.col("value"))).alias("total"),
        F.max(F.when(F.col("name") == avail, F.col("value"))).alias("available"),
    )
    return paired.filter(F.col("total").isNotNull() & F.col("available").isNotNull()).select(
        "labels",
        "t",
        (F.try_divide(F.col("total") - F.col("available"), F.col("total")) * F.lit(100.0))
        .alias("memory_used_percent"),
    )


def series_over_range(df: DataFrame, name: str, start, end, where: Column | None = None) -> DataFrame:
    """One metric's resampled series: labels, t, value."""
    picked = df.filter(F.col("name") == name)
    if where is not None:
        picked = picked.filter(where)
    return sample_series(picked, start, end).select("labels", "t", "value")


def task_durations(df: DataFrame, start, end, tasks=DASHBOARD_TASKS) -> DataFrame:
    return series_over_range(
        df, "airflow_task_duration", start, end, label(F.col("labels"), "task_id").isin(*tasks)
    )


def records_processed_increase(df: DataFrame, start, end,
                               name: str = "spark_metrics_records_processed_total") -> DataFrame:
    """Per series: samples in the range and the increase through counter resets."""
    picked = df.filter(
        (F.col("name") == name)
        & (F.col("ts") >= F.lit(as_timestamp(start)))
        & (F.col("ts") <= F.lit(as_timestamp(end)))
        & ~F.isnan("value")
    )
    paired = with_previous(picked)
    return (
        paired.groupBy("labels")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.sum(
                F.when(F.col("prev_ts").isNotNull(), counter_increase(F.col("value"), F.col("prev_value")))
            ).alias("increase"),
        )
        .filter(F.col("samples") >= 2)
    )


def counter_resets(df: DataFrame) -> DataFrame:
    """Per counter series (name ends in ``_total``): samples and resets."""
    counters = df.filter(F.col("name").endswith("_total") & ~F.isnan("value"))
    paired = with_previous(counters)
    return paired.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("prev_ts").isNotNull() & (F.col("value") < F.col("prev_value"))).alias("resets"),
    )


def dq_check_summary(df: DataFrame, t) -> DataFrame:
    """Sum of check passes by check name at ``t``."""
    values = instant_values(df.filter(F.col("name") == "dq_checks_passed"), t)
    return values.groupBy(label(F.col("labels"), "check_name").alias("check_name")).agg(
        F.sum("value").alias("passed_sum")
    )


def label_values(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Distinct values of label ``key`` among rows of ``metric``."""
    v = label(F.col("labels"), key)
    return df.filter((F.col("name") == metric) & v.isNotNull()).select(v.alias("value")).distinct()


def relabel(df: DataFrame) -> DataFrame:
    """The scrape relabeling rules, applied by job label to the instance address.

    etl-nodes: instance becomes the address without its port; etl-services: service is
    the address up to its first ':'; etl-processes: job becomes the address without its
    port. A rule whose pattern does not match the whole address changes nothing.
    """
    m = parse_labels(F.col("labels"))
    address = F.try_element_at(m, F.lit("instance"))
    job = F.try_element_at(m, F.lit("job"))
    host_port = r"^(.*):\d+\z"
    without_port = F.when(address.rlike(host_port), F.regexp_extract(address, host_port, 1))
    service = F.when(address.isNotNull(), F.substring_index(address, ":", 1))
    relabeled = (
        F.when(job == "etl-nodes", set_label(m, "instance", without_port))
        .when(job == "etl-services", set_label(m, "service", service))
        .when(job == "etl-processes", set_label(m, "job", without_port))
    )
    # Only samples of the three jobs are parsed and rewritten; others keep their string.
    touched = label(F.col("labels"), "job").isin("etl-nodes", "etl-services", "etl-processes")
    out = F.when(touched, format_labels(relabeled)).otherwise(F.col("labels"))
    return df.select("name", out.alias("labels"), "ts", "value")


def add_external_labels(df: DataFrame, labels: dict[str, str] = EXTERNAL_LABELS) -> DataFrame:
    """Every sample with the external labels added where absent."""
    merged = add_missing(parse_labels(F.col("labels")), labels)
    return df.select("name", format_labels(merged).alias("labels"), "ts", "value")


def duration_percentiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 of task durations per task, from a mergeable sketch."""
    durations = df.filter((F.col("name") == "airflow_task_duration") & ~F.isnan("value"))
    return durations.groupBy(label(F.col("labels"), "task_id").alias("task_id")).agg(
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_p")
    ).select("task_id", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def target_availability(df: DataFrame) -> DataFrame:
    """Per (instance, job): scrapes, scrapes that were up, and their share."""
    up = df.filter((F.col("name") == "up") & ~F.isnan("value"))
    return (
        up.groupBy(
            label(F.col("labels"), "instance").alias("instance"),
            label(F.col("labels"), "job").alias("job"),
        )
        .agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") == 1).alias("up_samples"))
        .withColumn("availability", F.col("up_samples") / F.col("samples"))
    )
