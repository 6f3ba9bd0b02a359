"""Dashboard and monitoring jobs over the scraped metric samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.labels import label
from dayloom.operators import alert_rules, metrics
from dayloom.schemas import METRIC_SAMPLES
from dayloom.sources.tables import read_table

UTC = dt.timezone.utc
# The dashboard shows the six hours up to the evaluation time.
EVALUATION_TIME = dt.datetime(2026, 3, 31, 6, 0, tzinfo=UTC)
RANGE_START = EVALUATION_TIME - dt.timedelta(hours=6)
RECORDS_PROCESSED = "spark_metrics_records_processed_total"
LEAST_RECORDS_PER_HOUR = 900_000


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples", METRIC_SAMPLES)


def sample_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sample_series(samples(spark, data_dir), RANGE_START, EVALUATION_TIME)


def runs_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.runs_by_state(samples(spark, data_dir), EVALUATION_TIME)


def cpu_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cpu_usage(samples(spark, data_dir), EVALUATION_TIME)


def cpu_usage_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    series = metrics.cpu_usage_series(samples(spark, data_dir), RANGE_START, EVALUATION_TIME)
    return series.withColumnRenamed("value", "cpu_usage_percent")


def memory_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.memory_usage(samples(spark, data_dir), RANGE_START, EVALUATION_TIME)


def task_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.task_durations(samples(spark, data_dir), RANGE_START, EVALUATION_TIME)


def records_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_over_range(
        samples(spark, data_dir), "spark_metrics_records_processed_total", RANGE_START, EVALUATION_TIME
    )


def records_processed_increase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.records_processed_increase(samples(spark, data_dir), RANGE_START, EVALUATION_TIME)


def dq_check_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dq_check_summary(samples(spark, data_dir), EVALUATION_TIME)


def dq_null_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.series_over_range(
        samples(spark, data_dir), "dq_checks_null_values", RANGE_START, EVALUATION_TIME
    )


def label_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances of the CPU counters, as offered by the dashboard's instance variable."""
    return metrics.label_values(samples(spark, data_dir), "node_cpu_seconds_total", "instance")


def environment_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environments of the ``up`` series once the external labels are attached."""
    return metrics.label_values(metrics.add_external_labels(samples(spark, data_dir)), "up", "environment")


def relabel_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.relabel(samples(spark, data_dir))


def add_external_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.add_external_labels(samples(spark, data_dir))


def approx_task_duration_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.duration_percentiles(samples(spark, data_dir))


def target_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.target_availability(samples(spark, data_dir))


def counter_resets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.counter_resets(samples(spark, data_dir))


def alert_rule_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing and resolved alerts of the platform's rules over the dashboard range."""
    return alert_rules.evaluate_rules(samples(spark, data_dir), RANGE_START, EVALUATION_TIME)


def records_processed_drop_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each Spark application processed fewer records in an hour than it should."""
    first = RANGE_START + dt.timedelta(hours=1)
    return alert_rules.counter_drops(
        samples(spark, data_dir), RECORDS_PROCESSED, first, EVALUATION_TIME, LEAST_RECORDS_PER_HOUR, "RecordsProcessedDrop"
    )
