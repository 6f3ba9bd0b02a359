"""Alert jobs: route notifications, group them, and roll back the dates they request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators import alerts, incidents, logs
from dayloom.plans.log_jobs import parse_logs_job
from dayloom.plans.rollback import rollback_days, seeded_store
from dayloom.schemas import ALERT_PAYLOADS
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable
from dayloom.sources.tables import read_table


def parsed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.parse_alerts(read_table(spark, data_dir, "alert_payloads", ALERT_PAYLOADS))


def route_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.route_alerts(parsed_alerts(spark, data_dir))


def group_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.group_alerts(route_alerts_job(spark, data_dir))


def rollback_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.rollback_requests(route_alerts_job(spark, data_dir))


def alert_counts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_counts_daily(parsed_alerts(spark, data_dir))


def incident_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert incident, with the errors that the task logs show while it lasts."""
    root = run_root(spark, "incidents")
    moments = SnapshotTable(spark, root, "moments").write(incidents.alert_moments(parsed_alerts(spark, data_dir)))
    found = SnapshotTable(spark, root, "incidents").write(incidents.alert_incidents(moments))
    errors = parse_logs_job(spark, data_dir).filter(logs.has_tag(logs.ERROR_TAG))
    return incidents.with_error_lines(found, errors)


def alert_rollback_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every requested date in ascending order, each on the previous result.

    The requested dates are one row per calendar day, so collecting them is bounded by
    the calendar, not by the alert volume.
    """
    store = seeded_store(spark, data_dir, "alert-rollback")
    dates = sorted(r.rollback_date for r in rollback_requests_job(spark, data_dir).collect())
    return rollback_days(store, dates, 1)
