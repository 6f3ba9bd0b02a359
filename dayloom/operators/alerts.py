"""Alert notifications: parse, route, group, and turn firing criticals into rollback requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.dates import utc_day
from dayloom.functions.records import is_json_object

ALERT_BODY_SCHEMA = (
    "status string, fingerprint string, receiver string, startsAt string, endsAt string, "
    "labels struct<alertname: string, severity: string, instance: string>"
)

# Routing: critical alerts go to the rollback automation, everything else to the team.
# The automation is not told about resolved alerts; the team hears about every one.
AUTOMATION_RECEIVER = "rollback-automation"
TEAM_RECEIVER = "rollback-team"
CRITICAL = "critical"
RESOLVED = "resolved"
FIRING = "firing"


def parse_alerts(payloads: DataFrame) -> DataFrame:
    """Alerts as rows: received_at, alertname, severity, status, fingerprint, instance.

    Bodies that are NULL or not a JSON object are skipped; strings are kept exactly.
    """
    body = F.from_json(F.col("body"), ALERT_BODY_SCHEMA)
    return (
        payloads.filter(is_json_object(F.col("body")))
        .select("received_at", body.alias("a"))
        .select(
            "received_at",
            F.col("a.labels.alertname").alias("alertname"),
            F.col("a.labels.severity").alias("severity"),
            F.col("a.status").alias("status"),
            F.col("a.fingerprint").alias("fingerprint"),
            F.col("a.labels.instance").alias("instance"),
        )
    )


def route_alerts(alerts: DataFrame) -> DataFrame:
    """One row per notification sent, with its receiver; repeats stay repeated."""
    receiver = F.when(F.col("severity") == F.lit(CRITICAL), F.lit(AUTOMATION_RECEIVER)).otherwise(
        F.lit(TEAM_RECEIVER)
    )
    routed = alerts.withColumn("receiver", receiver)
    notified = (F.col("receiver") == F.lit(TEAM_RECEIVER)) | ~F.coalesce(
        F.col("status") == F.lit(RESOLVED), F.lit(False)
    )
    return routed.filter(notified).select(
        "received_at", "alertname", "severity", "status", "fingerprint", "receiver"
    )


def group_alerts(routed: DataFrame) -> DataFrame:
    """One group per receiver and alert name: notifications, distinct alerts, time range."""
    return routed.groupBy("receiver", "alertname").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct("fingerprint").alias("alerts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def rollback_requests(routed: DataFrame) -> DataFrame:
    """Dates to roll back: firing alerts that reach the automation, by UTC day received."""
    return (
        routed.filter(
            (F.col("receiver") == F.lit(AUTOMATION_RECEIVER)) & (F.col("status") == F.lit(FIRING))
        )
        .groupBy(utc_day(F.col("received_at")).alias("rollback_date"))
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Deliveries and distinct alerts per UTC day, alert name, severity and status."""
    return alerts.groupBy(
        utc_day(F.col("received_at")).alias("day"), "alertname", "severity", "status"
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("fingerprint").alias("distinct_alerts"),
    )
