"""Alert incidents: from the first firing notification to the one that resolves it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.alerts import CRITICAL, FIRING, RESOLVED
from dayloom.operators.as_of import counts_before, with_state_at
from dayloom.operators.metrics import with_previous

# Notifications of one alert are put in order a day at a time.
CHUNK_SECONDS = 86400
# The last microsecond a timestamp can hold stands for the end of an unresolved incident.
LAST_MICROSECOND = 2**63 - 1


def alert_moments(alerts: DataFrame) -> DataFrame:
    """One row per alert and receipt time, telling whether it opens or closes an incident.

    An alert is a pair of ``alertname`` and ``instance``; NULL equals NULL. Only the exact
    statuses ``firing`` and ``resolved`` count, firing first where both come at once.
    """
    firing, resolved = F.col("status") == FIRING, F.col("status") == RESOLVED
    told = alerts.filter((firing | resolved) & F.col("received_at").isNotNull())
    moments = told.groupBy(F.struct("alertname", "instance").alias("alert"), F.col("received_at").alias("at")).agg(
        F.count_if(firing).alias("firing"),
        (F.count_if(firing & (F.col("severity") == CRITICAL)) > 0).alias("critical"),
        (F.count_if(resolved) > 0).alias("value"),
    )
    # After a moment the incident is over if it told of a resolution, and open otherwise.
    was_open = F.coalesce(~F.col("prev_value"), F.lit(False))
    return with_previous(moments, ["alert"], "at", CHUNK_SECONDS).select(
        "alert",
        "at",
        "firing",
        "critical",
        (~was_open & (F.col("firing") > 0)).alias("opens"),
        (F.col("value") & (was_open | (F.col("firing") > 0))).alias("closes"),
    )


def alert_incidents(moments: DataFrame) -> DataFrame:
    """One row per incident: its span, firing notifications, and whether any asked for a rollback."""
    opened = moments.filter("opens").select("alert", F.col("at").alias("opened_at"))
    placed = with_state_at(moments.filter("firing > 0 OR closes"), "at", opened, "opened_at", "alert")
    return (
        placed.groupBy("alert", "opened_at")
        .agg(
            F.min(F.when(F.col("closes"), F.col("at"))).alias("resolved_at"),
            F.sum("firing").alias("firing_notifications"),
            F.max("critical").alias("rollback_requested"),
        )
        .select("alert.*", "opened_at", "resolved_at", "firing_notifications", "rollback_requested")
    )


def with_error_lines(incidents: DataFrame, errors: DataFrame) -> DataFrame:
    """``incidents`` with the number of ``errors`` whose ``event_time`` lies in their span.

    The number is the difference of two running counts, so an incident is never joined to
    the lines that it covers.
    """
    ends = incidents.withColumn("_end", F.coalesce("resolved_at", F.timestamp_micros(F.lit(LAST_MICROSECOND))))
    points = ends.select(F.explode(F.array("opened_at", "_end")).alias("at"))
    counts = counts_before(errors.select(F.col("event_time").alias("at")), points)
    first = counts.select(F.col("at").alias("opened_at"), F.col("before").alias("_first"))
    last = counts.select(F.col("at").alias("_end"), F.col("before").alias("_last"))
    return ends.join(first, "opened_at").join(last, "_end").select(
        *incidents.columns, (F.col("_last") - F.col("_first")).alias("error_lines")
    )
