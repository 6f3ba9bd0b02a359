"""What held at a moment: the latest state before it, and how much had happened until then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histories are cut into hours, so that a key of any size is spread over many groups.
CHUNK_SECONDS = 3600


def _chunk(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(CHUNK_SECONDS))


def with_state_at(events: DataFrame, time: str, states: DataFrame, since: str, key: str) -> DataFrame:
    """``events`` with the columns of their key's latest state at or before ``time``.

    ``states`` has ``key``, ``since`` (unique per key) and any other columns. Every event
    is kept once; the added columns are NULL where its key or time is, or no state is that old.

    An event meets only the states of its own hour and the last one before that hour. These
    are gathered from one row per key and hour, so no range join is needed, and the join
    back to the events has one match each: adaptive execution can split a key with many events.
    """
    added = [since, *(c for c in states.columns if c not in (key, since))]
    state = F.struct(*added)
    changes = states.groupBy(key, _chunk(F.col(since)).alias("_chunk")).agg(
        F.collect_list(state).alias("_states"), F.max(state).alias("_last")
    )
    wanted = events.select(key, _chunk(F.col(time)).alias("_chunk")).dropna().distinct()
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.withColumn("_wanted", F.lit(False)).unionByName(wanted.withColumn("_wanted", F.lit(True)), True)
    known = (
        hours.groupBy(key, "_chunk")
        .agg(F.max("_wanted").alias("_wanted"), F.max("_last").alias("_last"), F.flatten(F.collect_list("_states")).alias("_states"))
        .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
        .filter("_wanted")
        .select(key, "_chunk", F.concat(F.array_compact(F.array("_before")), "_states").alias("_known"))
    )
    joined = events.withColumn("_chunk", _chunk(F.col(time))).join(known, [key, "_chunk"], "left")
    latest = F.array_max(F.filter("_known", lambda s: s[since] <= F.col(time)))
    return joined.withColumn("_state", latest).select(*events.columns, *(F.col("_state")[c].alias(c) for c in added))


def counts_before(times: DataFrame, points: DataFrame) -> DataFrame:
    """(at, before) for each distinct ``at`` of ``points``: the rows of ``times`` with a smaller ``at``.

    Rows are counted per time first, then summed within each hour, and last over the hours,
    of which there is one row each.
    """
    counted = times.groupBy("at").agg(F.count("*").alias("n")).withColumn("_point", F.lit(False))
    asked = points.select("at").distinct().select("at", F.lit(0).cast("long").alias("n"), F.lit(True).alias("_point"))
    both = counted.unionByName(asked).groupBy("at").agg(F.sum("n").alias("n"), F.max("_point").alias("_point"))
    both = both.withColumn("_chunk", _chunk(F.col("at")))
    so_far = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = both.groupBy("_chunk").agg(F.sum("n").alias("n")).select("_chunk", so_far(Window.orderBy("_chunk")).alias("_carried"))
    within = both.withColumn("_inner", so_far(Window.partitionBy("_chunk").orderBy("at"))).filter("_point")
    return within.join(hours, "_chunk").select("at", (F.col("_carried") + F.col("_inner")).alias("before"))
