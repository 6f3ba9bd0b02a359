"""Comparing what the sources say about a customer, and when they said it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.customers import normalize_phone, normalize_status, validate_email
from dayloom.operators.customers import VERSION_ORDER
from dayloom.operators.history import STATE_COLUMNS

# Where customer records come from; of equal records the first source's is taken.
SOURCES = ("database", "api", "files")
# The daily load of a run date starts at this hour (UTC).
LOAD_HOUR = 2


def reconcile_sources(merged: DataFrame, sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """Per customer id: the sources that hold it, the newest one, and the columns they differ in.

    ``merged`` has the raw columns and ``source_name``. One aggregate keeps each source's
    winning record of an id, combined in every map task. Columns are compared as cleaned;
    NULL equals NULL and NaN equals NaN.
    """
    record = F.struct(*VERSION_ORDER)
    winners = merged.filter(F.col("id").isNotNull() & F.col("source_name").isin(*sources)).groupBy("id").agg(
        *(F.max(F.when(F.col("source_name") == s, record)).alias(s) for s in sources)
    )
    newest = winners.withColumn("_newest", F.greatest(*sources))
    source = reduce(lambda when, s: when.when(F.col(s) == F.col("_newest"), s), sources[1:], F.when(F.col(sources[0]) == F.col("_newest"), sources[0]))
    held = F.array_compact(F.array(*(F.when(F.col(s).isNotNull(), F.struct(F.lit(s).alias("source"), F.col(s).alias("r"))) for s in sources)))
    cleaned = {
        "name": lambda r: r["name"],
        "email": lambda r: validate_email(r["email"]),
        "phone": lambda r: normalize_phone(r["phone"]),
        "status": lambda r: normalize_status(r["status"]),
        "value": lambda r: r["value"],
    }
    differs = lambda c: F.size(F.array_distinct(F.transform("_held", lambda h: cleaned[c](h["r"])))) > 1
    return newest.withColumn("_held", held).select(
        "id",
        F.col("_held.source").alias("sources"),
        source.alias("newest_source"),
        F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in STATE_COLUMNS))).alias("differing_columns"),
    )


def run_date_of(updated_at: Column) -> Column:
    """The run date whose load takes a record: the next midnight, or its own if at midnight."""
    return F.date_add(F.to_date(updated_at - F.expr("INTERVAL 1 MICROSECOND")), 1)


def came_late(updated_at: Column, arrived_at: Column) -> Column:
    """Whether a record arrived after the load of its run date had begun."""
    loaded_at = F.to_timestamp(run_date_of(updated_at)) + F.make_dt_interval(hours=F.lit(LOAD_HOUR))
    return F.coalesce(arrived_at > loaded_at, F.lit(False))


def missed_changes(arrivals: DataFrame) -> DataFrame:
    """Per run date whose load ran before some of its changes had arrived: how many, and the last arrival.

    ``arrivals`` has (id, updated_at, arrived_at) of records. A change is an id's
    ``updated_at``; it belongs to the load of the next midnight (its own, if at midnight) and
    has arrived with the first record that tells it.
    """
    known = arrivals.filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    changes = known.groupBy("id", "updated_at").agg(F.min("arrived_at").alias("arrived_at"))
    missed = changes.filter(came_late(F.col("updated_at"), F.col("arrived_at"))).withColumn(
        "run_date", run_date_of(F.col("updated_at"))
    )
    # Customers first, so that one run date's changes are combined before they meet.
    per_customer = missed.groupBy("run_date", "id").agg(F.count("*").alias("changes"), F.max("arrived_at").alias("last"))
    return per_customer.groupBy("run_date").agg(
        F.sum("changes").alias("missed_changes"), F.count("*").alias("customers"), F.max("last").alias("last_arrival")
    )
