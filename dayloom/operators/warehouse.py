"""Warehouse tables: shape enriched customers, upsert them, and maintain daily metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.customers import to_money
from dayloom.functions.dates import as_date, midnight, ts_lit
from dayloom.schemas import METRIC_COLUMNS, METRIC_KEYS, METRIC_TOTAL, PERCENT, WAREHOUSE_COLUMNS

# Columns an upsert takes from the incoming row; created_at stays the stored one.
UPSERT_COLUMNS = [
    "full_name",
    "email",
    "phone",
    "status",
    "tier_name",
    "customer_segment",
    "original_value",
    "discounted_value",
    "updated_at",
]
# Columns compared when classifying an incoming customer as changed.
COMPARED_COLUMNS = UPSERT_COLUMNS


def to_warehouse_schema(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched customers as warehouse rows, without ``load_date``; money to DECIMAL(10,2)."""
    return enriched.select(
        F.col("id").alias("customer_id"),
        "full_name",
        "email",
        "phone",
        "status",
        "tier_name",
        "customer_segment",
        to_money(F.col("value")).alias("original_value"),
        to_money(F.col("discounted_value")).alias("discounted_value"),
        "created_at",
        "updated_at",
        *keep,
    )


def stamp_load(df: DataFrame, load_ts) -> DataFrame:
    """Set ``load_date`` to the load's timestamp."""
    return df.withColumn("load_date", ts_lit(load_ts))


def upsert_customers(target: DataFrame, source: DataFrame, load_ts) -> DataFrame:
    """Merge ``source`` (one row per customer_id) into ``target``.

    New ids are inserted; a known id takes every upserted column from the source, NULLs
    included, and ``load_date = load_ts``, but keeps its stored ``created_at``. There is
    no freshness guard: an older source row still overwrites. Target-only ids stay as
    they are. One full outer join on the key; each side appears at most once per key.
    """
    s = source.select(
        "customer_id", *UPSERT_COLUMNS, "created_at", F.lit(True).alias("_in_source")
    )
    t = target.select(*WAREHOUSE_COLUMNS, F.lit(True).alias("_in_target"))
    j = t.alias("t").join(s.alias("s"), on="customer_id", how="full_outer")
    from_source = F.col("s._in_source").isNotNull()
    in_target = F.col("t._in_target").isNotNull()
    cols = [F.col("customer_id")]
    for c in WAREHOUSE_COLUMNS[1:]:
        if c == "created_at":
            cols.append(F.when(in_target, F.col("t.created_at")).otherwise(F.col("s.created_at")).alias(c))
        elif c == "load_date":
            cols.append(F.when(from_source, ts_lit(load_ts)).otherwise(F.col("t.load_date")).alias(c))
        else:
            cols.append(F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*cols)


def diff_customers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Classify each source customer against the target: insert, update or unchanged."""
    t = target.select("customer_id", *[F.col(c).alias(f"_t_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_known"))
    j = source.select("customer_id", *COMPARED_COLUMNS).join(t, "customer_id", "left")
    same = F.lit(True)
    for c in COMPARED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    change = (
        F.when(F.col("_known").isNull(), F.lit("insert"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.select("customer_id", change.alias("change"))


def segment_transitions(target: DataFrame, source: DataFrame) -> DataFrame:
    """How an upsert would move known customers between segments and tiers."""
    t = target.select(
        "customer_id",
        F.col("customer_segment").alias("from_segment"),
        F.col("tier_name").alias("from_tier"),
    )
    s = source.select(
        "customer_id",
        F.col("customer_segment").alias("to_segment"),
        F.col("tier_name").alias("to_tier"),
    )
    return (
        s.join(t, "customer_id", "inner")
        .groupBy("from_segment", "to_segment", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def recently_updated(customers: DataFrame, d, days: int = 1) -> DataFrame:
    """Rows with ``updated_at`` at or after ``d - days`` 00:00 UTC, with no upper bound."""
    return customers.filter(F.col("updated_at") >= midnight(as_date(d) - dt.timedelta(days=days)))


def metrics_snapshot(customers: DataFrame, d) -> DataFrame:
    """The metrics of run date ``d`` over customers updated since the previous day.

    Per segment and tier (NULLs form groups): customers, total discounted value, and the
    mean discount in percent over rows with both values and a non-zero original value,
    computed in decimal arithmetic and rounded half up to 2 places.
    """
    day = as_date(d)
    return summarize_metrics(recently_updated(customers, day).withColumn("metric_date", F.lit(day)))


def summarize_metrics(rows: DataFrame) -> DataFrame:
    """Metric rows per ``metric_date``, segment and tier of warehouse-shaped customers."""
    ov, dv = F.col("original_value"), F.col("discounted_value")
    percent = F.when(
        ov.isNotNull() & dv.isNotNull() & (ov != 0), (ov - dv) * F.lit(100) / ov
    )
    return (
        rows.groupBy(
            "metric_date", F.col("customer_segment").alias("segment"), F.col("tier_name").alias("tier")
        )
        .agg(
            F.count(F.lit(1)).cast("int").alias("customer_count"),
            F.sum(dv).cast(METRIC_TOTAL).alias("total_value"),
            F.round(F.avg(percent), 2).cast(PERCENT).alias("avg_discount"),
        )
        .select(*METRIC_COLUMNS)
    )


def upsert_metrics(target: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows, plus target rows whose key has no snapshot row (keys null-safe).

    A snapshot holds one row per segment and tier of one date (at most a dozen rows),
    so it is broadcast; the target is never shuffled.
    """
    cond = None
    for k in METRIC_KEYS:
        c = target[k].eqNullSafe(snapshot[k])
        cond = c if cond is None else cond & c
    kept = target.join(F.broadcast(snapshot), cond, "left_anti")
    return snapshot.select(*METRIC_COLUMNS).unionByName(kept.select(*METRIC_COLUMNS))
