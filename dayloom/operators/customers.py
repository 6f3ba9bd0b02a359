"""Customer ETL: clean raw records, enrich them with tiers, aggregate daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.customers import (
    apply_discount,
    display_name,
    normalize_phone,
    normalize_status,
    segment_value,
    validate_email,
)
from dayloom.schemas import RAW_COLUMNS

# Which version of a customer wins, most important first. Every column takes part, so the
# choice is deterministic; rows equal in all of them are exact repeats. Within a struct,
# NULL sorts lowest and NaN highest, which is the order the rule asks for.
VERSION_ORDER = ["updated_at", "created_at", "value", "email", "phone", "name", "status"]

# The tier dimension: tier_id, tier_name, discount rate.
TIERS = [(1, "premium", 0.2), (2, "standard", 0.1), (3, "basic", 0.0)]
TIER_SCHEMA = T.StructType(
    [
        T.StructField("tier_id", T.IntegerType()),
        T.StructField("tier_name", T.StringType()),
        T.StructField("discount", T.DoubleType()),
    ]
)

ENRICHED_COLUMNS = RAW_COLUMNS + [
    "tier_id",
    "tier_name",
    "discount",
    "discounted_value",
    "customer_segment",
    "full_name",
]


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL."""
    return df.na.drop(how="any", subset=keys)


def latest_versions(df: DataFrame, key: str | list[str] = "id", order: list[str] = VERSION_ORDER) -> DataFrame:
    """One row per ``key`` (a column or several): the greatest under ``order``.

    A single ``max(struct(...))`` aggregate: Spark combines each key's rows inside every map
    task before the shuffle, so a customer with millions of versions sends one row per task,
    never its whole history to one place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_v")
    return df.groupBy(*keys).agg(F.max(packed).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)


def clean_customers(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Drop NULL ids, keep each id's winning version, then clean email, phone and status.

    With ``per`` columns, one winner is kept per id and value of those columns, which are
    carried to the output.
    """
    winners = latest_versions(drop_null_keys(raw.select(*RAW_COLUMNS, *per), ["id"]), ["id", *per])
    return winners.select(
        "id",
        "name",
        validate_email(F.col("email")).alias("email"),
        normalize_phone(F.col("phone")).alias("phone"),
        "created_at",
        "updated_at",
        normalize_status(F.col("status")).alias("status"),
        "value",
        *per,
    )


def tier_table(spark: SparkSession, rows=TIERS) -> DataFrame:
    """The tier dimension as a small local relation."""
    return spark.createDataFrame(rows, TIER_SCHEMA)


def join_tiers(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Left join on ``id % 3 + 1 = tier_id``; ``%`` keeps the sign, so some ids get no tier.

    The tier table has three rows, so it is always broadcast.
    """
    key = (F.col("id") % F.lit(3) + F.lit(1)).cast("int")
    return df.join(F.broadcast(tiers), key == tiers["tier_id"], "left")


def enrich_customers(clean: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tier, discounted value, value segment and display name for each cleaned customer."""
    joined = join_tiers(clean, tiers)
    carried = [clean[c] for c in clean.columns if c not in RAW_COLUMNS]
    return joined.select(
        *[clean[c] for c in RAW_COLUMNS],
        tiers["tier_id"],
        tiers["tier_name"],
        tiers["discount"],
        apply_discount(clean["value"], tiers["discount"]).alias("discounted_value"),
        segment_value(clean["value"]).alias("customer_segment"),
        display_name(clean["name"], clean["id"]).alias("full_name"),
        *carried,
    )


def daily_metrics(enriched: DataFrame) -> DataFrame:
    """Per creation day, segment and tier: customers, discounted value, mean discount.

    NULL keys form their own groups; ``avg_discount`` is a fraction.
    """
    return enriched.groupBy(
        F.date_format("created_at", "yyyy-MM-dd").alias("metric_date"),
        "customer_segment",
        "tier_name",
    ).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("discounted_value").alias("total_value"),
        F.avg("discount").alias("avg_discount"),
    )


def add_rolling(daily: DataFrame, n: int = 7, calendar: bool = False) -> DataFrame:
    """Rolling sum of ``total_value`` and mean of ``avg_discount`` per segment and tier.

    By default the frame is this row and the ``n - 1`` rows before it, in date order with
    the NULL date first. With ``calendar=True`` it is the days from ``n - 1`` days before
    this row's date to that date. The window runs after the daily aggregate, so it sorts
    one row per day and group, never the customers themselves.
    """
    by = Window.partitionBy("customer_segment", "tier_name")
    if calendar:
        day = F.unix_date(F.to_date("metric_date"))
        frame = by.orderBy(day.asc_nulls_first()).rangeBetween(-(n - 1), 0)
    else:
        frame = by.orderBy(F.col("metric_date").asc_nulls_first()).rowsBetween(-(n - 1), 0)
    return daily.select(
        "metric_date",
        "customer_segment",
        "tier_name",
        "customer_count",
        "total_value",
        "avg_discount",
        F.sum("total_value").over(frame).alias("rolling_7d_value"),
        F.avg("avg_discount").over(frame).alias("rolling_7d_avg_discount"),
    )


def aggregate_customers(enriched: DataFrame, calendar: bool = False) -> DataFrame:
    """Daily metrics with their 7-row (or 7-day) rolling sums and means."""
    return add_rolling(daily_metrics(enriched), 7, calendar)
