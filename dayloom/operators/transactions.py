"""Card transactions: daily partitions with surrogate ids, and spend reports.

A single customer can hold a large share of all transactions, so every report that joins
transactions to customers aggregates the transactions first (per customer, or per
customer and day) and joins the much smaller result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.customers import money_fits, to_money
from dayloom.functions.dates import as_date, utc_day
from dayloom.operators.as_of import with_state_at
from dayloom.session import run_root

CATEGORY_LIMIT = 100
# Bits of monotonically_increasing_id that number the rows of one partition.
PLACE_BITS = 33
DEFAULT_PARTITION = "default"
TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "category", "partition"]


def rejection_reason(df: DataFrame) -> Column:
    """Why a transaction cannot be loaded, or NULL when it can."""
    return (
        F.when(F.col("transaction_date").isNull(), F.lit("transaction_date is NULL"))
        .when(~money_fits(F.col("amount")), F.lit("amount does not fit decimal(10,2)"))
        .when(F.length("category") > CATEGORY_LIMIT, F.lit("category longer than 100 characters"))
    )


def split_loadable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows with a ``reason``)."""
    checked = df.withColumn("reason", rejection_reason(df))
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def partition_default(day: Column, lo, hi) -> Column:
    """``yyyy-MM-dd`` for a managed day in ``[lo, hi]``, else the default partition."""
    return F.when(
        day.between(F.lit(as_date(lo)), F.lit(as_date(hi))), F.date_format(day, "yyyy-MM-dd")
    ).otherwise(F.lit(DEFAULT_PARTITION))


def assign_ids(spark: SparkSession, df: DataFrame, order: str = "transaction_date", start: int = 1,
               tie_break: tuple[str, ...] = ("customer_id", "amount", "category")) -> DataFrame:
    """Ids ``start .. start + n - 1`` increasing with ``order``; ties by ``tie_break``.

    The rows are stored in time order, split into ranges of about equal size, with the
    range and the place in it. Equal rows are split too, so any number of them may share
    one time. A row's id is its place after all rows of earlier ranges; only the size of
    each range is gathered to find these.
    """
    keys = [order, *tie_break, "_any"]
    folder = f"{run_root(spark, 'numbered')}/rows"
    (
        df.withColumn("_any", F.rand(seed=0))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("_any")
        .withColumn("_place", F.monotonically_increasing_id())
        .write.parquet(folder)
    )
    # The upper bits of the generated number are the range, the lower ones the place in it.
    placed = spark.read.parquet(folder).withColumn("_range", F.shiftright("_place", PLACE_BITS))
    before, offsets = start, []
    for r in placed.groupBy("_range").count().orderBy("_range").collect():
        offsets.append((r["_range"], before))
        before += r["count"]
    first_ids = spark.createDataFrame(offsets, "_range long, _first long")
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (
        placed.join(F.broadcast(first_ids), "_range")
        .withColumn("transaction_id", F.col("_first") + place)
        .drop("_range", "_first", "_place")
    )


def shaped_transactions(df: DataFrame, lo, hi) -> DataFrame:
    """Loadable transactions in cents with their daily (or default) partition."""
    return df.select(
        "customer_id",
        to_money(F.col("amount")).alias("amount"),
        "transaction_date",
        "category",
        partition_default(utc_day(F.col("transaction_date")), lo, hi).alias("partition"),
    )


def partition_transactions(spark: SparkSession, df: DataFrame, lo, hi, start_id: int = 1) -> DataFrame:
    """Loadable transactions with ids, cents and their daily (or default) partition."""
    return assign_ids(spark, shaped_transactions(df, lo, hi), start=start_id).select(*TRANSACTION_COLUMNS)


def partition_calendar(spark: SparkSession, partitioned: DataFrame, lo, hi) -> DataFrame:
    """Every managed day from ``lo`` to ``hi`` plus the default partition, with row counts."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(lo)), F.lit(as_date(hi)))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("partition"))
    calendar = days.unionByName(spark.range(1).select(F.lit(DEFAULT_PARTITION).alias("partition")))
    counts = partitioned.groupBy("partition").agg(F.count(F.lit(1)).alias("row_count"))
    return calendar.join(counts, "partition", "left").select(
        "partition", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def spend_summary(tx: DataFrame) -> DataFrame:
    """Per customer: transactions, total, refunds and first and last transaction time."""
    return tx.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0.0)).alias("refund_amount"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )


def top_customers(summary: DataFrame, enriched: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest total, ranked, with their display names.

    The top ``k`` is taken first (a bounded result), then broadcast to look up names.
    """
    top = (
        summary.filter(F.col("total_amount").isNotNull())
        .orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "total_amount")
    )
    names = enriched.select(F.col("id").alias("customer_id"), "full_name").join(
        F.broadcast(top.select("customer_id")), "customer_id"
    )
    ranked = top.join(names, "customer_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()))
    return ranked.select(rank.cast("int").alias("rank"), "customer_id", "total_amount", "full_name")


def by_segment_daily(tx: DataFrame, enriched: DataFrame) -> DataFrame:
    """Daily transactions, amounts and customers per customer segment and tier.

    Transactions are summed per (day, customer) before the join, so each customer joins
    with at most one row per day however many transactions it has.
    """
    per_customer = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy(utc_day(F.col("transaction_date")).alias("day"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    segments = enriched.select(F.col("id").alias("customer_id"), "customer_segment", "tier_name")
    joined = per_customer.join(segments, "customer_id", "left")
    return joined.groupBy("day", "customer_segment", "tier_name").agg(
        F.sum("n").alias("transactions"),
        F.sum("amount").alias("amount_total"),
        F.count("customer_id").alias("customers"),
    )


def category_rolling(tx: DataFrame, days: int = 7) -> DataFrame:
    """Daily amount per category and its sum over the last ``days`` calendar days."""
    daily = (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy("category", utc_day(F.col("transaction_date")).alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("day_amount"))
    )
    w = Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7d_amount", F.sum("day_amount").over(w))


def approx_distinct_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per day (HyperLogLog++, relative error ``rsd``)."""
    return (
        tx.filter(F.col("transaction_date").isNotNull())
        .groupBy(utc_day(F.col("transaction_date")).alias("day"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the amount per category."""
    amounts = tx.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
    return amounts.groupBy("category").agg(
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_p")
    ).select("category", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def orphans(tx: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per customer id unknown to the cleaned customers: transactions, total, time range."""
    per_customer = tx.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_total"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )
    known = cleaned.select(F.col("id").alias("customer_id"))
    return per_customer.join(known, "customer_id", "left_anti")


def managed_range(d, premake: int = 7, first=dt.date(2026, 1, 1)) -> tuple[dt.date, dt.date]:
    """The managed days: from ``first`` to ``premake`` days after the run date."""
    return as_date(first), as_date(d) + dt.timedelta(days=premake)


def read_back(table: DataFrame) -> DataFrame:
    """A stored partitioned table in its declared columns.

    Spark reads partition values as dates when all of them look like dates; ``partition``
    is text whether or not the default partition has rows.
    """
    return table.withColumn("partition", F.col("partition").cast("string")).select(*TRANSACTION_COLUMNS)


def transaction_facts(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction with the status, segment and tier that its customer had at that moment.

    These are NULL for unknown customers and for transactions before a customer's first
    state. ``history`` has one row per state, each valid until the next begins.
    """
    states = history.select(F.col("id").alias("customer_id"), "valid_from", "status", "customer_segment", "tier_name")
    return with_state_at(transactions, "transaction_date", states, "valid_from", "customer_id").select(
        "customer_id", "amount", "transaction_date", "category", "status", "customer_segment", "tier_name", "valid_from"
    )


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Per week of first transaction: how many of its customers are active in each later week.

    A customer is reduced to the set of weeks they were active in, combined in every map
    task, so the number of their transactions does not matter. Weeks start on Monday.
    """
    week = F.to_date(F.date_trunc("week", "transaction_date"))
    active = transactions.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    weeks = active.groupBy("customer_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = (
        weeks.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", later)
        .agg(F.count("*").alias("active_customers"))
    )
    # All customers of a cohort are active in its first week.
    whole = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_customers", whole).select(
        "cohort_week",
        "weeks_later",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )
