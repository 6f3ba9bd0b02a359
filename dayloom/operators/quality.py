"""Data quality: column limits, key checks, profiles and the daily check log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.customers import money_fits
from dayloom.functions.dates import as_date, on_day, utc_day

# Warehouse column limits in characters (Unicode code points, nothing trimmed), in the
# order reasons are reported; money columns must fit DECIMAL(10,2) after rounding.
TEXT_LIMITS = [
    ("full_name", 255),
    ("email", 255),
    ("phone", 50),
    ("status", 50),
    ("tier_name", 50),
    ("customer_segment", 50),
]
MONEY_COLUMNS = ["original_value", "discounted_value"]


def limit_violations(columns: dict[str, Column]) -> Column:
    """Array of the names of the columns that break their limit; NULLs never fail."""
    checks = [
        F.when(F.length(columns[name]) > F.lit(n), F.lit(name)) for name, n in TEXT_LIMITS
    ] + [F.when(~money_fits(columns[name]), F.lit(name)) for name in MONEY_COLUMNS]
    return F.array_compact(F.array(*checks))


def enriched_limit_columns(enriched: DataFrame) -> dict[str, Column]:
    """The warehouse-shaped values of an enriched customer, before rounding."""
    cols = {name: F.col(name) for name, _ in TEXT_LIMITS}
    cols["original_value"] = F.col("value")
    cols["discounted_value"] = F.col("discounted_value")
    return cols


def with_limit_reasons(enriched: DataFrame) -> DataFrame:
    """Enriched customers with a ``reasons`` array (empty when every limit holds)."""
    return enriched.withColumn("reasons", limit_violations(enriched_limit_columns(enriched)))


def check_column_limits(enriched: DataFrame) -> DataFrame:
    """One row per id whose warehouse-shaped values break a limit, with the reasons."""
    return (
        with_limit_reasons(enriched)
        .filter(F.size("reasons") > 0)
        .select("id", "reasons")
    )


def within_limits(enriched: DataFrame) -> DataFrame:
    """Enriched customers that fit every warehouse column (one row per id, so no join)."""
    return enriched.filter(F.size(limit_violations(enriched_limit_columns(enriched))) == 0)


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts.

    A count per key, combined inside each map task first, so a hot key costs one row per
    task in the shuffle.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(null_key | (F.col("row_count") > 1))
    )


def duplicate_report(raw: DataFrame, key: str = "id") -> DataFrame:
    """Ids arriving in several rows: versions, distinct rows and emails, updated_at range."""
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.count_distinct("email").alias("distinct_emails"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values, from one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d_{c}"))
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n_{c}").cast("bigint").alias("null_count"),
            F.col(f"_d_{c}").cast("bigint").alias("distinct_count"),
        )
        for c in df.columns
    ]
    return stats.select(F.inline(F.array(*entries)))


def check_rows(check_date: Column, loaded: Column, null_emails: Column) -> Column:
    return F.inline(
        F.array(
            F.struct(
                check_date.alias("check_date"),
                F.lit("customer_count").alias("check_name"),
                (loaded > 0).alias("passed"),
                loaded.cast("bigint").alias("records_checked"),
            ),
            F.struct(
                check_date.alias("check_date"),
                F.lit("null_emails").alias("check_name"),
                (null_emails == 0).alias("passed"),
                null_emails.cast("bigint").alias("records_checked"),
            ),
        )
    )


def run_checks(customers: DataFrame, d, load_col: str = "load_date", email_col: str = "email") -> DataFrame:
    """The two checks of run date ``d``, from one global aggregate: always two rows.

    ``customer_count`` passes when any customer was loaded on ``d``; ``null_emails``
    records how many loaded customers lack an email and passes when none does.
    """
    day = as_date(d)
    stats = customers.filter(on_day(F.col(load_col), day)).agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col(email_col).isNull()).alias("null_emails"),
    )
    return stats.select(check_rows(F.lit(day), F.col("loaded"), F.col("null_emails")))


def check_history(customers: DataFrame, load_col: str = "load_date", email_col: str = "email") -> DataFrame:
    """The two checks for every UTC day on which at least one customer was loaded."""
    stats = (
        customers.filter(F.col(load_col).isNotNull())
        .groupBy(utc_day(F.col(load_col)).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(F.col(email_col).isNull()).alias("null_emails"),
        )
    )
    return stats.select(check_rows(F.col("day"), F.col("loaded"), F.col("null_emails")))
