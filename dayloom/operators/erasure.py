"""Erasing customers who asked for it, in every table that a rollback could restore them from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.customers import drop_null_keys, latest_versions
from dayloom.schemas import RAW_COLUMNS

DELETED = "deleted"


def deleted_customers(raw: DataFrame) -> DataFrame:
    """(customer_id) of those whose current record, the one that cleaning keeps, is deleted."""
    current = latest_versions(drop_null_keys(raw.select(*RAW_COLUMNS), ["id"]))
    return current.filter(F.col("status") == DELETED).select(F.col("id").alias("customer_id"))


def without_customers(table: DataFrame, erased: DataFrame, key: str = "customer_id") -> DataFrame:
    """The rows of ``table`` of all other customers, unchanged; rows without an id stay."""
    return table.join(erased.select(F.col("customer_id").alias(key)), key, "left_anti").select(*table.columns)


def without_identity(table: DataFrame, erased: DataFrame, key: str = "customer_id") -> DataFrame:
    """All rows of ``table``, with a NULL ``key`` where it names an erased customer."""
    marked = table.join(erased.select(F.col("customer_id").alias(key), F.lit(True).alias("_erased")), key, "left")
    kept = F.when(F.col("_erased").isNull(), F.col(key)).alias(key)
    return marked.select(*(kept if c == key else c for c in table.columns))


def erasure_account(erased: DataFrame, **tables: DataFrame) -> DataFrame:
    """Per erased customer, how many rows of each table named their id.

    Each of ``tables`` has one id column and is counted per id before it is joined.
    """
    account = erased
    for name, ids in tables.items():
        counts = ids.toDF("customer_id").groupBy("customer_id").agg(F.count("*").alias(name))
        account = account.join(counts, "customer_id", "left")
    return account.fillna(0, list(tables))
