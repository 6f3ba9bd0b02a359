"""Transaction jobs: the daily partitioned table and the spend reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators import transactions
from dayloom.plans.customer_etl import cleaned, customer_history_job, enriched
from dayloom.schemas import CUSTOMER_TRANSACTIONS
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable
from dayloom.sources.tables import read_table

RUN_DAY = dt.date(2026, 3, 31)


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions", CUSTOMER_TRANSACTIONS)


def loaded_transactions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the daily partitioned table (and the quarantine) and return the table."""
    root = root or run_root(spark, "transactions")
    lo, hi = transactions.managed_range(RUN_DAY)
    ok, rejected = transactions.split_loadable(customer_transactions(spark, data_dir))
    SnapshotTable(spark, root, "transactions_quarantine").write(rejected)
    table = transactions.partition_transactions(spark, ok, lo, hi)
    return transactions.read_back(
        SnapshotTable(spark, root, "transactions").write(table, partition_by=["partition"])
    )


def create_transaction_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_transactions(spark, data_dir)


def partition_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = transactions.managed_range(RUN_DAY)
    ok, _ = transactions.split_loadable(customer_transactions(spark, data_dir))
    return transactions.partition_calendar(spark, transactions.shaped_transactions(ok, lo, hi), lo, hi)


def transactions_by_segment_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.by_segment_daily(customer_transactions(spark, data_dir), enriched(spark, data_dir))


def customer_spend_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.spend_summary(customer_transactions(spark, data_dir))


def top_customers_by_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = transactions.spend_summary(customer_transactions(spark, data_dir))
    return transactions.top_customers(summary, enriched(spark, data_dir), 100)


def category_rolling_7d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.category_rolling(customer_transactions(spark, data_dir))


def approx_distinct_customers_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.approx_distinct_customers(customer_transactions(spark, data_dir))


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.amount_quantiles(customer_transactions(spark, data_dir))


def orphan_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.orphans(customer_transactions(spark, data_dir), cleaned(spark, data_dir))


def build_transaction_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: transactions with what their customer was at that moment."""
    facts = transactions.transaction_facts(customer_transactions(spark, data_dir), customer_history_job(spark, data_dir))
    return SnapshotTable(spark, run_root(spark, "transaction-facts"), "transaction_facts").write(facts)


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting week still make transactions in later weeks."""
    return transactions.customer_retention(customer_transactions(spark, data_dir))
