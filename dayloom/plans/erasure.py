"""Erase deleted customers from every table that holds them, and account for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators import erasure
from dayloom.session import run_root
from dayloom.sources.store import SnapshotTable
from dayloom.sources.tables import read_table


def erase_customers(
    raw: DataFrame, customers: DataFrame, backup: DataFrame, transactions: DataFrame, root: str
) -> DataFrame:
    """Write the four tables without the deleted customers below ``root``; return the account.

    Raw records, warehouse rows and backup rows of these customers go, so no rollback can
    restore them. Their transactions stay, without a customer. The given tables are left
    as they are: whoever keeps them has to drop them once the new ones are in use.
    """
    table = lambda name: SnapshotTable(raw.sparkSession, root, name)
    erased = table("erased_customers").write(erasure.deleted_customers(raw))
    table("raw_customers").write(erasure.without_customers(raw, erased, "id"))
    table("warehouse_customers").write(erasure.without_customers(customers, erased))
    table("customers_backup").write(erasure.without_customers(backup, erased))
    table("customer_transactions").write(erasure.without_identity(transactions, erased))
    return erasure.erasure_account(
        erased,
        raw_rows=raw.select("id"),
        warehouse_rows=customers.select("customer_id"),
        backup_rows=backup.select("customer_id"),
        transactions=transactions.select("customer_id"),
    )


def erase_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the customers whose current raw record says that they are deleted."""
    names = ("raw_customers", "warehouse_customers", "customers_backup", "customer_transactions")
    return erase_customers(*(read_table(spark, data_dir, n) for n in names), run_root(spark, "erasure"))
