"""Continuous cleaning of customers, file ingest, transaction loading and alert handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators import alerts, transactions
from dayloom.operators.customers import clean_customers, latest_versions
from dayloom.plans import ingest_jobs
from dayloom.plans.transaction_jobs import RUN_DAY
from dayloom.schemas import (
    ALERT_PAYLOADS,
    CUSTOMER_TRANSACTIONS,
    INCOMING_FILES,
    INGESTED_RECORDS,
    RAW_COLUMNS,
    RAW_CUSTOMERS,
    REJECTED_LINES,
)
from dayloom.session import new_run_id, run_root
from dayloom.sources import files
from dayloom.sources.buckets import BucketedTable
from dayloom.sources.store import PartitionedZone, SnapshotTable
from dayloom.streaming.common import BatchLedger, run_available, table_stream


def _run_batches(stream: DataFrame, checkpoint: str, handle) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


# Cleaned customers --------------------------------------------------------------------


def stream_clean_customers(raw: DataFrame, winners: BucketedTable, checkpoint: str) -> None:
    """Keep ``winners`` equal to the winning raw version of every id seen so far.

    Each batch's winners are merged with the stored ones by the same rule that cleaning
    uses, so batch boundaries and arrival order do not matter and a replayed batch changes
    nothing. Only the buckets of ids in the batch are rewritten. The stored rows are raw, because the rule compares raw values; the cleaned
    zone is ``clean_customers`` over them.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_versions(batch.filter(F.col("id").isNotNull()).select(*RAW_COLUMNS))
        winners.update(incoming.select("id"), lambda held: latest_versions(held.unionByName(incoming)))

    _run_batches(raw, checkpoint, merge)


def stream_clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_root(spark, "stream-clean")
    winners = BucketedTable(spark, root, "raw_winners", "id", RAW_CUSTOMERS)
    stream_clean_customers(table_stream(spark, data_dir, "raw_customers", RAW_CUSTOMERS), winners, f"{root}/checkpoint")
    return SnapshotTable(spark, root, "cleaned").write(clean_customers(winners.read()))


# File ingest --------------------------------------------------------------------------


def ingested_records(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, "ingested_records", "path", INGESTED_RECORDS)


def stream_ingest(file_versions: DataFrame, root: str, checkpoint: str) -> None:
    """Run the file ingest flow on each batch of newly found file versions.

    A version lands when it is newer than the landed version of its path; its path's
    records are then replaced by the new version's, and only buckets of such paths are
    rewritten. The raw landing zone keeps one file per path, partitioned by source, and only
    the sources a batch touches are rewritten.
    Replaying a finished batch finds nothing newer, so it changes nothing.
    """
    spark = file_versions.sparkSession
    records = ingested_records(spark, root)
    raw_zone = PartitionedZone(spark, root, "landed_files", "source_name")
    quarantine = BucketedTable(spark, root, "ingest_quarantine", "path", REJECTED_LINES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = files.latest_versions(files.picked_up(batch)).withColumn(
            "source_name", files.source_name(F.col("path"))
        )
        landed = raw_zone.read()
        if landed is not None:
            newer = candidates.join(
                landed.select("path", F.col("modified_at").alias("_landed_at")), "path", "left"
            ).filter(F.col("_landed_at").isNull() | (F.col("modified_at") > F.col("_landed_at"))).drop("_landed_at")
        else:
            newer = candidates
        newer = SnapshotTable(spark, root, "batch_versions").write(newer)
        if newer.isEmpty():
            return
        new_records, rejected = ingest_jobs.ingest_versions(newer.drop("source_name"))
        paths = newer.select("path")
        for table, rows in ((records, new_records), (quarantine, rejected)):
            table.update(paths, lambda held, rows=rows: held.join(paths, "path", "left_anti").unionByName(rows))
        # The landing zone decides what is new, so it comes last: a batch that stops before
        # this point is replayed in full.
        touched = [r.source_name for r in newer.select("source_name").distinct().collect()]
        if landed is not None:
            kept = landed.filter(F.col("source_name").isin(*touched)).join(newer.select("path"), "path", "left_anti")
            raw_zone.write_partitions(kept.unionByName(newer.select(*kept.columns)))
        else:
            raw_zone.write_partitions(newer.select("path", "modified_at", "length", "content", "source_name"))

    _run_batches(file_versions, checkpoint, handle)


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_root(spark, "stream-ingest")
    stream_ingest(table_stream(spark, data_dir, "incoming_files", INCOMING_FILES), root, f"{root}/checkpoint")
    return ingested_records(spark, root).read().select(*ingest_jobs.INGEST_COLUMNS)


# Transactions -------------------------------------------------------------------------


def stream_transactions(tx: DataFrame, root: str, checkpoint: str, lo, hi) -> BatchLedger:
    """Append arriving transactions to the daily partitioned table with dense ids.

    A batch's rows get the ids after those of all committed batches, are written to a
    folder of their own partitioned by day, and become part of the table when the ledger
    commits the folder. A replayed batch that was committed is skipped; one that was not
    is written again to a new folder, and the unfinished one is never read.
    """
    spark = tx.sparkSession
    ledger = BatchLedger(spark, root)
    quarantine = SnapshotTable(spark, root, "transactions_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        ok, rejected = transactions.split_loadable(batch)
        rejected = rejected.withColumn("batch_id", F.lit(batch_id).cast("long"))
        earlier = quarantine.read() if quarantine.exists() else spark.createDataFrame([], rejected.schema)
        quarantine.write(earlier.filter(F.col("batch_id") != batch_id).unionByName(rejected))
        folder = f"{root}/batches/batch={batch_id:08d}-{new_run_id()}"
        table = transactions.partition_transactions(spark, ok, lo, hi, start_id=ledger.rows_before() + 1)
        table.write.mode("errorifexists").partitionBy("partition").parquet(folder)
        rows = spark.read.parquet(folder).count()
        ledger.commit(batch_id, rows, folder)

    _run_batches(tx, checkpoint, handle)
    return ledger


def stream_transaction_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_root(spark, "stream-transactions")
    lo, hi = transactions.managed_range(RUN_DAY)
    ledger = stream_transactions(
        table_stream(spark, data_dir, "customer_transactions", CUSTOMER_TRANSACTIONS), root, f"{root}/checkpoint", lo, hi
    )
    return committed_transactions(spark, root, ledger)


def committed_transactions(spark: SparkSession, root: str, ledger: BatchLedger) -> DataFrame:
    """The partitioned table: the folders of every committed batch, read as one table."""
    folders = ledger.folders()
    if not folders:
        return spark.createDataFrame([], "transaction_id bigint")
    table = spark.read.option("basePath", f"{root}/batches").parquet(*folders).drop("batch")
    return transactions.read_back(table)


# Alerts -------------------------------------------------------------------------------


def stream_rollback_requests(payloads: DataFrame, results: SnapshotTable, checkpoint: str) -> None:
    """Emit rollback requests as alerts arrive: per requested date, the requesting alerts.

    The per-date counts live in the checkpointed state store; every batch replaces the
    dates it touched in ``results``.
    """
    spark = payloads.sparkSession
    requests = alerts.rollback_requests(alerts.route_alerts(alerts.parse_alerts(payloads)))

    def merge(updated: DataFrame, batch_id: int) -> None:
        current = results.read() if results.exists() else spark.createDataFrame([], updated.schema)
        kept = current.join(updated.select("rollback_date"), "rollback_date", "left_anti")
        results.write(kept.unionByName(updated))

    query = (
        requests.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def stream_alert_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_root(spark, "stream-alerts")
    results = SnapshotTable(spark, root, "rollback_requests")
    stream_rollback_requests(table_stream(spark, data_dir, "alert_payloads", ALERT_PAYLOADS), results, f"{root}/checkpoint")
    if not results.exists():
        return spark.createDataFrame([], "rollback_date date, alerts bigint")
    return results.read().select("rollback_date", F.col("alerts").cast("bigint"))
