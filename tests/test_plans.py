"""Plan shape: filters and projections reach the Parquet scan, joins are the intended kind."""

from dayloom.plans import customer_etl, ingest_jobs, log_jobs, transaction_jobs, warehouse
from dayloom.operators import transactions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_extract_pushes_the_time_range_into_the_scan(spark, sf001):
    df = ingest_jobs.extract_interval(customer_etl.raw_customers(spark, sf001), ingest_jobs.EXTRACT_DAY)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    df = transactions.spend_summary(transaction_jobs.customer_transactions(spark, sf001)).select("customer_id", "transactions")
    plan = plan_of(df)
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_tier_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(customer_etl.enriched(spark, sf001))


def test_metrics_snapshot_filter_is_pushed(spark, sf001):
    from dayloom.operators.warehouse import metrics_snapshot
    plan = plan_of(metrics_snapshot(warehouse.warehouse_customers(spark, sf001), warehouse.SNAPSHOT_DAY))
    assert "GreaterThanOrEqual(updated_at" in plan


def test_log_parsing_stays_in_codegen(spark, sf001):
    plan = plan_of(log_jobs.parse_logs_job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
