"""Declared schemas of the raw records and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw customer records as they land: eight nullable fields.
RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_CUSTOMERS.fields]

# Records of landed files, and the lines of these files that are no records.
INGESTED_RECORDS = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        *RAW_CUSTOMERS.fields,
    ]
)
REJECTED_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("source_name", T.StringType()),
    ]
)

MONEY = T.DecimalType(10, 2)
METRIC_TOTAL = T.DecimalType(15, 2)
PERCENT = T.DecimalType(5, 2)

# Warehouse ``customers`` table; ``customer_id`` is its primary key.
WAREHOUSE_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tier_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("original_value", MONEY),
        T.StructField("discounted_value", MONEY),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("load_date", T.TimestampType()),
    ]
)
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_CUSTOMERS.fields]

# Warehouse ``customer_metrics`` table; key (metric_date, segment, tier).
CUSTOMER_METRICS = T.StructType(
    [
        T.StructField("metric_date", T.DateType()),
        T.StructField("segment", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("customer_count", T.IntegerType()),
        T.StructField("total_value", METRIC_TOTAL),
        T.StructField("avg_discount", PERCENT),
    ]
)
METRIC_COLUMNS = [f.name for f in CUSTOMER_METRICS.fields]
METRIC_KEYS = ["metric_date", "segment", "tier"]

# Column types used when the warehouse table is created in a relational database.
WAREHOUSE_DDL_TYPES = (
    "customer_id BIGINT, full_name VARCHAR(255), email VARCHAR(255), phone VARCHAR(50), "
    "status VARCHAR(50), tier_name VARCHAR(50), customer_segment VARCHAR(50), "
    "original_value DECIMAL(10,2), discounted_value DECIMAL(10,2)"
)

# Append-only data quality log.
DQ_CHECKS = T.StructType(
    [
        T.StructField("check_date", T.DateType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("records_checked", T.LongType()),
    ]
)

# Card transactions as they arrive.
CUSTOMER_TRANSACTIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("category", T.StringType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

ALERT_PAYLOADS = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

INCOMING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
