"""Relational databases: parallel range reads of a source table, and warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_jdbc(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
                 partitions: int, properties: dict[str, str] | None = None,
                 predicate: str | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_col``.

    Filters applied to the result on bare columns (such as the high-water mark) are pushed
    into each range query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("partitionColumn", split_col)
    reader = reader.option("lowerBound", str(lower)).option("upperBound", str(upper))
    reader = reader.option("numPartitions", str(partitions))
    source = f"(SELECT * FROM {table} WHERE {predicate}) src" if predicate else table
    reader = reader.option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def execute_ddl(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one DDL statement (such as ``CREATE TABLE IF NOT EXISTS``) from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement_obj = connection.createStatement()
        statement_obj.execute(statement)
        statement_obj.close()
    finally:
        connection.close()


WAREHOUSE_TABLE_DDL = (
    "CREATE TABLE {table} (customer_id BIGINT NOT NULL PRIMARY KEY, full_name VARCHAR(255), "
    "email VARCHAR(255), phone VARCHAR(50), status VARCHAR(50), tier_name VARCHAR(50), "
    "customer_segment VARCHAR(50), original_value DECIMAL(10,2), discounted_value DECIMAL(10,2), "
    "created_at TIMESTAMP, updated_at TIMESTAMP, load_date TIMESTAMP)"
)


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              create_if_absent: bool = True) -> None:
    """Create the warehouse table with its types and key if absent, then insert ``df``.

    Each task inserts its partition in batches over its own connection.
    """
    spark = df.sparkSession
    if create_if_absent:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in (properties or {}).items():
            props.setProperty(k, v)
        connection = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            tables = connection.getMetaData().getTables(None, None, table.upper(), None)
            exists = tables.next()
            if not exists:
                tables = connection.getMetaData().getTables(None, None, table, None)
                exists = tables.next()
        finally:
            connection.close()
        if not exists:
            execute_ddl(spark, url, WAREHOUSE_TABLE_DDL.format(table=table), properties)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
