"""The customer REST API: fetch pages on the executors, then turn them into records.

``RestPagesDataSource`` is a Python data source (``spark.read.format("rest_pages")``) that
fetches one URL per input partition with the given headers, so pages are fetched in
parallel by the executors and never pass through the driver. Each fetched page becomes a
row ``(request_url, fetched_at, status_code, body)``, the same shape as stored pages.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dayloom.functions.records import parse_json_record, typed_record
from dayloom.schemas import RAW_COLUMNS

PAGE_SCHEMA = "request_url string, fetched_at timestamp, status_code int, body string"
OK = 200


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options.get("urls", "[]"))
        self.headers = json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition):
        import urllib.error
        import urllib.request

        request = urllib.request.Request(partition.url, headers=self.headers)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                status = getattr(response, "status", None) or OK
                body = response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            status = error.code
            body = error.read().decode("utf-8", errors="replace")
        yield (partition.url, fetched_at, int(status), body)


class RestPagesDataSource(DataSource):
    """Options: ``urls`` (a JSON list), ``headers`` (a JSON object), ``timeout`` seconds."""

    @classmethod
    def name(cls):
        return "rest_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return RestPagesReader(self.options)


def fetch_pages(spark: SparkSession, urls: list[str], api_key: str | None = None,
                header: str = "X-API-Key", timeout: float = 30.0) -> DataFrame:
    """Fetch ``urls`` on the executors, sending the API key header."""
    spark.dataSource.register(RestPagesDataSource)
    headers = {header: api_key} if api_key else {}
    return (
        spark.read.format("rest_pages")
        .option("urls", json.dumps(urls))
        .option("headers", json.dumps(headers))
        .option("timeout", str(timeout))
        .load()
    )


def data_array(body):
    """The page's ``data`` array as raw JSON elements; NULL unless the body is an object with one."""
    parsed = F.from_json(body, "data array<string>")
    return F.when(F.json_object_keys(body).isNotNull(), parsed["data"])


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("status_code") == OK) & data_array(F.col("body")).isNotNull())


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that are not 200 or whose body is not an object with a data array."""
    ok = (F.col("status_code") == OK) & data_array(F.col("body")).isNotNull()
    return pages.filter(~F.coalesce(ok, F.lit(False)))


def page_records(pages: DataFrame) -> DataFrame:
    """One typed customer record per element of each usable page's data array."""
    elements = usable_pages(pages).select(
        "request_url", "fetched_at", F.explode(data_array(F.col("body"))).alias("element")
    )
    parsed = elements.select("request_url", "fetched_at", parse_json_record(F.col("element")).alias("r"))
    fields = {c: F.col(f"r.{c}") for c in RAW_COLUMNS}
    return parsed.select("request_url", "fetched_at", *typed_record(fields, id_is_text=False))


def page_health(pages: DataFrame) -> DataFrame:
    """Per UTC day and status code: pages, distinct URLs, records and refetched pages.

    A page is a refetch when its URL was also fetched earlier. The first fetch time per
    URL is a grouped minimum joined back on the URL; adaptive execution splits a URL that
    is fetched very often.
    """
    first = pages.groupBy("request_url").agg(F.min("fetched_at").alias("_first"))
    sized = pages.join(first, "request_url").select(
        "request_url",
        "fetched_at",
        "status_code",
        F.coalesce(F.size(data_array(F.col("body"))), F.lit(0)).alias("_records"),
        (F.col("fetched_at") > F.col("_first")).alias("_refetch"),
    )
    sized = sized.withColumn("_records", F.when(F.col("_records") < 0, F.lit(0)).otherwise(F.col("_records")))
    return sized.groupBy(F.to_date("fetched_at").alias("day"), "status_code").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("request_url").alias("distinct_urls"),
        F.sum("_records").cast("bigint").alias("records"),
        F.count_if("_refetch").alias("refetched_pages"),
    )
