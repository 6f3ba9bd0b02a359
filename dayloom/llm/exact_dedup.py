"""Exact duplicates by most-significant-digit radix partitioning.

Texts are split by their leading bytes, each group by its next bytes, and so on, until a
group holds one text or has no bytes left. Documents left together at the end are equal
byte by byte; no digest decides anything. A digit is a run of bytes that grows eightfold
from level to level, so a text of n bytes takes about log8(n) levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.key_filter import KeyFilter, likely_rows
from dayloom.llm.scratch import Scratch
from dayloom.sources.tables import read_table

#: Bytes of the first digit; the next ones have 8, 64, ... times as many.
FIRST_DIGIT = 64


def row_key(df: DataFrame) -> Column:
    """Names a row by its content, so that it has the same name whenever it is computed.

    Rows that are equal in every column share a name.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("b"), *columns).alias("b"))


def equal_texts(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, keep_key, keep_id, group_size, copies) of the ``rows`` that share their text with another.

    ``rows`` has key, order and text; null counts as the empty text. The row with the largest
    ``order`` stays (null is smaller than any), of several such rows that with the largest
    key. ``copies`` rows have the same key. An empty table gives an empty result.

    Each level counts the (group, digit) pairs with map-side sums and joins those that
    several rows share back to the rows. Most rows with a digit of their own are told by a
    bit map and go no further, so their texts never move; the others move only the bytes not
    yet compared. A text held by a third of all rows is one count, and as both sides of the
    join are plain tables, adaptive execution deals its rows over several tasks.
    """
    rest = F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("rest")
    rows = rows.select("key", "order", F.lit(None).cast(rows.schema["key"].dataType).alias("group"), rest)
    parts, length = [], FIRST_DIGIT
    while True:
        digits = rows.select(
            "key",
            "order",
            F.struct("group", F.substring("rest", 1, length).alias("digit")).alias("place"),
            F.expr(f"substring(rest, {length + 1})").alias("rest"),
        )
        groups = digits.groupBy("place").agg(F.count("*").alias("size"), F.max(F.struct("order", "key")).alias("best"))
        several = scratch.save(groups.filter("size > 1"), f"groups-{len(parts)}")
        ended = F.octet_length("place.digit") < length
        level = likely_rows(digits, "place", KeyFilter(several.select(F.col("place").alias("key")))).join(several.hint("merge"), "place")
        stored = scratch.save(
            level.select(
                "key",
                "order",
                F.col("best.key").alias("group"),
                F.when(~ended, F.col("rest")).alias("rest"),
                F.col("best.order").alias("keep_id"),
                F.col("size").alias("group_size"),
            ),
            f"level-{len(parts)}",
        )
        parts.append(stored.filter("rest IS NULL").select("key", F.col("group").alias("keep_key"), "keep_id", "group_size"))
        rows, length = stored.filter("rest IS NOT NULL").select("key", "order", "group", "rest"), length * 8
        scratch.drop(f"groups-{len(parts) - 1}")
        if rows.isEmpty():
            break
    found = reduce(DataFrame.union, parts).groupBy("key", "keep_key", "keep_id", "group_size").agg(F.count("*").alias("copies"))
    found = scratch.save(found, "equal-texts")
    scratch.drop(*(f"level-{i}" for i in range(len(parts))))
    return found


def group_equal_texts(df: DataFrame, text: str, order: str, columns: list[Column], scratch: Scratch) -> DataFrame:
    """``columns`` of each row of ``df``, with keep_id, group_size and kept.

    Rows are equal when their texts are the same bytes. Exactly one of them is kept, also
    where rows repeat in every column.
    """
    keyed = df.select(row_key(df).alias("key"), F.col(f"`{order}`").alias("order"), F.col(f"`{text}`").alias("text"))
    equal = equal_texts(keyed, scratch)
    # Numbers are stored before they are compared: a plan computed twice could number rows anew.
    rows = df.select(F.struct(*columns).alias("row"), row_key(df).alias("key"), F.col(f"`{order}`").alias("order"))
    rows = scratch.save(rows.withColumn("number", F.monotonically_increasing_id()), "rows")
    repeated = equal.filter("key = keep_key AND copies > 1").select("key")
    first = rows.join(repeated, "key").groupBy("key").agg(F.min("number").alias("first"))
    return rows.join(equal, "key", "left").join(first, "key", "left").select(
        "row.*",
        F.when(F.col("copies").isNull(), F.col("order")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("copies").isNull() | ((F.col("key") == F.col("keep_key")) & (F.col("number") == F.coalesce("first", "number")))).alias("kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the id that stays of its equals, their number, and the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scratch = Scratch(spark, "exact-dedup")
    columns = [F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")]
    return group_equal_texts(docs, "text", "doc_id", columns, scratch).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, and with the columns it has.

    Only rows that may have to go are looked up; the others stay where they are.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = docs.select(row_key(docs).alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    keyed = docs.select(row_key(docs).alias("key"), F.col("doc_id").alias("order"), "text")
    touched = equal_texts(keyed, scratch).filter("key <> keep_key OR copies > 1")
    keys = KeyFilter(touched.select("key"))
    looked_up = likely_rows(rows, "key", keys)
    single = looked_up.join(touched, "key", "left_anti")
    repeated = looked_up.join(touched.filter("key = keep_key").select("key"), "key", "left_semi").dropDuplicates(["key"])
    untouched = likely_rows(rows, "key", keys, inside=False)
    return untouched.union(single).union(repeated).select("row.*")
