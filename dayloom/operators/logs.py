"""Task log lines: parse them, tag errors and failures, and file them into daily indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.dates import utc_day

# The standard log-level words; each is accepted in upper, capitalised and lower case.
LEVEL_WORDS = [
    "ALERT", "TRACE", "DEBUG", "NOTICE", "INFO", "INFORMATION", "WARN", "WARNING",
    "ERR", "ERROR", "CRIT", "CRITICAL", "FATAL", "SEVERE", "EMERG", "EMERGENCY",
]
LEVEL_ALTERNATIVES = "|".join(
    sorted({v for w in LEVEL_WORDS for v in (w, w.capitalize(), w.lower())}, key=lambda s: (-len(s), s))
)

# <ISO-8601 time> <level> - <message>, anywhere in the line; the leftmost match counts.
# Groups: 1 time, 2 date, 3 hour, 4 minute, 5 second, 6 fraction, 7 zone, 8 level, 9 message.
TIME_PATTERN = (
    r"((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?"
    r"(Z|[+-]\d{2}(?::\d{2})?)?)"
)
LINE_PATTERN = rf"(?s){TIME_PATTERN} ({LEVEL_ALTERNATIVES}) - (.*)"

ERROR_LEVEL = "ERROR"
ERROR_TAG = "error"
PATTERN_FAILURE_TAG = "_grokparsefailure"
DATE_FAILURE_TAG = "_dateparsefailure"
INDEX_PREFIX = "etl-logs-"


def _group(line: Column, i: int) -> Column:
    return F.regexp_extract(line, LINE_PATTERN, i)


def parse_event_time(date: Column, hour: Column, minute: Column, second: Column,
                     fraction: Column, zone: Column) -> Column:
    """The captured time as a timestamp: UTC when it has no zone, fraction cut to ms.

    A date that does not exist (Feb 30) gives NULL.
    """
    sec = F.when(second == "", F.lit("00")).otherwise(second)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0")
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .otherwise(zone)
    )
    text = F.concat(date, F.lit(" "), hour, F.lit(":"), minute, F.lit(":"), sec, F.lit("."), millis, offset)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSXXX"))


def parse_logs(lines: DataFrame) -> DataFrame:
    """Event time, level, message and tags for every line; no line is dropped.

    Lines without a match keep a NULL level and message, take their ingest time as event
    time and are tagged ``_grokparsefailure``. A matched time that does not exist takes
    the ingest time and is tagged ``_dateparsefailure``. ``ERROR`` lines are tagged
    ``error``.
    """
    line = F.col("line")
    matched = line.rlike(LINE_PATTERN)
    parsed_time = parse_event_time(*[_group(line, i) for i in (2, 3, 4, 5, 6, 7)])
    level = F.when(matched, _group(line, 8))
    message = F.when(matched, _group(line, 9))
    tags = (
        F.when(~matched, F.array(F.lit(PATTERN_FAILURE_TAG)))
        .otherwise(
            F.array_compact(
                F.array(
                    F.when(level == F.lit(ERROR_LEVEL), F.lit(ERROR_TAG)),
                    F.when(parsed_time.isNull(), F.lit(DATE_FAILURE_TAG)),
                )
            )
        )
    )
    return lines.select(
        "path",
        "line",
        "ingested_at",
        F.coalesce(F.when(matched, parsed_time), F.col("ingested_at")).alias("event_time"),
        level.alias("log_level"),
        message.alias("message"),
        tags.alias("tags"),
    )


def index_name(event_time: Column) -> Column:
    """``etl-logs-yyyy.MM.dd`` of the event's UTC day."""
    return F.concat(F.lit(INDEX_PREFIX), F.date_format(event_time, "yyyy.MM.dd"))


def index_logs(parsed: DataFrame) -> DataFrame:
    """Parsed lines with their daily index; late lines land in their own day's index."""
    return parsed.withColumn("index", index_name(F.col("event_time")))


def has_tag(tag: str) -> Column:
    return F.array_contains(F.col("tags"), F.lit(tag))


def errors_per_index(indexed: DataFrame) -> DataFrame:
    """Per daily index and log file: lines, error lines and unparsed lines."""
    return indexed.groupBy("index", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_tag(ERROR_TAG)).alias("error_lines"),
        F.count_if(has_tag(PATTERN_FAILURE_TAG)).alias("unparsed_lines"),
    )


def parse_failures(parsed: DataFrame) -> DataFrame:
    """Per log file: pattern and date failures and their share of the lines."""
    return (
        parsed.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(has_tag(PATTERN_FAILURE_TAG)).alias("pattern_failures"),
            F.count_if(has_tag(DATE_FAILURE_TAG)).alias("date_failures"),
        )
        .withColumn(
            "failure_rate",
            (F.col("pattern_failures") + F.col("date_failures")) / F.col("lines"),
        )
    )


def late_lines(parsed: DataFrame) -> DataFrame:
    """Parsed events read on a later UTC day than they happened."""
    ok = ~has_tag(PATTERN_FAILURE_TAG) & ~has_tag(DATE_FAILURE_TAG)
    late = utc_day(F.col("ingested_at")) > utc_day(F.col("event_time"))
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return parsed.filter(ok & late).select(
        "path", "line", "event_time", "ingested_at", lateness.alias("lateness_seconds")
    )


def top_error_messages(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent messages of ``ERROR`` lines, with their counts.

    Counts are exact: a grouped count combined in every map task, then a top-k that keeps
    ``k`` rows per partition before merging. Ties go to the smaller message.
    """
    return (
        parsed.filter(F.col("log_level") == F.lit(ERROR_LEVEL))
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .orderBy(F.col("approx_count").desc(), F.col("message").asc())
        .limit(k)
    )


def error_counts_by_window(parsed: DataFrame, minutes: int = 5) -> DataFrame:
    """Error lines per event-time window of ``minutes`` (aligned to the epoch) and file."""
    window_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("event_time") / F.lit(minutes * 60)) * F.lit(minutes * 60)
    )
    return (
        parsed.filter(has_tag(ERROR_TAG))
        .groupBy(window_start.alias("window_start"), "path")
        .agg(F.count(F.lit(1)).alias("error_lines"))
    )
