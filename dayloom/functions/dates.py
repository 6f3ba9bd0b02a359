"""Date and time helpers. Days are UTC days; filters stay on bare columns so they push down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d) -> dt.date:
    """A ``date`` from a ``date``, ``datetime`` or ``'yyyy-MM-dd'`` string."""
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def as_timestamp(t) -> dt.datetime:
    """A UTC ``datetime`` from a ``datetime``, ``date`` or ISO string."""
    if isinstance(t, dt.datetime):
        return t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)
    if isinstance(t, dt.date):
        return dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(t))
    return parsed if parsed.tzinfo is not None else parsed.replace(tzinfo=dt.timezone.utc)


def midnight(d) -> Column:
    """The timestamp literal at 00:00 UTC of day ``d``."""
    return F.lit(as_timestamp(as_date(d)))


def ts_lit(t) -> Column:
    return F.lit(as_timestamp(t))


def on_day(col: Column, d) -> Column:
    """``col`` falls on UTC day ``d``, as a range on the bare column (NULL is never on it)."""
    day = as_date(d)
    return (col >= midnight(day)) & (col < midnight(day + dt.timedelta(days=1)))


def between_days(col: Column, first, last) -> Column:
    """``col`` falls on a UTC day from ``first`` to ``last``, both included."""
    return (col >= midnight(as_date(first))) & (col < midnight(as_date(last) + dt.timedelta(days=1)))


def utc_day(col: Column) -> Column:
    """The UTC day of a timestamp (the session is pinned to UTC)."""
    return F.to_date(col)
