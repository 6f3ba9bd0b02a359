"""Metric label sets, stored as ``{key="value",...}`` strings sorted by key.

The sorted string is canonical, so two samples belong to the same series exactly when
their name and label string are equal: grouping and joining stay on plain strings.
Maps are used only to read or change labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A quoted value; it may hold commas, equals signs and escaped quotes.
VALUE = r'"([^"\\]*(?:\\.[^"\\]*)*)"'


def parse_labels(labels: Column) -> Column:
    """``{k="v",...}`` as a ``map<string,string>``; ``{}`` gives an empty map."""
    pair = F.lit(r"([^{,=\s]+)=" + VALUE)
    return F.map_from_arrays(F.regexp_extract_all(labels, pair, F.lit(1)), F.regexp_extract_all(labels, pair, F.lit(2)))


def format_labels(labels: Column) -> Column:
    """A label map back to ``{k="v",...}``, sorted by key."""
    pairs = F.transform(
        F.array_sort(F.map_entries(labels)),
        lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def label(labels: Column, key: str) -> Column:
    """The value of one label, NULL when absent, read straight from the string.

    Whole pairs are skipped from the start, since a value may hold text that looks like one.
    """
    pair = r"[^{,=\s]+=" + VALUE.replace("(", "(?:", 1)
    pattern = r"^\{(?:" + pair + ",)*" + key + "=" + VALUE
    return F.when(labels.rlike(pattern), F.regexp_extract(labels, pattern, 1))


def add_missing(labels: Column, defaults: dict[str, str]) -> Column:
    """Labels with each default added where its key is absent; present values are kept."""
    extra = F.map_filter(
        F.create_map(*[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))]),
        lambda k, v: ~F.map_contains_key(labels, k),
    )
    return F.map_concat(labels, extra)


def set_label(labels: Column, key: str, value: Column) -> Column:
    """Labels with ``key`` set to ``value`` (replacing it), unchanged where value is NULL."""
    kept = F.map_filter(labels, lambda k, v: k != F.lit(key))
    return F.when(value.isNull(), labels).otherwise(F.map_concat(kept, F.create_map(F.lit(key), value)))
