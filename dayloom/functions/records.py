"""Typing of customer records that arrive as text (CSV fields, JSON values)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, and a decimal number (optionally with an exponent), as text.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A record's fields in the JSON and REST payloads: id must be a JSON integer; value may be
# a number or a string, so it is read as text and typed afterwards.
JSON_RECORD_SCHEMA = (
    "id long, name string, email string, phone string, created_at string, "
    "updated_at string, status string, value string, data_type string"
)


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def record_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC (the session zone), else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(text, F.lit(TIME_FORMAT)),
    )


def typed_record(fields: dict[str, Column], id_is_text: bool) -> list[Column]:
    """The eight raw columns from text (or, for ``id``, already typed) fields."""
    return [
        (whole_number(fields["id"]) if id_is_text else fields["id"]).alias("id"),
        fields["name"].alias("name"),
        fields["email"].alias("email"),
        fields["phone"].alias("phone"),
        record_time(fields["created_at"]).alias("created_at"),
        record_time(fields["updated_at"]).alias("updated_at"),
        fields["status"].alias("status"),
        decimal_number(fields["value"]).alias("value"),
    ]


def parse_json_record(text: Column) -> Column:
    return F.from_json(text, JSON_RECORD_SCHEMA)


def route_content(rules: list[tuple[str, Column]], default: str = "unmatched") -> Column:
    """The label of the first rule whose condition holds, else ``default``.

    ``rules`` are ``(label, condition)`` pairs, e.g.
    ``[("customer", F.get_json_object("line", "$.data_type") == "customer")]``.
    """
    expr = None
    for name, condition in rules:
        expr = (F.when if expr is None else expr.when)(condition, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_text_field(text: Column, name: str) -> Column:
    """False where the JSON object's field ``name`` holds something other than a string."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(True))


def is_json_object(text: Column) -> Column:
    """True for one whole JSON object; NULL, arrays, cut text and text after it are not.

    Readers of JSON stop at the end of the first value. As the only element of an array, the
    text must be a single value to its end.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_object_keys(text).isNotNull(), F.lit(False))
