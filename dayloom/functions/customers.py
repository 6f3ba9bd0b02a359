"""Column rules for customer records. All are Spark built-ins, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.schemas import MONEY

# A valid email: local part, '@', domain, a dot and a top level of at least two letters.
# Java's '$' also accepts one trailing newline, which the load has always let through;
# '\n?\z' keeps exactly that and nothing else.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"

# The statuses kept as they are; anything else becomes DEFAULT_STATUS.
ALLOWED_STATUSES = ("active", "inactive", "pending")
DEFAULT_STATUS = "unknown"

# Value segments: strictly above 1000 is high, strictly above 500 medium, else low.
SEGMENT_BOUNDS = ((1000, "high_value"), (500, "medium_value"))
LOW_SEGMENT = "low_value"

# Largest absolute money value a DECIMAL(10,2) column holds, exclusive.
MONEY_LIMIT = 100_000_000


def validate_email(email: Column) -> Column:
    """The email when it matches ``EMAIL_PATTERN``, else NULL. No trimming or case folding."""
    return F.when(email.rlike(EMAIL_PATTERN), email)


def normalize_phone(phone: Column) -> Column:
    """Only the ASCII digits, in order; no digit gives '', NULL stays NULL."""
    return F.regexp_replace(phone, r"[^0-9]", "")


def normalize_status(
    status: Column, allowed: tuple[str, ...] = ALLOWED_STATUSES, default: str = DEFAULT_STATUS
) -> Column:
    """The status when it is exactly one of ``allowed``, else ``default`` (NULL included)."""
    return F.when(status.isin(*allowed), status).otherwise(F.lit(default))


def apply_discount(value: Column, rate: Column) -> Column:
    """``value * (1 - rate)``; NULL when either is NULL."""
    return value * (F.lit(1.0) - rate)


def segment_value(value: Column, bounds=SEGMENT_BOUNDS, low: str = LOW_SEGMENT) -> Column:
    """Segment from the undiscounted value; NULL is low, NaN is high (NaN sorts above all)."""
    expr = None
    for bound, label in bounds:
        expr = (F.when if expr is None else expr.when)(value > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(low))


def display_name(name: Column, id_col: Column) -> Column:
    """``<name> (ID: <id>)``; NULL when the name is NULL. The name is not trimmed."""
    return F.concat(name, F.lit(" (ID: "), id_col.cast("string"), F.lit(")"))


def round_cents(value: Column) -> Column:
    """A double rounded half up to cents, as an exact decimal.

    The value goes through DECIMAL(18,6) first: rounding the double's binary expansion
    directly would round values such as 0.905 the wrong way. NaN, infinities and values
    beyond DECIMAL(18,6) give NULL.
    """
    return F.round(value.try_cast("decimal(18,6)"), 2)


def money_fits(value: Column, limit: int = MONEY_LIMIT) -> Column:
    """True when a double is NULL, or finite with ``|round_cents(value)| < limit``."""
    cents = round_cents(value)
    return value.isNull() | (
        ~F.isnan(value)
        & (F.abs(value) != F.lit(float("inf")))
        & cents.isNotNull()
        & (F.abs(cents) < F.lit(limit))
    )


def to_money(value: Column) -> Column:
    """A double as DECIMAL(10,2), rounded half up to cents. Values must already fit."""
    return round_cents(value).cast(MONEY)
