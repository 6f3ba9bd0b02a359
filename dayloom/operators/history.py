"""The history of customers: each state one has had, and when it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.customers import segment_value
from dayloom.operators.customers import clean_customers, join_tiers
from dayloom.operators.metrics import with_previous

# A version that differs in none of these from the one before it is no new state.
STATE_COLUMNS = ["name", "email", "phone", "status", "value"]
# Versions of one customer are compared a day at a time, so that no task sorts a whole history.
CHUNK_SECONDS = 86400


def _mirrored(time: Column) -> Column:
    """Times in reverse order, so that the row before is the one that follows."""
    return F.timestamp_micros(-F.unix_micros(time))


def customer_history(raw: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per state of a customer, valid from ``valid_from`` until before ``valid_to``.

    Records without id or ``updated_at`` are left out. Of records that share both, the one
    counts that cleaning would keep. Versions are cleaned before they are compared; NULL
    equals NULL and NaN equals NaN. The last state has no ``valid_to``.
    """
    dated = raw.filter(F.col("updated_at").isNotNull()).withColumn("valid_from", F.col("updated_at"))
    versions = clean_customers(dated, per=("valid_from",)).select("id", "valid_from", F.struct(*STATE_COLUMNS).alias("value"))
    compared = with_previous(versions, ["id"], "valid_from", CHUNK_SECONDS)
    changed = compared.filter(F.col("prev_ts").isNull() | ~F.col("value").eqNullSafe(F.col("prev_value")))
    states = changed.select("id", "valid_from", "value", _mirrored(F.col("valid_from")).alias("_back"))
    spans = with_previous(states, ["id"], "_back", CHUNK_SECONDS).select(
        "id", "value.*", "valid_from", _mirrored(F.col("prev_ts")).alias("valid_to")
    )
    return join_tiers(spans, tiers).select(
        "id", *STATE_COLUMNS, "tier_name", segment_value(F.col("value")).alias("customer_segment"), "valid_from", "valid_to"
    )
