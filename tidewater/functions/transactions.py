"""Transaction messages: the JSON wire format and its decoding.

A transaction travels as a JSON object with four fields::

    {"user_id": "...", "product_id": "...", "amount": 12.5,
     "timestamp": 1778000000000}

``timestamp`` is epoch milliseconds. Decoding is strict about JSON types:
``user_id`` and ``product_id`` must be JSON strings, ``amount`` a JSON
number and ``timestamp`` a JSON integer; a field of another type is null.
A value that is not a JSON object nulls all four fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSACTION_FIELDS = ("user_id", "product_id", "amount", "timestamp")

# String fields are read as variants first so that their JSON type can be
# checked: a plain string schema would turn 123 or true into text.
WIRE_SCHEMA = "user_id variant, product_id variant, amount double, timestamp bigint"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Largest magnitude of epoch milliseconds that still fits a timestamp.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def json_string(v: Column) -> Column:
    """The text of a variant holding a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def wire_fields(text: Column | str) -> Column:
    """The JSON object parsed once: ``struct<user_id variant, product_id
    variant, amount double, timestamp bigint>``; null for null text.

    The value must be one complete object. The JSON reader would take an
    object followed by more text (``{...} tail``) and ignore the rest, so the
    text is read as the elements of an array, of which there must be one.
    """
    t = F.col(text) if isinstance(text, str) else text
    fields = WIRE_SCHEMA.replace(" ", ": ").replace(",:", ",")
    elements = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<struct<{fields}>>", JSON_OPTIONS)
    only = F.transform(F.array(elements), lambda e: F.when(F.size(e) == 1, F.get(e, F.lit(0))))[0]
    return F.coalesce(only, F.from_json(F.lit("{}"), WIRE_SCHEMA, JSON_OPTIONS))


def parse_transaction(text: Column | str) -> Column:
    """Parse JSON text into ``struct<user_id, product_id, amount, timestamp>``.

    For whole tables prefer the operator ``decode_transactions``, which
    parses each message exactly once even when later filters test the
    fields; this column form serves small projections.
    """
    p = wire_fields(text)
    return F.struct(
        json_string(p["user_id"]).alias("user_id"),
        json_string(p["product_id"]).alias("product_id"),
        p["amount"].alias("amount"),
        p["timestamp"].alias("timestamp"),
    )


def epoch_to_timestamp(epoch: Column | str, unit: str = "ms") -> Column:
    """Epoch milliseconds (``unit='ms'``) or seconds (``'s'``) to a timestamp;
    values out of the timestamp range give null."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    if unit == "ms":
        return F.when(e.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(e))
    if unit == "s":
        return F.when(e.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(e))
    raise ValueError(f"unknown time unit {unit!r}; use 'ms' or 's'")


def encode_transaction(user_id: Column, product_id: Column, amount: Column,
                       event_time: Column | None = None, epoch_ms: Column | None = None) -> Column:
    """JSON text of a transaction: the amount rounded to two decimals (halves
    away from zero) and the time as epoch milliseconds, taken from an event
    timestamp or given directly as ``epoch_ms``."""
    if (event_time is None) == (epoch_ms is None):
        raise ValueError("give exactly one of event_time and epoch_ms")
    millis = F.unix_millis(event_time) if event_time is not None else epoch_ms.cast("bigint")
    return F.to_json(F.struct(
        user_id.alias("user_id"),
        product_id.alias("product_id"),
        F.round(amount, 2).alias("amount"),
        millis.alias("timestamp"),
    ))
