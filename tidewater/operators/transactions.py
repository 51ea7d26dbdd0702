"""Transaction messages: decoding, quarantine, windowed totals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text
from tidewater.functions.transactions import epoch_to_timestamp, json_string, wire_fields
from tidewater.operators.ranking import top_k


def decoded_messages(messages: DataFrame, key: str | None = "key", value: str = "value",
                     keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Message key and value decoded from UTF-8 (ill-formed bytes become
    U+FFFD): ``*keep, key, value`` as text."""
    key_col = utf8_text(key) if key else F.lit(None).cast("string")
    return messages.select(*keep, key_col.alias("key"), utf8_text(value).alias("value"))


def decode_transactions(messages: DataFrame, value: str = "value",
                        keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                        time_unit: str = "ms", raw: str | None = None) -> DataFrame:
    """One row per message: ``*keep, user_id, product_id, amount,
    timestamp_value, event_time`` (and the raw text in ``raw`` if given).

    ``timestamp_value`` is the wire integer; ``event_time`` reads it as epoch
    milliseconds (``time_unit='ms'``) or seconds (``'s'``). Works on batch and
    streaming input alike.
    """
    text = utf8_text(value)
    # The parse runs inside a one-row generator. The optimizer pushes filters
    # on the decoded fields down to the generator but never below it, so a
    # filter such as "user_id IS NOT NULL" cannot copy the JSON parse into
    # the filter: every message is parsed exactly once.
    fields = F.inline(F.array(wire_fields(text))).alias("_user_id", "_product_id", "_amount",
                                                        "_timestamp")
    parsed = messages.select(*keep, text.alias("_raw"), fields)
    out = [*keep, json_string(F.col("_user_id")).alias("user_id"),
           json_string(F.col("_product_id")).alias("product_id"),
           F.col("_amount").alias("amount"),
           F.col("_timestamp").alias("timestamp_value"),
           epoch_to_timestamp(F.col("_timestamp"), time_unit).alias("event_time")]
    if raw:
        out.append(F.col("_raw").alias(raw))
    return parsed.select(*out)


def parse_errors(messages: DataFrame, value: str = "value",
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Messages with at least one of the four transaction fields missing
    after parsing, with their raw text in ``raw_value``."""
    decoded = decode_transactions(messages, value=value, keep=keep, raw="raw_value")
    incomplete = F.col("user_id").isNull() | F.col("product_id").isNull() | \
        F.col("amount").isNull() | F.col("timestamp_value").isNull()
    return decoded.where(incomplete).select(*keep, "raw_value")


def parse_error_reasons(errors: DataFrame, raw: str = "raw_value") -> DataFrame:
    """Why each quarantined message failed: ``reason`` is ``null value``,
    ``not a JSON object`` or ``missing or mistyped <field>`` (the first such
    field). ``errors`` holds the decoded fields and the raw text; the
    object test parses only these failed messages again."""
    text = F.col(raw)
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    is_object = F.coalesce(F.schema_of_variant(elements).startswith("ARRAY<OBJECT"), F.lit(False)) \
        & F.try_variant_get(elements, "$[1]", "variant").isNull()
    reason = F.when(text.isNull(), F.lit("null value")).when(~is_object, F.lit("not a JSON object"))
    for field, col in (("user_id", "user_id"), ("product_id", "product_id"), ("amount", "amount"),
                       ("timestamp", "timestamp_value")):
        reason = reason.when(F.col(col).isNull(), F.lit(f"missing or mistyped {field}"))
    return errors.withColumn("reason", reason)


def window_totals(tx: DataFrame, duration: str = "5 minutes", key: str = "user_id",
                  time_col: str = "event_time", amount: str = "amount") -> DataFrame:
    """Count and amount total per key in tumbling event-time windows aligned
    to the epoch: ``window_start, window_end, <key>, transaction_count,
    total_amount``. Rows without event time fall in no window. The count
    includes rows with a null amount; the total is null when all are null.

    Applied to a stream after ``withWatermark`` it is the stateful windowed
    aggregation; a hot key is pre-aggregated in each map task either way.
    """
    agg = (tx.where(F.col(time_col).isNotNull())
           .groupBy(F.window(time_col, duration).alias("_w"), key)
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                F.sum(amount).alias("total_amount")))
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      key, "transaction_count", "total_amount")


def epoch_window_totals(tx: DataFrame, seconds: int = 300, key: str = "user_id",
                        epoch_col: str = "timestamp_value", amount: str = "amount") -> DataFrame:
    """Windowed totals over a raw epoch-seconds integer, for values beyond
    the timestamp range: ``window_start_s`` is the largest multiple of
    ``seconds`` not above the value."""
    e = F.col(epoch_col)
    start = e - F.pmod(e, F.lit(seconds).cast("bigint"))
    agg = (tx.where(e.isNotNull())
           .groupBy(start.alias("window_start_s"), key)
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                F.sum(amount).alias("total_amount")))
    return agg.select("window_start_s", key, "transaction_count", "total_amount")


def top_users_by_amount(tx: DataFrame, k: int = 10, key: str = "user_id",
                        amount: str = "amount") -> DataFrame:
    """The ``k`` keys with the largest amount total (ties by key):
    ``<key>, total_amount, transaction_count, rank``. Null keys are left out."""
    agg = (tx.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.sum(amount).alias("total_amount"),
                F.count(F.lit(1)).alias("transaction_count")))
    ranked = top_k(agg, "total_amount", [key], k)
    return ranked.select(key, "total_amount", "transaction_count",
                         F.col("rank").cast("int").alias("rank"))


def complete_transactions(tx: DataFrame) -> DataFrame:
    """Rows whose four transaction fields are all present."""
    cond = F.lit(True)
    for c in ("user_id", "product_id", "amount", "timestamp_value"):
        cond = cond & F.col(c).isNotNull()
    return tx.where(cond)

