"""Keyed JSON transaction messages: replay, decoding, windowed totals and
the streaming monitor.

Messages come from a topic whose values are JSON objects with ``user_id``,
``product_id``, ``amount`` and ``timestamp`` (epoch milliseconds). The
recorded topic table ``txn_messages`` (``partition, offset, msg_key,
msg_value, broker_ts``) is read through the files transport.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.transactions import encode_transaction, parse_transaction
from tidewater.functions.text import utf8_text
from tidewater.operators.transactions import (decode_transactions, decoded_messages,
                                              epoch_window_totals,
                                              parse_error_reasons, parse_errors,
                                              top_users_by_amount as top_users, window_totals as
                                              windowed)
from tidewater.session import build_session, scratch_path
from tidewater.sources.topic import Topic, publish, read_topic, recorded_topic, topic_from_args
from tidewater.streaming.monitor import monitor_results, start_transaction_monitor

TRANSACTION_TABLE = "txn_messages"

# DuckDB decoding of the wire format with the same strict JSON types.
DECODED_TRANSACTIONS_SQL = """
WITH msgs AS (
  SELECT "partition", "offset", broker_ts, decode(msg_value) AS v FROM txn_messages
), objects AS (
  SELECT "partition", "offset", broker_ts, v,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM msgs
)
SELECT "partition", "offset", broker_ts, v AS raw_value,
  CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
  CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END AS product_id,
  CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS ts_value
FROM objects
"""

TRANSACTION_DECODE_SQL = f"""
SELECT "partition", "offset", user_id, product_id, amount,
       make_timestamp(ts_value * 1000) AS event_time
FROM ({DECODED_TRANSACTIONS_SQL})
"""

TRANSACTION_PARSE_ERRORS_SQL = f"""
SELECT "partition", "offset", raw_value FROM ({DECODED_TRANSACTIONS_SQL})
WHERE user_id IS NULL OR product_id IS NULL OR amount IS NULL OR ts_value IS NULL
"""


def _window_totals_sql(key: str, width: str) -> str:
    return f"""
SELECT time_bucket(INTERVAL '{width}', event_time) AS window_start,
       time_bucket(INTERVAL '{width}', event_time) + INTERVAL '{width}' AS window_end,
       {key}, COUNT(*) AS transaction_count, SUM(amount) AS total_amount
FROM ({TRANSACTION_DECODE_SQL}) WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
"""


WINDOW_TOTALS_SQL = _window_totals_sql("user_id", "5 minutes")
WINDOW_TOTALS_DAILY_SQL = _window_totals_sql("user_id", "1 day")
WINDOW_TOTALS_BY_PRODUCT_SQL = _window_totals_sql("product_id", "5 minutes")

WINDOW_TOTALS_SECONDS_SQL = f"""
SELECT ts_value - (((ts_value % 300) + 300) % 300) AS window_start_s, user_id,
       COUNT(*) AS transaction_count, SUM(amount) AS total_amount
FROM ({DECODED_TRANSACTIONS_SQL}) WHERE ts_value IS NOT NULL
GROUP BY 1, 2
"""

TOP_USERS_BY_AMOUNT_SQL = f"""
SELECT user_id, total_amount, transaction_count,
       CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC NULLS LAST, user_id) AS INTEGER) AS rank
FROM (SELECT user_id, SUM(amount) AS total_amount, COUNT(*) AS transaction_count
      FROM ({DECODED_TRANSACTIONS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 10
"""

TOPIC_REPLAY_SQL = """
SELECT "partition", "offset", decode(msg_key) AS key, decode(msg_value) AS value, broker_ts
FROM txn_messages
"""

TRANSACTION_PARSE_ERROR_SUMMARY_SQL = f"""
SELECT CASE WHEN raw_value IS NULL THEN 'null value'
            WHEN NOT COALESCE(CASE WHEN json_valid(raw_value) THEN json_type(raw_value) = 'OBJECT' END, FALSE)
              THEN 'not a JSON object'
            WHEN user_id IS NULL THEN 'missing or mistyped user_id'
            WHEN product_id IS NULL THEN 'missing or mistyped product_id'
            WHEN amount IS NULL THEN 'missing or mistyped amount'
            ELSE 'missing or mistyped timestamp' END AS reason,
       COUNT(*) AS messages
FROM ({DECODED_TRANSACTIONS_SQL})
WHERE user_id IS NULL OR product_id IS NULL OR amount IS NULL OR ts_value IS NULL
GROUP BY 1
"""


def transaction_topic(tables_dir: str) -> Topic:
    """The recorded transaction topic inside a tables folder."""
    return recorded_topic(f"{tables_dir.rstrip('/')}/{TRANSACTION_TABLE}.parquet")


def transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All recorded messages: ``partition, offset, key, value, timestamp``."""
    return read_topic(spark, transaction_topic(tables_dir))


def transactions(spark: SparkSession, tables_dir: str, time_unit: str = "ms") -> DataFrame:
    """Every message decoded: ``partition, offset, timestamp, user_id,
    product_id, amount, timestamp_value, event_time``."""
    return decode_transactions(transaction_messages(spark, tables_dir), time_unit=time_unit)


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message from the earliest offset, key and value as text."""
    return decoded_messages(transaction_messages(spark, tables_dir)).select(
        "partition", "offset", "key", "value", F.col("timestamp").alias("broker_ts"))


def transaction_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed row per message: ``partition, offset, user_id,
    product_id, amount, event_time``."""
    return transactions(spark, tables_dir).select(
        "partition", "offset", "user_id", "product_id", "amount", "event_time")


def transaction_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not parse completely, with their raw text."""
    return parse_errors(transaction_messages(spark, tables_dir))


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute per-user totals over all transactions, nothing discarded."""
    return windowed(transactions(spark, tables_dir), "5 minutes", "user_id")


def window_totals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user totals per UTC calendar day."""
    return windowed(transactions(spark, tables_dir), "1 day", "user_id")


def window_totals_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute totals per product."""
    return windowed(transactions(spark, tables_dir), "5 minutes", "product_id")


def window_totals_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute per-user totals with the wire timestamp read as epoch
    seconds (how a timestamp-typed JSON schema reads an integer)."""
    return epoch_window_totals(transactions(spark, tables_dir), 300, "user_id")


def top_users_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest amount total."""
    return top_users(transactions(spark, tables_dir), k)


def transaction_parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages counted by the reason they failed to parse:
    ``reason, messages``."""
    decoded = decode_transactions(transaction_messages(spark, tables_dir), keep=(), raw="raw_value")
    errors = decoded.where(F.col("user_id").isNull() | F.col("product_id").isNull()
                           | F.col("amount").isNull() | F.col("timestamp_value").isNull())
    return (parse_error_reasons(errors).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def transaction_monitor_job(spark: SparkSession, topic: Topic, output_dir: str, checkpoint_dir: str,
                            output_mode: str = "update", trigger: str = "available_now",
                            segments_per_batch: int | None = None,
                            max_messages_per_batch: int | None = None,
                            errors_dir: str | None = None, partitions: int | None = None,
                            duration: str = "5 minutes", delay: str | None = "1 minute",
                            time_unit: str = "ms") -> DataFrame:
    """Run the streaming monitor and return its result table as last emitted.

    With ``trigger='available_now'`` the job processes what the topic holds
    and stops; a processing-time trigger runs until the query is stopped.
    A restart with the same checkpoint continues where the last run ended.
    """
    queries = start_transaction_monitor(
        spark, topic, output_dir, checkpoint_dir, output_mode=output_mode, trigger=trigger,
        duration=duration, delay=delay, time_unit=time_unit,
        segments_per_batch=segments_per_batch, max_messages_per_batch=max_messages_per_batch,
        errors_dir=errors_dir, partitions=partitions)
    for q in queries:
        q.awaitTermination()
    return monitor_results(spark, output_dir, output_mode)


def publish_transactions(transactions_df: DataFrame, topic: Topic, user_id: str = "user_id",
                         product_id: str = "product_id", amount: str = "amount",
                         event_time: str | None = "event_time",
                         epoch_ms: str | None = None) -> None:
    """Publish transaction rows as JSON values keyed by user id (amount
    rounded to two decimals, time in epoch milliseconds from the
    ``event_time`` timestamp, or from the ``epoch_ms`` integer if given)."""
    when = {"epoch_ms": F.col(epoch_ms)} if epoch_ms else {"event_time": F.col(event_time)}
    messages = transactions_df.select(
        F.col(user_id).alias("key"),
        encode_transaction(F.col(user_id), F.col(product_id), F.col(amount), **when).alias("value"))
    publish(messages, topic, "key", "value")


def read_published_transactions(spark: SparkSession, topic: Topic) -> DataFrame:
    """Published transactions read back: ``msg_key, user_id, product_id,
    amount, timestamp``."""
    msgs = read_topic(spark, topic)
    t = parse_transaction(utf8_text("value"))
    return msgs.select(utf8_text("key").alias("msg_key"), t.alias("_t")).select(
        "msg_key", "_t.user_id", "_t.product_id", "_t.amount", "_t.timestamp")


def transaction_quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming monitor over the recorded topic and return what its
    quarantine query stored: the messages that do not parse completely."""
    errors = scratch_path(spark, "monitor-quarantine")
    transaction_monitor_job(spark, transaction_topic(tables_dir),
                            scratch_path(spark, "monitor-totals"),
                            scratch_path(spark, "monitor-checkpoint"), errors_dir=errors)
    return spark.read.parquet(errors)


def window_totals_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the recorded topic in ``complete`` mode without a watermark:
    the whole five-minute per-user table is emitted each batch and no row is
    ever discarded as late, so the final table equals the batch totals."""
    return transaction_monitor_job(spark, transaction_topic(tables_dir),
                                   scratch_path(spark, "window-totals-complete"),
                                   scratch_path(spark, "window-totals-complete-checkpoint"),
                                   output_mode="complete", delay=None)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Per-user transaction totals in event-time windows.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("output", help="folder for the emitted batches")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--recorded-table", help="read <topic>/<name>.parquet, a recorded topic table")
    parser.add_argument("--mode", default="update", choices=["update", "complete", "append"])
    parser.add_argument("--trigger", default="10 seconds",
                        help="processing-time interval, or available_now to stop when caught up")
    parser.add_argument("--errors", help="folder for messages that do not parse")
    parser.add_argument("--partitions", type=int, help="state partitions of a new checkpoint")
    parser.add_argument("--console", action="store_true", help="print each batch instead of writing it")
    parser.add_argument("--time-unit", default="ms", choices=["ms", "s"],
                        help="unit of the wire timestamp (s reads it as epoch seconds)")
    args = parser.parse_args(argv)
    spark = build_session("transaction-monitor")
    topic = topic_from_args(args.topic, args.servers, args.recorded_table, spark)
    if args.console:
        for q in start_transaction_monitor(spark, topic, args.output, args.checkpoint,
                                           output_mode=args.mode, trigger=args.trigger,
                                           errors_dir=args.errors, partitions=args.partitions,
                                           time_unit=args.time_unit, console=True):
            q.awaitTermination()
    else:
        transaction_monitor_job(spark, topic, args.output, args.checkpoint, output_mode=args.mode,
                                trigger=args.trigger, errors_dir=args.errors,
                                partitions=args.partitions, time_unit=args.time_unit)
    spark.stop()


if __name__ == "__main__":
    main()

