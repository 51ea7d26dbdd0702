"""The transaction topic as a Parquet table that holds each transaction once,
however often its producer sent it."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.transactions import complete_transactions, decode_transactions, parse_errors
from tidewater.plans.transactions import TRANSACTION_DECODE_SQL, transaction_topic
from tidewater.session import build_session, scratch_path
from tidewater.sources.files import write_parquet
from tidewater.sources.topic import FILES_SCHEMA, Topic, stream_topic, topic_from_args

TRANSACTION_TABLE_SQL = f"""
SELECT d.* FROM ({TRANSACTION_DECODE_SQL}) d
SEMI JOIN (
  SELECT partition, "offset" FROM txn_messages
  QUALIFY ROW_NUMBER() OVER (PARTITION BY msg_key, msg_value ORDER BY broker_ts, partition, "offset") = 1
) f ON d.partition = f.partition AND d."offset" = f."offset"
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL AND event_time IS NOT NULL
"""


def sent_once(messages: DataFrame) -> DataFrame:
    """The first message, by time, partition and offset, of those that agree in
    every byte of key and value."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return messages.groupBy("key", "value").agg(first).select("first.*", "key", "value")


def transaction_table_job(spark: SparkSession, topic: Topic, landing_dir: str, checkpoint_dir: str,
                          destination: str, errors_dir: str) -> DataFrame:
    """Land the topic's new messages, then write the transactions among all
    landed ones to ``destination`` and the messages that do not parse to
    ``errors_dir``, both as Parquet and replacing earlier output.

    A message may be sent again at any later time, which no watermark bounds;
    landed messages are therefore kept as sent and compared by each run.
    Landing continues from its checkpoint, so a restart neither loses nor
    repeats a message. Returns the table.
    """
    (stream_topic(spark, topic, "earliest", checkpoint=checkpoint_dir).writeStream.format("parquet")
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(landing_dir).awaitTermination())
    landed = spark.read.schema(FILES_SCHEMA).parquet(landing_dir)
    write_parquet(parse_errors(landed), errors_dir, mode="overwrite")
    table = complete_transactions(decode_transactions(sent_once(landed))).select(
        "partition", "offset", "user_id", "product_id", "amount", "event_time")
    write_parquet(table, destination, mode="overwrite")
    return spark.read.parquet(destination)


def stored_transactions(spark: SparkSession, tables_dir: str) -> str:
    """Make the table of the whole recorded topic in new folders; returns where it is."""
    landed, checkpoint, table, errors = (scratch_path(spark, f"transactions-{part}") for part in ("landed", "checkpoint", "table", "errors"))
    transaction_table_job(spark, transaction_topic(tables_dir), landed, checkpoint, table, errors)
    return table


def transaction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of the whole recorded topic."""
    return spark.read.parquet(stored_transactions(spark, tables_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Store a transaction topic as a table without repeats.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("landing", help="Parquet folder for the messages as sent")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("destination", help="Parquet folder for the table (replaced)")
    parser.add_argument("errors", help="Parquet folder for messages that do not parse (replaced)")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--recorded-table", help="read <topic>/<name>.parquet, a recorded topic table")
    args = parser.parse_args(argv)
    spark = build_session("transaction-table")
    topic = topic_from_args(args.topic, args.servers, args.recorded_table, spark)
    transaction_table_job(spark, topic, args.landing, args.checkpoint, args.destination, args.errors)
    spark.stop()


if __name__ == "__main__":
    main()
