"""Plain text messages annotated with their UTF-16 length.

Each message becomes ``'Processed: <message> (length: <n>)'``; the message
is kept next to its annotation. The recorded topic table
``plain_messages`` (``partition, offset, msg_value, broker_ts``) is read
through the files transport.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import build_session
from tidewater.sources.topic import Topic, read_topic, recorded_topic, topic_from_args
from tidewater.streaming.annotate import annotate, start_message_annotation

MESSAGE_TABLE = "plain_messages"


def message_topic(tables_dir: str) -> Topic:
    return recorded_topic(f"{tables_dir.rstrip('/')}/{MESSAGE_TABLE}.parquet", key=None)


def annotate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message annotated in one batch: ``partition, offset, message,
    annotated``."""
    return annotate(read_topic(spark, message_topic(tables_dir)))


def message_annotation_job(spark: SparkSession, topic: Topic, output_dir: str | None,
                           checkpoint_dir: str, starting: str = "latest",
                           trigger: str = "available_now", console: bool = False) -> DataFrame | None:
    """Run the annotation stream. With ``available_now`` it stops once caught
    up and returns everything written so far; otherwise it runs until
    stopped."""
    query = start_message_annotation(spark, topic, output_dir, checkpoint_dir, starting=starting,
                                     trigger=trigger, console=console)
    query.awaitTermination()
    if output_dir is None:
        return None
    return spark.read.parquet(output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Annotate messages with their length.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("--output", help="Parquet output folder (default: print to the console)")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--recorded-table", help="read <topic>/<name>.parquet, a recorded topic table")
    parser.add_argument("--group-id-prefix", default="message-annotation")
    parser.add_argument("--trigger", default="5 seconds")
    args = parser.parse_args(argv)
    spark = build_session("message-annotation")
    topic = topic_from_args(args.topic, args.servers, args.recorded_table, spark,
                            groupIdPrefix=args.group_id_prefix)
    message_annotation_job(spark, topic, args.output, args.checkpoint, trigger=args.trigger,
                           console=args.output is None)
    spark.stop()


if __name__ == "__main__":
    main()
