"""Which transactions the monitor leaves out of its totals as too late.

Spark counts the rows that a watermark discards, but doesn't name them. The stream
here has the monitor's windows and watermark, but passes on each message that reaches
its window in time; any other message with an event time came too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.transactions import decode_transactions
from tidewater.session import materialize
from tidewater.sources.topic import Topic, read_topic, stream_topic
from tidewater.streaming.common import apply_trigger, state_partitions


def messages_in_time(messages: DataFrame, duration: str = "5 minutes", delay: str = "1 minute") -> DataFrame:
    """``partition, offset`` of the messages of a stream that reach their window before it closes."""
    tx = decode_transactions(messages, keep=("partition", "offset")).where(F.col("event_time").isNotNull())
    windows = tx.withWatermark("event_time", delay).select(F.window("event_time", duration).alias("window"), "partition", "offset")
    return windows.dropDuplicates(["window", "partition", "offset"]).select("partition", "offset")


def late_transactions_job(spark: SparkSession, topic: Topic, output_dir: str, checkpoint_dir: str, duration: str = "5 minutes",
                          delay: str = "1 minute", segments_per_batch: int | None = None, partitions: int | None = None) -> DataFrame:
    """Stream what the topic holds and return the transactions that came too late.

    ``output_dir`` collects the messages in time; a later run with the same
    checkpoint goes on from there. Returns the decoded messages, repeats included.
    What is published while the job runs is left to the next run.
    """
    held = materialize(decode_transactions(read_topic(spark, topic)).where(F.col("event_time").isNotNull()))
    stream = stream_topic(spark, topic, "earliest", checkpoint=checkpoint_dir, segments_per_batch=segments_per_batch)
    with state_partitions(spark, partitions):
        writer = messages_in_time(stream, duration, delay).writeStream.format("parquet") \
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/in-time")
        query = apply_trigger(writer, "available_now").start(output_dir)
    query.awaitTermination()
    in_time = spark.read.schema("partition int, offset bigint").parquet(output_dir)
    return held.join(in_time, ["partition", "offset"], "left_anti")


def late_by_batch(tx: DataFrame, late: DataFrame, batch: str, delay: str = "1 minute") -> DataFrame:
    """How much input each micro-batch brought, and how much of it came too late.

    ``tx`` has the decoded messages and ``late`` those that came too late, both with the
    column ``batch``, which orders the micro-batches. Returns ``<batch>, messages,
    without_event_time, late, drop_threshold``; windows that ended by the threshold
    were closed. It trails the greatest event time up to two batches before.
    """
    counts = tx.groupBy(batch).agg(F.count("*").alias("messages"), F.count_if(F.col("event_time").isNull()).alias("without_event_time"),
                                   F.max("event_time").alias("latest"))
    closed = F.max("latest").over(Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -2))
    return counts.join(late.groupBy(batch).agg(F.count("*").alias("late")), batch, "left").select(
        batch, "messages", "without_event_time", F.coalesce("late", F.lit(0)).alias("late"),
        (closed - F.expr(f"INTERVAL {delay}")).alias("drop_threshold"))
