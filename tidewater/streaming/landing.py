"""Landing a topic in text files: one line per message value.

Reads from the earliest offset with a checkpoint; the text file sink commits
each batch exactly once, so stopping and restarting lands every message
exactly once. Null values land nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import utf8_text
from tidewater.sources.files import read_text_lines
from tidewater.sources.topic import Topic, stream_topic
from tidewater.streaming.common import apply_trigger


def start_landing(spark: SparkSession, topic: Topic, landing_dir: str, checkpoint_dir: str,
                  starting: str = "earliest", trigger: str = "available_now",
                  segments_per_batch: int | None = None) -> StreamingQuery:
    """Start writing the topic's message values as text lines."""
    messages = stream_topic(spark, topic, starting, checkpoint=checkpoint_dir,
                            segments_per_batch=segments_per_batch)
    lines = messages.select(utf8_text("value").alias("value")).where(F.col("value").isNotNull())
    writer = (lines.writeStream.format("text").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/landing"))
    return apply_trigger(writer, trigger).start(landing_dir)


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed lines (column ``value``), split at line feeds only so that
    other characters come back exactly as landed."""
    return read_text_lines(spark, landing_dir, line_sep="\n")
