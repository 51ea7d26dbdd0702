"""Streaming message annotation: each message as
'Processed: <message> (length: <n>)', next to the message itself.

Stateless: no watermark, no aggregation. The file sink commits each batch
once, so a restart from the checkpoint neither loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import annotated_message, utf8_text
from tidewater.sources.topic import Topic, stream_topic
from tidewater.streaming.common import ALL_ROWS, apply_trigger


def annotate(messages: DataFrame, value: str = "value",
             keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``*keep, message, annotated`` for batch or streaming messages."""
    text = utf8_text(value)
    return messages.select(*keep, text.alias("message"), annotated_message(text).alias("annotated"))


def start_message_annotation(spark: SparkSession, topic: Topic, output_dir: str | None,
                             checkpoint_dir: str, starting: str = "latest",
                             trigger: str = "available_now", console: bool = False) -> StreamingQuery:
    """Annotate the topic's messages as they arrive.

    Without a checkpoint the job starts at the newest position (only messages
    published after the start); with one it resumes after the last processed
    message. Results go to Parquet files in ``output_dir``, or to the
    console when ``console`` is true.
    """
    annotated = annotate(stream_topic(spark, topic, starting, checkpoint=checkpoint_dir))
    writer = annotated.writeStream.outputMode("append").option(
        "checkpointLocation", f"{checkpoint_dir.rstrip('/')}/annotate")
    if console:
        return apply_trigger(writer.format("console").option("truncate", "false").option("numRows", ALL_ROWS), trigger).start()
    return apply_trigger(writer.format("parquet"), trigger).start(output_dir)
