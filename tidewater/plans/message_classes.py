"""Plain text messages scored by a saved text classifier as they arrive."""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text
from tidewater.operators import classifier as clf
from tidewater.plans.classifier import labelled
from tidewater.plans.messages import message_topic
from tidewater.session import build_session, scratch_path
from tidewater.sources.topic import Topic, stream_topic, topic_from_args
from tidewater.streaming.common import apply_trigger


def classified(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """``partition, offset, message, prediction, probability`` for batch or
    streaming messages; a null message is scored as empty text."""
    texts = messages.select("partition", "offset", utf8_text("value").alias("message"))
    return clf.score_texts(model, texts.withColumn("text", F.col("message")), ("partition", "offset", "message"))


def message_classification_job(spark: SparkSession, topic: Topic, model_path: str, output_dir: str,
                               checkpoint_dir: str, trigger: str = "available_now") -> DataFrame:
    """Load the model and score the topic's messages from the earliest offset
    into Parquet files in ``output_dir``; a restart scores only new messages.
    Returns everything written so far."""
    scored = classified(stream_topic(spark, topic, "earliest", checkpoint=checkpoint_dir), clf.load_model(model_path))
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    apply_trigger(writer, trigger).start(output_dir).awaitTermination()
    return spark.read.parquet(output_dir)


def message_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded message scored by the classifier of the labelled texts,
    after that has been saved."""
    model_path = scratch_path(spark, "text-classifier")
    clf.save_model(clf.fit(labelled(spark, tables_dir).where("split = 'train'")), model_path)
    return message_classification_job(spark, message_topic(tables_dir), model_path,
                                      scratch_path(spark, "classified"), scratch_path(spark, "classified-checkpoint"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score messages with a saved text classifier.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("model", help="folder of the saved model")
    parser.add_argument("output", help="Parquet output folder")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--recorded-table", help="read <topic>/<name>.parquet, a recorded topic table")
    parser.add_argument("--trigger", default="5 seconds",
                        help="processing-time interval, or available_now to stop when caught up")
    args = parser.parse_args(argv)
    spark = build_session("message-classification")
    topic = topic_from_args(args.topic, args.servers, args.recorded_table, spark)
    message_classification_job(spark, topic, args.model, args.output, args.checkpoint, args.trigger)
    spark.stop()


if __name__ == "__main__":
    main()
