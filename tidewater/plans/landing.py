"""CSV-line messages: landed in text files, read back under given column
names and counted per category when the value is above a threshold.

Each message of the ``category_lines`` topic holds one CSV line
``category,value``; the header line ``category,value`` is sent first and
again after every producer restart.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text
from tidewater.operators.thresholds import counts_above, csv_rows_from_lines, rows_above
from tidewater.session import build_session, scratch_path
from tidewater.sources.files import write_parquet
from tidewater.sources.topic import Topic, read_topic, recorded_topic, topic_from_args
from tidewater.streaming.landing import landed_lines, start_landing

LINE_TABLE = "category_lines"
COLUMNS = ("category", "value")

# DuckDB statement of the decimal rule (same grammar as the Spark reading).
_LINES_SQL = """
SELECT NULLIF(f[1], '') AS category, NULLIF(f[2], '') AS value FROM (
  SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),') AS raw FROM (
    SELECT unnest(string_split(decode(msg_value), chr(10))) AS line
    FROM category_lines WHERE msg_value IS NOT NULL
  ) WHERE line <> '' AND line <> 'category,value'
), LATERAL (SELECT list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-3], '""', '"')
                                             ELSE x[1:-2] END) AS f)
"""

THRESHOLD_COUNTS_SQL = f"""
SELECT category, COUNT(*) AS count FROM ({_LINES_SQL})
WHERE regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
  AND CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) > 100
  AND isfinite(CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
GROUP BY category
"""


def line_topic(tables_dir: str) -> Topic:
    return recorded_topic(f"{tables_dir.rstrip('/')}/{LINE_TABLE}.parquet", key=None)


def message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines the topic's non-null values make (column ``value``):
    what landing them as text files and reading them back line by line gives."""
    values = read_topic(spark, line_topic(tables_dir)).select(utf8_text("value").alias("v"))
    return values.where(F.col("v").isNotNull()).select(
        F.explode(F.split("v", "\n", -1)).alias("value"))


def landed_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines parsed as CSV under the names ``category, value``, header
    lines removed wherever they occur."""
    return csv_rows_from_lines(message_lines(spark, tables_dir), COLUMNS)


def threshold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose value is a finite number above 100, with that number."""
    return rows_above(landed_csv_rows(spark, tables_dir), "value", 100)


def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category whose value is a finite number above 100."""
    return counts_above(landed_csv_rows(spark, tables_dir), "category", "value", 100)


def threshold_counts_truncating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category whose value, cut to its 32-bit integer part, exceeds
    100 (the reading of a non-ANSI integer cast)."""
    return counts_above(landed_csv_rows(spark, tables_dir), "category", "value", 100, truncate=True)


def land_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message value of the topic as a text line, from the
    earliest offset, and return the landed lines (``line``). The landing is
    started twice on the same checkpoint: the second start finds nothing new,
    so every message lands exactly once."""
    landing = scratch_path(spark, "landing")
    checkpoint = scratch_path(spark, "landing-checkpoint")
    for _ in range(2):
        start_landing(spark, line_topic(tables_dir), landing, checkpoint).awaitTermination()
    return landed_lines(spark, landing).select(F.col("value").alias("line"))


def land_and_count_job(spark: SparkSession, topic: Topic, landing_dir: str, checkpoint_dir: str,
                       destination: str, columns: tuple[str, ...] = COLUMNS,
                       threshold: float = 100, truncate: bool = False) -> DataFrame:
    """Land new messages of the topic as text lines, then count the landed
    rows per category whose value is above ``threshold`` and write the
    counts as Parquet to ``destination``, replacing earlier output.

    Landing reads from the earliest offset under a checkpoint, so a daily run
    lands only what arrived since the previous run and every message exactly
    once; the count then covers all landed lines. Returns the written counts.
    """
    start_landing(spark, topic, landing_dir, checkpoint_dir).awaitTermination()
    rows = csv_rows_from_lines(landed_lines(spark, landing_dir), columns)
    counts = counts_above(rows, columns[0], columns[1], threshold, truncate)
    write_parquet(counts, destination, mode="overwrite")
    return spark.read.parquet(destination)


def land_and_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The land-and-count job over the recorded topic, into new folders."""
    return land_and_count_job(spark, line_topic(tables_dir), scratch_path(spark, "landing"),
                              scratch_path(spark, "landing-checkpoint"),
                              scratch_path(spark, "category-counts"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land CSV-line messages and count values above a threshold.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("landing", help="folder for the landed text files")
    parser.add_argument("checkpoint", help="checkpoint folder of the landing stream")
    parser.add_argument("destination", help="Parquet folder for the counts (replaced)")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--recorded-table", help="read <topic>/<name>.parquet, a recorded topic table")
    parser.add_argument("--columns", default="category,value")
    parser.add_argument("--threshold", type=float, default=100)
    parser.add_argument("--truncate", action="store_true", help="compare integer parts only")
    args = parser.parse_args(argv)
    spark = build_session("land-and-count")
    topic = topic_from_args(args.topic, args.servers, args.recorded_table, spark)
    land_and_count_job(spark, topic, args.landing, args.checkpoint, args.destination,
                       tuple(args.columns.split(",")), args.threshold, args.truncate)
    spark.stop()


if __name__ == "__main__":
    main()
