"""Counts per category over a landed topic, kept up to date by a daily run that
parses only the lines landed since the run before."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.thresholds import counts_above, csv_rows_from_lines
from tidewater.plans.landing import COLUMNS
from tidewater.session import build_session
from tidewater.sources.files import folder
from tidewater.sources.topic import Topic, topic_from_args
from tidewater.streaming.landing import start_landing

CATEGORY_COUNTS_DAILY_SQL = """
WITH lines AS (
  SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS run_day, unnest(string_split(decode(msg_value), chr(10))) AS line
  FROM category_lines WHERE msg_value IS NOT NULL
), fields AS (
  SELECT run_day, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),'),
    lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-3], '""', '"') ELSE x[1:-2] END) AS f
  FROM lines WHERE line <> '' AND line <> 'category,value'
), numbers AS (
  SELECT run_day, NULLIF(f[1], '') AS category, trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS number FROM fields
), counts AS (
  SELECT run_day, category, COUNT(*) AS count FROM numbers
  WHERE regexp_full_match(number, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
    AND CAST(number AS DOUBLE) > 100 AND isfinite(CAST(number AS DOUBLE))
  GROUP BY ALL
), days AS (SELECT DISTINCT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS run_day FROM category_lines)
SELECT d.run_day, c.category, CAST(SUM(CASE WHEN c.run_day = d.run_day THEN c.count ELSE 0 END) AS BIGINT) AS new_count,
       CAST(SUM(c.count) AS BIGINT) AS total_count
FROM days d JOIN counts c ON c.run_day <= d.run_day GROUP BY d.run_day, c.category
"""


def category_totals_job(spark: SparkSession, topic: Topic, landing_dir: str, checkpoint_dir: str, counts_dir: str,
                        run: str, columns: tuple[str, ...] = COLUMNS, threshold: float = 100) -> DataFrame:
    """Land the topic's new messages as text lines, and count those new lines per
    category whose value is above ``threshold``.

    Returns ``category, new_count`` (lines of this ``run``, a name such as its
    day) and ``total_count`` (lines of all runs so far). A second stream follows the
    landed files and stores each of its batches' counts in a folder of its own
    under ``counts_dir``. A run that failed takes up the same batch again and
    replaces its counts, so that every line is parsed and counted for one run.
    """
    start_landing(spark, topic, landing_dir, checkpoint_dir).awaitTermination()
    folder(spark, counts_dir)

    def count_batch(lines: DataFrame, batch_id: int) -> None:
        rows = csv_rows_from_lines(lines, columns)
        counts_above(rows, columns[0], columns[1], threshold).select(F.lit(run).alias("run"), F.col(columns[0]).alias("category"), "count") \
            .write.mode("overwrite").parquet(f"{counts_dir.rstrip('/')}/batch_id={batch_id}")

    (spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d").text(landing_dir)
     .writeStream.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/counts").trigger(availableNow=True)
     .foreachBatch(count_batch).start().awaitTermination())
    stored = spark.read.schema("run string, category string, count bigint, batch_id bigint").parquet(counts_dir)
    new = F.when(F.col("run") == run, F.col("count")).otherwise(0)
    return stored.groupBy("category").agg(F.sum(new).alias("new_count"), F.sum("count").alias("total_count"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land new CSV-line messages and add their counts per category to those of earlier runs.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("landing", help="folder for the landed text files")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("counts", help="Parquet folder of the counts by batch")
    parser.add_argument("run", help="name of this run, for example its day")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--threshold", type=float, default=100)
    args = parser.parse_args(argv)
    spark = build_session("category-totals")
    category_totals_job(spark, topic_from_args(args.topic, args.servers, spark=spark), args.landing, args.checkpoint,
                        args.counts, args.run, threshold=args.threshold).orderBy("category").show(1000, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
