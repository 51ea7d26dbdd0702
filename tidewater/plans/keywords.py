"""The most characteristic words of each text file: frequent in the file, but
found in few other files."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.words import word_counts
from tidewater.plans.words import WORD_COUNT_BY_PATH_SQL, text_lines
from tidewater.session import build_session, materialize, scratch_path
from tidewater.sources.files import write_parquet

TEXT_KEYWORDS_SQL = f"""
SELECT path, word, count, score,
       CAST(ROW_NUMBER() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank
FROM (
  SELECT path, word, count,
         ROUND(count * LN((SELECT COUNT(DISTINCT path) FROM text_lines)
                          / COUNT(*) OVER (PARTITION BY word)), 6) AS score
  FROM ({WORD_COUNT_BY_PATH_SQL})
) QUALIFY rank <= 10
"""


def file_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each ``path`` by ``count * ln(files / files with the
    word)``: ``path, word, count, score, rank``; ties by word.

    ``lines`` has ``path`` and ``value``. Files without words count as files but
    give no rows. Words are counted once and kept; each task passes on only its
    best words of a file before they are ranked.
    """
    files = lines.select("path").distinct().count()
    counts = materialize(word_counts(lines, "value", by=("path",)))
    found_in = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("count") * F.log(F.lit(files) / F.col("files")), 6)
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return counts.join(found_in, "word").select("path", "word", "count", score.alias("score")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def text_keywords_job(spark: SparkSession, lines: DataFrame, destination: str, top: int = 10) -> DataFrame:
    """Write the keywords as Parquet to ``destination``, replacing earlier
    output, and return them."""
    write_parquet(file_keywords(lines, top), destination, mode="overwrite")
    return spark.read.parquet(destination)


def text_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic words of each file of the text lines table."""
    return text_keywords_job(spark, text_lines(spark, tables_dir), scratch_path(spark, "keywords"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Characteristic words of text files.")
    parser.add_argument("source", help="text file or folder")
    parser.add_argument("destination", help="Parquet folder for the keywords (replaced)")
    parser.add_argument("--top", type=int, default=10)
    args = parser.parse_args(argv)
    spark = build_session("text-keywords")
    lines = spark.read.text(args.source).select(F.col("_metadata.file_path").alias("path"), "value")
    text_keywords_job(spark, lines, args.destination, args.top)
    spark.stop()


if __name__ == "__main__":
    main()
