"""A search index of text files: where each word occurs."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.words import line_tokens
from tidewater.plans.words import LINE_TOKENS_SQL
from tidewater.session import build_session, scratch_path
from tidewater.sources.files import read_table

TEXT_INDEX_SQL = f"""
SELECT word, path, list_sort(list(DISTINCT line_no)) AS lines FROM ({LINE_TOKENS_SQL}) GROUP BY word, path
"""


def text_index(lines: DataFrame) -> DataFrame:
    """``word, path, lines`` of text lines ``path, line_no, value``: for each word of a file the
    numbers of the lines that hold it, ascending."""
    return line_tokens(lines, keep=("path", "line_no")).groupBy("word", "path") \
        .agg(F.sort_array(F.collect_set("line_no")).alias("lines"))


def text_index_job(lines: DataFrame, destination: str) -> DataFrame:
    """Write the index as Parquet, replacing an earlier one, and return it. It is ordered by
    word, so that a lookup reads few of its files and row groups."""
    spark = lines.sparkSession
    text_index(lines).repartitionByRange("word").sortWithinPartitions("word", "path").write.mode("overwrite").parquet(destination)
    return spark.read.parquet(destination)


def look_up(index: DataFrame, *words: str) -> DataFrame:
    """The index rows of some words, in any case."""
    return index.where(F.col("word").isin([w.lower() for w in words]))


def indexed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of all recorded text lines."""
    return text_index_job(read_table(spark, tables_dir, "text_lines"), scratch_path(spark, "text-index"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Index text lines by word, or look words up.")
    parser.add_argument("index", help="Parquet folder of the index")
    parser.add_argument("words", nargs="*", help="words to look up")
    parser.add_argument("--lines", help="Parquet with path, line_no, value, to build the index from first (replaced)")
    args = parser.parse_args(argv)
    spark = build_session("text-index")
    if args.lines:
        text_index_job(spark.read.parquet(args.lines), args.index)
    if args.words:
        look_up(spark.read.parquet(args.index), *args.words).orderBy("word", "path").show(1000, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
