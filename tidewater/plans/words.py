"""Word frequencies over lines of text.

Normalisation: lower-case, delete every character other than a-z and white
space (so "don't" gives "dont", "café" gives "caf"; digits and non-Latin
letters vanish), split on runs of white space, drop empty tokens.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.words import line_tokens as tokens_of_lines
from tidewater.operators.words import top_words as top_of_counts
from tidewater.operators.words import word_counts
from tidewater.session import build_session
from tidewater.sources.files import (read_key_value_text, read_table, read_text_lines,
                                     write_key_value_text)

# DuckDB spelling of the normalisation (RE2 has \v for the vertical tab).
_WORDS_OF_VALUE_SQL = (
    "unnest(regexp_split_to_array(regexp_replace(lower(value), '[^a-z \\t\\n\\v\\f\\r]', '', 'g'), "
    "'[ \\t\\n\\v\\f\\r]+'))"
)

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT {_WORDS_OF_VALUE_SQL} AS word FROM text_lines
) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_BY_PATH_SQL = f"""
SELECT path, word, COUNT(*) AS count FROM (
  SELECT path, {_WORDS_OF_VALUE_SQL} AS word FROM text_lines
) WHERE word <> '' GROUP BY path, word
"""

TOP_WORDS_SQL = f"""
SELECT word, count, CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 20
"""

LINE_TOKENS_SQL = f"""
SELECT path, line_no,
       CAST(ROW_NUMBER() OVER (PARTITION BY path, line_no ORDER BY pos) AS INTEGER) AS position, word
FROM (
  SELECT path, line_no, UNNEST(words) AS word, UNNEST(range(len(words))) AS pos
  FROM (SELECT path, line_no,
               regexp_split_to_array(regexp_replace(lower(value), '[^a-z \\t\\n\\v\\f\\r]', '', 'g'),
                                     '[ \\t\\n\\v\\f\\r]+') AS words
        FROM text_lines)
) WHERE word <> ''
"""


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", spread_rows=True)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: ``path, line_no, position, word``."""
    return tokens_of_lines(text_lines(spark, tables_dir), "value", keep=("path", "line_no"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each normalised word over all lines: ``word, count``."""
    return word_counts(text_lines(spark, tables_dir), "value")


def word_count_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per source file: ``path, word, count``."""
    return word_counts(text_lines(spark, tables_dir), "value", by=("path",))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words: ``word, count, rank``."""
    return top_of_counts(word_count(spark, tables_dir), k)


def word_count_job(spark: SparkSession, source: str, destination: str,
                   mode: str = "errorifexists") -> DataFrame:
    """Count the words of the text files under ``source`` and write
    ``word<TAB>count`` lines in byte order of word to ``destination``.

    An existing destination is an error unless ``mode='overwrite'``; the job
    never appends. The sort is a distributed range sort, so the output files
    taken in name order are in word order. Returns the written lines read
    back as ``word, count``.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    counts = word_counts(read_text_lines(spark, source), "value").orderBy("word")
    write_key_value_text(counts, "word", "count", destination, mode=mode)
    written = read_key_value_text(spark, destination, "word", "count")
    return written.select("word", F.col("count").cast("bigint").alias("count"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Word frequencies of text files.")
    parser.add_argument("source", help="text file or folder")
    parser.add_argument("destination", help="output folder for word<TAB>count lines")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)
    spark = build_session("word-count")
    word_count_job(spark, args.source, args.destination,
                   mode="overwrite" if args.overwrite else "errorifexists")
    spark.stop()


if __name__ == "__main__":
    main()
