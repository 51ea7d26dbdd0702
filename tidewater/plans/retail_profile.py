"""Profile of a CSV export before use: missing, distinct and whole-number
values per column, with every value read as text."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import build_session
from tidewater.sources.files import preview, read_csv

RETAIL_PROFILE_SQL = """
SELECT column_name, c.ordinal_position AS position, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE value IS NULL OR value = '') AS missing_count,
       COUNT(DISTINCT value) FILTER (WHERE value <> '') AS distinct_count,
       COUNT(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS integer_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM retail_orders)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
JOIN information_schema.columns c USING (column_name)
WHERE c.table_name = 'retail_orders'
GROUP BY ALL
"""


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column of a table of strings: ``column_name, position,
    row_count, missing_count`` (null or empty), ``distinct_count`` (exact, of
    the others) and ``integer_count`` (an optional minus sign and digits).

    Rows are first counted per column and value, so that a very frequent value
    is summed where it is read; a table without rows has a profile of zeros.
    """
    names = rows.sparkSession.createDataFrame(
        list(enumerate(rows.columns, 1)), "position int, column_name string")
    numbered = rows.toDF(*(f"c{n}" for n in range(len(rows.columns))))
    values = numbered.select(F.posexplode(F.array(*numbered.columns)).alias("index", "value")) \
        .groupBy("index", "value").agg(F.count(F.lit(1)).alias("rows"))
    missing = F.coalesce(F.col("value") == "", F.lit(True))
    counts = values.groupBy((F.col("index") + 1).alias("position")).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(missing, F.col("rows"))).alias("missing_count"),
        F.count_if(~missing).alias("distinct_count"),
        F.sum(F.when(F.col("value").rlike(r"\A-?[0-9]+\z"), F.col("rows"))).alias("integer_count"))
    return names.join(counts, "position", "left").select(
        "column_name", "position",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("row_count", "missing_count", "distinct_count", "integer_count")))


def retail_profile_job(spark: SparkSession, source: str) -> DataFrame:
    """Profile the columns of CSV files with a header line."""
    return column_profile(read_csv(spark, source))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Profile the columns of a CSV export.")
    parser.add_argument("source", help="CSV file or folder with a header line")
    args = parser.parse_args(argv)
    spark = build_session("retail-profile")
    profile = retail_profile_job(spark, args.source)
    preview(profile.orderBy("position"), n=10_000, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
