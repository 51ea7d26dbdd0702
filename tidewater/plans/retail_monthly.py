"""Profit per category and month next to the same month of the year before."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.retail import RETAIL_SCHEMA
from tidewater.session import build_session
from tidewater.sources.files import read_csv, write_csv

REPORT_SCHEMA = "category STRING, month DATE, total_profit BIGINT, previous_profit BIGINT, change BIGINT"

RETAIL_MONTHLY_SQL = """
WITH months AS (
  SELECT category, CAST(date_trunc('month', Date) AS DATE) AS month, CAST(SUM(Profit) AS BIGINT) AS total_profit
  FROM retail_orders GROUP BY ALL
)
SELECT m.category, m.month, m.total_profit, p.total_profit AS previous_profit,
       m.total_profit - p.total_profit AS change
FROM months m LEFT JOIN months p
  ON m.category IS NOT DISTINCT FROM p.category AND p.month = m.month - INTERVAL 12 MONTH
"""


def monthly_profit(sales: DataFrame) -> DataFrame:
    """One row per category and month with order lines: ``category, month,
    total_profit, previous_profit, change``.

    ``previous_profit`` is null if the category had no order line twelve months
    earlier. A null category is a group of its own, and so is a null month. Only
    the monthly totals, a few rows per category, meet in one task.
    """
    months = sales.groupBy("category", F.trunc("Date", "month").alias("month")) \
        .agg(F.sum("Profit").cast("bigint").alias("total_profit"))
    year_before = Window.partitionBy("category").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return months.withColumn("previous_profit", F.when(F.col("month").isNotNull(), F.first("total_profit").over(year_before))) \
        .withColumn("change", F.col("total_profit") - F.col("previous_profit"))


def retail_monthly_job(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Read the sales export (CSV with a header), write the monthly report to
    ``destination`` as CSV with a header, replacing earlier output, and return
    it as read back."""
    write_csv(monthly_profit(read_csv(spark, source, schema=RETAIL_SCHEMA)), destination)
    return read_csv(spark, destination, schema=REPORT_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Monthly profit per category from a CSV export.")
    parser.add_argument("source", help="CSV file or folder with a header line")
    parser.add_argument("destination", help="folder for the report (replaced)")
    args = parser.parse_args(argv)
    spark = build_session("retail-monthly")
    retail_monthly_job(spark, args.source, args.destination)
    spark.stop()


if __name__ == "__main__":
    main()
