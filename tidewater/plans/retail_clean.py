"""The sales export as a clean table: one spelling per name, missing amounts
derived, and order lines exported twice stored once."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.retail import RETAIL_SCHEMA
from tidewater.session import build_session, materialize
from tidewater.sources.files import read_csv, write_parquet

#: Columns whose values are names that may be spelled in several ways.
NAMES = ("Country", "State", "category", "Sub_Category", "Product")


def _replacing(expression: str) -> str:
    return ", ".join(expression.format(c=c) for c in NAMES)


RETAIL_CLEAN_SQL = f"""
WITH trimmed AS (SELECT * REPLACE ({_replacing("NULLIF(trim({c}, ' '), '') AS {c}")}) FROM retail_orders),
counted AS (SELECT *, {_replacing("COUNT(*) OVER (PARTITION BY {c}) AS n_{c}")} FROM trimmed),
named AS (SELECT * REPLACE ({_replacing("FIRST_VALUE({c}) OVER (PARTITION BY lower({c}) ORDER BY n_{c} DESC, {c}) AS {c}")}) FROM counted)
SELECT Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, category, Sub_Category, Product,
  Order_Quantity, Unit_Cost, Unit_Price, COALESCE(Profit, Revenue - Cost) AS Profit, COALESCE(Cost, Revenue - Profit) AS Cost,
  COALESCE(Revenue, Cost + Profit) AS Revenue, COUNT(*) AS copies
FROM named GROUP BY ALL
"""


def usual_spellings(rows: DataFrame, columns: tuple[str, ...] = NAMES) -> DataFrame:
    """``column, value, usual`` for each value that is written in another way more often: equal
    when lower-cased, in most rows, and of equally frequent ones the least."""
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))
    counts = rows.select(F.inline(values)).where("value IS NOT NULL").groupBy("column", "value").count()
    alike = Window.partitionBy("column", F.lower("value")).orderBy(F.desc("count"), "value")
    return counts.withColumn("usual", F.first("value").over(alike)).where("value <> usual").drop("count")


def clean_sales(sales: DataFrame) -> DataFrame:
    """The rows of the sales export, cleaned, with ``copies``, how often each was exported.

    Names lose surrounding spaces, empty ones become null, and each takes its usual
    spelling. Of profit, cost and revenue, one that is missing follows from the
    others. Rows that then agree in all columns are one order line.
    """
    rows = sales.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in NAMES})
    spellings = materialize(usual_spellings(rows))
    for c in NAMES:
        other = spellings.where(F.col("column") == c).select(F.col("value").alias(f"_{c}"), F.col("usual").alias("_usual"))
        rows = rows.join(other, F.col(c) == F.col(f"_{c}"), "left").withColumn(c, F.coalesce("_usual", c)).drop(f"_{c}", "_usual")
    profit, cost, revenue = map(F.col, ("Profit", "Cost", "Revenue"))
    rows = rows.withColumns({"Profit": F.coalesce(profit, revenue - cost), "Cost": F.coalesce(cost, revenue - profit),
                             "Revenue": F.coalesce(revenue, cost + profit)})
    return rows.groupBy(*sales.columns).agg(F.count("*").alias("copies"))


def retail_clean_job(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Clean the sales export (CSV with a header), write it as Parquet to ``destination``,
    replacing earlier output, and return it."""
    write_parquet(clean_sales(read_csv(spark, source, schema=RETAIL_SCHEMA)), destination, mode="overwrite")
    return spark.read.parquet(destination)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean the sales export into a Parquet table.")
    parser.add_argument("source", help="CSV file or folder with a header line")
    parser.add_argument("destination", help="Parquet folder for the table (replaced)")
    args = parser.parse_args(argv)
    spark = build_session("retail-clean")
    retail_clean_job(spark, args.source, args.destination)
    spark.stop()


if __name__ == "__main__":
    main()
