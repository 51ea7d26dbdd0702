"""Retail sales reports: profit per category, mean profit per order by
country and the products with most units ordered.

Input rows are the sales export, one row per order line. Grouping uses the
values unchanged (case and surrounding spaces make distinct groups; null is a
group of its own) and repeated rows count each time.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.reports import (RETAIL_REPORTS, mean_by, retail_report_measures,
                                         retail_report_rows, top_by_total, total_by)
from tidewater.session import build_session, scratch_path
from tidewater.sources.files import preview, read_csv, read_table, write_csv

# Column layout of the sales export, in header order.
RETAIL_SCHEMA = (
    "Date DATE, Day INT, Month STRING, Year INT, Customer_Age INT, Age_Group STRING, "
    "Customer_Gender STRING, Country STRING, State STRING, category STRING, "
    "Sub_Category STRING, Product STRING, Order_Quantity INT, Unit_Cost INT, "
    "Unit_Price INT, Profit INT, Cost INT, Revenue INT"
)

PROFIT_BY_CATEGORY_SQL = """
SELECT category, CAST(SUM(Profit) AS BIGINT) AS total_profit
FROM retail_orders GROUP BY category
ORDER BY total_profit DESC NULLS LAST, category
"""

AVG_PROFIT_BY_COUNTRY_SQL = """
SELECT Country, AVG(Profit) AS avg_profit_per_order
FROM retail_orders GROUP BY Country
ORDER BY avg_profit_per_order DESC NULLS LAST, Country
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT Product, total_quantity,
       CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC NULLS LAST, Product NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT Product, CAST(SUM(Order_Quantity) AS BIGINT) AS total_quantity
      FROM retail_orders GROUP BY Product)
QUALIFY rank <= 5
"""

RETAIL_CSV_SCAN_SQL = "SELECT * FROM retail_orders"

RETAIL_REPORT_JOB_SQL = """
WITH measures AS (
  SELECT 'profit_by_category' AS report, category AS group_value,
         CAST(SUM(Profit) AS DOUBLE) AS measure FROM retail_orders GROUP BY category
  UNION ALL
  SELECT 'avg_profit_by_country', Country, AVG(Profit) FROM retail_orders GROUP BY Country
  UNION ALL
  SELECT 'top_products', Product, CAST(SUM(Order_Quantity) AS DOUBLE)
  FROM retail_orders GROUP BY Product
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY report
             ORDER BY measure DESC NULLS LAST, group_value NULLS FIRST) AS INTEGER) AS position
  FROM measures
)
SELECT report, group_value, measure, position FROM ranked
WHERE report <> 'top_products' OR position <= 5
"""


def profit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total profit per category, largest first."""
    return total_by(read_table(spark, tables_dir, "retail_orders"), "category", "Profit",
                    "total_profit")


def avg_profit_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean profit per order line for each country, highest first."""
    return mean_by(read_table(spark, tables_dir, "retail_orders"), "Country", "Profit",
                   "avg_profit_per_order")


def top_products_by_quantity(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with most units ordered (a sum of quantities)."""
    return top_by_total(read_table(spark, tables_dir, "retail_orders"), "Product",
                        "Order_Quantity", "total_quantity", k)


def retail_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales table as CSV with a header, then read it back by
    header names with the export's column types; every value survives."""
    path = scratch_path(spark, "retail-csv")
    write_csv(read_table(spark, tables_dir, "retail_orders"), path)
    return read_csv(spark, path, schema=RETAIL_SCHEMA)


def retail_csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`retail_csv_scan`, with column types inferred by Spark from
    the data (one extra pass) instead of given."""
    path = scratch_path(spark, "retail-csv")
    write_csv(read_table(spark, tables_dir, "retail_orders"), path)
    return read_csv(spark, path, infer_schema=True)


def read_report(spark: SparkSession, path: str, group: str, measure: str) -> DataFrame:
    """Read one written report back."""
    return read_csv(spark, path, schema=f"`{group}` STRING, `{measure}` DOUBLE, position INT")


def retail_report_job(spark: SparkSession, source: str, destination: str,
                      schema: str | None = RETAIL_SCHEMA, infer_schema: bool = False,
                      top: int = 5, show: bool = True) -> DataFrame:
    """Read the sales export (CSV with a header), write the three reports to
    ``<destination>/<report>`` as CSV with a header (replacing earlier
    output), print each and return them in long form: ``report,
    group_value, measure, position``.

    The three aggregations share one scan and one shuffle (grouping sets);
    the small aggregated table is cached while the reports are written.
    """
    sales = read_csv(spark, source, schema=schema, infer_schema=infer_schema and schema is None)
    # The aggregated measures (one row per group) are cached: every report,
    # its preview and the top-k all read them, so the export is scanned once.
    measures = retail_report_measures(sales).persist()
    rows = retail_report_rows(measures, top=top)
    try:
        parts = []
        for report, group, measure in RETAIL_REPORTS:
            out = (rows.where(F.col("report") == report)
                   .orderBy("position")
                   .select(F.col("group_value").alias(group), F.col("measure").alias(measure),
                           "position"))
            path = f"{destination.rstrip('/')}/{report}"
            write_csv(out, path)
            if show:
                preview(out, truncate=False)
            parts.append(read_report(spark, path, group, measure).select(
                F.lit(report).alias("report"), F.col(group).alias("group_value"),
                F.col(measure).alias("measure"), "position"))
    finally:
        measures.unpersist()
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Retail sales reports from a CSV export.")
    parser.add_argument("source", help="CSV file or folder with a header line")
    parser.add_argument("destination", help="folder for the three report folders")
    parser.add_argument("--infer-schema", action="store_true",
                        help="infer column types instead of using the export's layout")
    parser.add_argument("--top", type=int, default=5)
    args = parser.parse_args(argv)
    spark = build_session("retail-report")
    retail_report_job(spark, args.source, args.destination,
                      schema=None if args.infer_schema else RETAIL_SCHEMA,
                      infer_schema=args.infer_schema, top=args.top).count()
    spark.stop()


if __name__ == "__main__":
    main()
