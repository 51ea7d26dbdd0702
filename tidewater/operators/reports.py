"""Grouped sales reports: totals, means and top-k per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import global_positions, ordered_report, top_k


def total_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Sum of the non-null ``value`` per distinct ``key`` (null key is a
    group; all-null values give null), largest first."""
    agg = df.groupBy(key).agg(F.sum(value).alias(out))
    return ordered_report(agg, out, [key])


def mean_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of the non-null ``value`` per distinct ``key``, each row weighing
    one, highest first."""
    agg = df.groupBy(key).agg(F.avg(value).alias(out))
    return ordered_report(agg, out, [key])


def top_by_total(df: DataFrame, key: str, value: str, out: str, k: int = 5,
                 rank_col: str = "rank") -> DataFrame:
    """The ``k`` keys with the largest sum of ``value``, numbered from 1."""
    agg = df.groupBy(key).agg(F.sum(value).alias(out))
    ranked = top_k(agg, out, [key], k, rank_col=rank_col)
    return ranked.select(key, out, F.col(rank_col).cast("int").alias(rank_col))


# The three reports of the retail job: name, grouping column, measure name.
RETAIL_REPORTS = (
    ("profit_by_category", "category", "total_profit"),
    ("avg_profit_by_country", "Country", "avg_profit_per_order"),
    ("top_products", "Product", "total_quantity"),
)


def retail_report_measures(sales: DataFrame, category: str = "category",
                           country: str = "Country", product: str = "Product",
                           profit: str = "Profit", quantity: str = "Order_Quantity") -> DataFrame:
    """All three retail aggregations in a single pass over the sales rows.

    One grouping-sets aggregation computes profit per category, mean profit
    per country and units per product together, so the input is scanned and
    shuffled once instead of three times. Returns ``report, group_value,
    measure``, one row per group of each report.
    """
    g = sales.groupingSets([[category], [country], [product]], category, country, product).agg(
        F.sum(profit).alias("_profit_sum"),
        F.avg(profit).alias("_profit_avg"),
        F.sum(quantity).alias("_quantity_sum"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets a bit for every column not in the grouping set, in
    # column order (category, country, product): 3 = category, 5 = country,
    # 6 = product.
    return g.select(
        F.when(F.col("_gid") == 3, F.lit("profit_by_category"))
         .when(F.col("_gid") == 5, F.lit("avg_profit_by_country"))
         .otherwise(F.lit("top_products")).alias("report"),
        F.when(F.col("_gid") == 3, F.col(category))
         .when(F.col("_gid") == 5, F.col(country))
         .otherwise(F.col(product)).cast("string").alias("group_value"),
        F.when(F.col("_gid") == 3, F.col("_profit_sum").cast("double"))
         .when(F.col("_gid") == 5, F.col("_profit_avg"))
         .otherwise(F.col("_quantity_sum").cast("double")).alias("measure"),
    )


def retail_report_rows(measures: DataFrame, top: int = 5) -> DataFrame:
    """Positions for the long-form reports of :func:`retail_report_measures`:
    every category and country, and the ``top`` products.

    ``report, group_value, measure, position``. The measures are read twice
    (full reports and top-k), so pass a cached or materialised table when
    they come from a large input.
    """
    cols = ["report", "group_value", "measure", F.col("position").cast("int").alias("position")]
    full = global_positions(measures.where(F.col("report") != "top_products"), "measure",
                            ["group_value"], group="report")
    products = top_k(measures.where(F.col("report") == "top_products"), "measure",
                     ["group_value"], top, rank_col="position")
    return full.select(*cols).unionByName(products.select(*cols))
