"""Products that the same users buy."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.transaction_table import TRANSACTION_TABLE_SQL, stored_transactions
from tidewater.session import build_session, materialize, scratch_path
from tidewater.sources.files import write_parquet

PRODUCT_PAIRS_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, product_id FROM ({TRANSACTION_TABLE_SQL})),
buyers AS (SELECT product_id, COUNT(*) AS users FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS users_both
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, a.users AS users_a, b.users AS users_b, users_both,
       users_both * (SELECT COUNT(DISTINCT user_id) FROM bought)::DOUBLE / (a.users * b.users) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
"""


def product_pairs(transactions: DataFrame, blocks: int = 8) -> DataFrame:
    """For each two products with a shared buyer: ``product_a, product_b`` (the lesser
    first), how many users bought each and both, and ``lift``, by how much the
    shared buyers exceed chance.

    A user counts once for a product. The products of a user are dealt to ``blocks``
    blocks, and each two blocks meet in a task of their own, so that a user who buys
    very many products is worked on by several.
    """
    bought = materialize(transactions.select("user_id", "product_id").where("user_id IS NOT NULL AND product_id IS NOT NULL").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("users"))
    everyone = bought.select("user_id").distinct().count()
    block = F.pmod(F.xxhash64("product_id"), F.lit(blocks))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    first = bought.select("user_id", F.col("product_id").alias("product_a"), block.alias("of_a"), every_block.alias("of_b"))
    second = bought.select("user_id", F.col("product_id").alias("product_b"), block.alias("of_b"), every_block.alias("of_a"))
    both = first.join(second, ["user_id", "of_a", "of_b"]).where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("users_both"))
    counted = lambda side: buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("users").alias(f"users_{side}"))
    return both.join(counted("a"), "product_a").join(counted("b"), "product_b").select(
        "product_a", "product_b", "users_a", "users_b", "users_both",
        (F.col("users_both") * F.lit(float(everyone)) / (F.col("users_a") * F.col("users_b"))).alias("lift"))


def product_pairs_job(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Write the pairs of a transaction table as Parquet, replacing earlier output, and return them."""
    write_parquet(product_pairs(spark.read.parquet(source)), destination, mode="overwrite")
    return spark.read.parquet(destination)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs of products of all recorded transactions."""
    return product_pairs_job(spark, stored_transactions(spark, tables_dir), scratch_path(spark, "product-pairs"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Find products that the same users buy.")
    parser.add_argument("transactions", help="Parquet folder of the transaction table")
    parser.add_argument("destination", help="Parquet folder for the pairs (replaced)")
    args = parser.parse_args(argv)
    spark = build_session("product-pairs")
    product_pairs_job(spark, args.transactions, args.destination)
    spark.stop()


if __name__ == "__main__":
    main()
