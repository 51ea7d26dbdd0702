"""Sessions of users: runs of transactions without a long pause between them."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.transaction_table import TRANSACTION_TABLE_SQL, stored_transactions
from tidewater.session import build_session, scratch_path
from tidewater.sources.files import write_parquet

TRANSACTION_SESSIONS_SQL = f"""
WITH tx AS ({TRANSACTION_TABLE_SQL}), marked AS (
  SELECT *, CASE WHEN event_time - LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM tx
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS transaction_count, SUM(amount) AS total_amount
FROM numbered GROUP BY user_id, session
"""


def _joined(parts: DataFrame, keys: list[str], pause: str) -> DataFrame:
    """Join parts of sessions of one key that lie no more than the pause apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > end + F.expr(f"INTERVAL {pause}"), F.lit(True))
    return parts.withColumn("_begins", begins.cast("int")) \
        .withColumn("_session", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*keys, "_session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                        F.sum("transaction_count").alias("transaction_count"), F.sum("total_amount").alias("total_amount"))


def sessions(transactions: DataFrame, pause: str = "30 minutes", key: str = "user_id") -> DataFrame:
    """``<key>, session_start, session_end, transaction_count, total_amount``.

    A session ends when more than ``pause`` goes by without a transaction; exactly
    the pause doesn't end it. Rows without ``event_time`` belong to none. Each
    user's hours are worked on apart and their sessions joined afterwards, so that
    no task holds all transactions of a very busy user.
    """
    parts = transactions.where("event_time IS NOT NULL").select(
        key, F.floor(F.unix_seconds("event_time") / 3600).alias("_hour"), F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"), F.lit(1).cast("bigint").alias("transaction_count"), F.col("amount").alias("total_amount"))
    return _joined(_joined(parts, [key, "_hour"], pause), [key], pause).drop("_session")


def transaction_sessions_job(spark: SparkSession, source: str, destination: str, pause: str = "30 minutes") -> DataFrame:
    """Write the sessions of a transaction table as Parquet, replacing earlier output, and return them."""
    write_parquet(sessions(spark.read.parquet(source), pause), destination, mode="overwrite")
    return spark.read.parquet(destination)


def transaction_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions of all recorded transactions."""
    return transaction_sessions_job(spark, stored_transactions(spark, tables_dir), scratch_path(spark, "transaction-sessions"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Total the sessions of users.")
    parser.add_argument("transactions", help="Parquet folder of the transaction table")
    parser.add_argument("destination", help="Parquet folder for the sessions (replaced)")
    parser.add_argument("--pause", default="30 minutes", help="time without transactions that ends a session")
    args = parser.parse_args(argv)
    spark = build_session("transaction-sessions")
    transaction_sessions_job(spark, args.transactions, args.destination, args.pause)
    spark.stop()


if __name__ == "__main__":
    main()
