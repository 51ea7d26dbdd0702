"""A users table with one current row per user, kept up to date by deliveries
that may arrive more than once."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.users import fresh_database, user_rows
from tidewater.session import build_session, materialize
from tidewater.sources.catalog import ensure_database, ensure_table

CURRENT_COLUMNS = "id BIGINT, name STRING, age INT, load_no INT"

USERS_MERGE_SQL = """
SELECT id, name, age, load_no FROM user_rows
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY load_no DESC, age DESC NULLS LAST, name DESC NULLS LAST) = 1
"""


def users_merge_job(spark: SparkSession, deliveries: DataFrame, database: str = "users_db",
                    table: str = "current_users", location: str | None = None) -> DataFrame:
    """Merge delivered rows (``id, name, age, load_no``) into the table, created
    when absent, and return it.

    The row of the latest load stays, taken whole; within a load the greatest
    age, then the greatest name, nulls lowest. That is what applying the loads one
    after another gives, so any number of loads takes one pass, and a load
    delivered again or late changes nothing. The merged rows are stored in the
    checkpoint folder before they replace the table's.
    """
    ensure_database(spark, database, location)
    qualified = f"{database}.{table}"
    ensure_table(spark, qualified, CURRENT_COLUMNS)
    rows = spark.table(qualified).union(deliveries.select("id", "name", "age", "load_no"))
    latest = rows.groupBy("id").agg(F.max(F.struct("load_no", "age", "name")).alias("row"))
    merged = materialize(latest.select("id", "row.name", "row.age", "row.load_no"))
    merged.write.insertInto(qualified, overwrite=True)
    return spark.table(qualified)


def merged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries merged into a new table."""
    database, location = fresh_database(spark)
    return users_merge_job(spark, user_rows(spark, tables_dir), database, location=location)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Merge delivered users into a table of current users.")
    parser.add_argument("rows", help="Parquet folder of delivered rows (id, name, age, load_no)")
    parser.add_argument("--database", default="users_db")
    parser.add_argument("--table", default="current_users")
    parser.add_argument("--location", help="location of a new database")
    parser.add_argument("--hive", action="store_true", help="use the Hive catalog")
    args = parser.parse_args(argv)
    spark = build_session("users-merge", hive_support=args.hive)
    users_merge_job(spark, spark.read.parquet(args.rows), args.database, args.table, args.location)
    spark.stop()


if __name__ == "__main__":
    main()
