"""Every version of each user over the deliveries, with the loads between which
it was the current one."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.users import fresh_database, user_rows
from tidewater.session import build_session, materialize
from tidewater.sources.catalog import ensure_database, ensure_table

HISTORY_COLUMNS = "id BIGINT, version INT, name STRING, age INT, from_load INT, to_load INT"

USERS_HISTORY_SQL = """
WITH loads AS (
  SELECT id, name, age, load_no FROM user_rows
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, load_no ORDER BY age DESC NULLS LAST, name DESC NULLS LAST) = 1
), versions AS (
  SELECT * FROM loads
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY load_no) = 1
    OR name IS DISTINCT FROM LAG(name) OVER (PARTITION BY id ORDER BY load_no)
    OR age IS DISTINCT FROM LAG(age) OVER (PARTITION BY id ORDER BY load_no)
)
SELECT id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, name, age, load_no AS from_load, LEAD(load_no) OVER w AS to_load
FROM versions WINDOW w AS (PARTITION BY id ORDER BY load_no)
"""


def user_versions(deliveries: DataFrame) -> DataFrame:
    """The versions (as HISTORY_COLUMNS) of delivered rows ``id, name, age, load_no``.

    Of a user's rows in one load the one with the greatest age, then the greatest
    name counts, nulls lowest. A version begins where name or age differ from the
    user's load before.
    """
    loads = deliveries.groupBy("id", "load_no").agg(F.max(F.struct("age", "name")).alias("row"))
    by_load = Window.partitionBy("id").orderBy("load_no")
    begins = (F.row_number().over(by_load) == 1) | ~F.col("row").eqNullSafe(F.lag("row").over(by_load))
    return loads.withColumn("begins", begins).where("begins").select(
        "id", F.row_number().over(by_load).alias("version"), "row.name", "row.age",
        F.col("load_no").alias("from_load"), F.lead("load_no").over(by_load).alias("to_load"))


def users_history_job(spark: SparkSession, deliveries: DataFrame, database: str = "users_db",
                      table: str = "users_history", location: str | None = None) -> DataFrame:
    """Bring the history table, created when absent, up to date with delivered rows
    and return it.

    What the table holds counts as deliveries in the loads where its versions
    began, so that loads delivered again change nothing. The new history is stored
    in the checkpoint folder before it replaces the table's.
    """
    ensure_database(spark, database, location)
    qualified = f"{database}.{table}"
    ensure_table(spark, qualified, HISTORY_COLUMNS)
    known = spark.table(qualified).select("id", "name", "age", F.col("from_load").alias("load_no"))
    versions = materialize(user_versions(known.union(deliveries.select("id", "name", "age", "load_no"))))
    versions.write.insertInto(qualified, overwrite=True)
    return spark.table(qualified)


def recorded_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all deliveries in a new table."""
    database, location = fresh_database(spark)
    return users_history_job(spark, user_rows(spark, tables_dir), database, location=location)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keep the versions of delivered users in a history table.")
    parser.add_argument("rows", help="Parquet folder of delivered rows (id, name, age, load_no)")
    parser.add_argument("--database", default="users_db")
    parser.add_argument("--table", default="users_history")
    parser.add_argument("--location", help="location of a new database")
    parser.add_argument("--hive", action="store_true", help="use the Hive catalog")
    args = parser.parse_args(argv)
    spark = build_session("users-history", hive_support=args.hive)
    users_history_job(spark, spark.read.parquet(args.rows), args.database, args.table, args.location)
    spark.stop()


if __name__ == "__main__":
    main()
