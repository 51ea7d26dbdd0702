"""A users catalog table: created when absent, appended to on every load,
queried with SQL.

The table ``<database>.users (id BIGINT, name STRING, age INT)`` is an
unpartitioned Parquet table. Loads append by column position and enforce no
key, so a re-delivered load is stored twice.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import build_session, scratch_path
from tidewater.sources.catalog import (append_rows, ensure_database, ensure_table, rows_over,
                                       select_all)
from tidewater.sources.files import read_table

USERS_COLUMNS = "id BIGINT, name STRING, age INT"
AGE_THRESHOLD = 26

USERS_TABLE_JOB_SQL = "SELECT id, name, age FROM user_rows"
USERS_OVER_AGE_SQL = "SELECT id, name, age FROM user_rows WHERE age > 26"
USERS_BY_LOAD_SQL = "SELECT id, name, age, load_no, COUNT(*) OVER (ORDER BY load_no) AS table_rows FROM user_rows"
USERS_RERUN_APPEND_SQL = "SELECT id, name, age FROM user_rows UNION ALL SELECT id, name, age FROM user_rows"


def load_users(spark: SparkSession, rows: DataFrame, database: str = "users_db",
               table: str = "users", columns_ddl: str = USERS_COLUMNS,
               location: str | None = None, hive_format: bool = False) -> str:
    """Create the database and table when absent and append ``rows``, whose
    columns are taken by position. Returns the qualified table name."""
    ensure_database(spark, database, location)
    qualified = f"{database}.{table}"
    ensure_table(spark, qualified, columns_ddl, hive_format=hive_format)
    append_rows(rows, qualified)
    return qualified


def users_table_job(spark: SparkSession, deliveries: DataFrame, database: str = "users_db",
                    table: str = "users", location: str | None = None,
                    threshold: int = AGE_THRESHOLD, show: bool = False) -> tuple[DataFrame, DataFrame]:
    """Append the delivered user rows (``id, name, age``; delivery columns
    such as a load number are not stored) and query the table: returns
    (every row via SQL, rows with age above ``threshold`` via a scan by
    name)."""
    if "load_no" in deliveries.columns:
        # Rows go in delivery order within each write task; no shuffle.
        deliveries = deliveries.sortWithinPartitions("load_no")
    qualified = load_users(spark, deliveries.select("id", "name", "age"), database, table,
                           location=location)
    everything = select_all(spark, qualified)
    over = rows_over(spark, qualified, "age", threshold)
    if show:
        everything.show()
        over.show()
    return everything, over


def fresh_database(spark: SparkSession, prefix: str = "users_db") -> tuple[str, str]:
    """A database name and location not used before, for a run that must
    start from a new table."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}", scratch_path(spark, prefix)


def user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_rows")


def users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table after one load into a new table."""
    database, location = fresh_database(spark)
    everything, _ = users_table_job(spark, user_rows(spark, tables_dir), database,
                                    location=location)
    return everything


def users_over_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of a new table, loaded once, with age over 26, read by name."""
    database, location = fresh_database(spark)
    _, over = users_table_job(spark, user_rows(spark, tables_dir), database, location=location)
    return over


def users_rerun_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after the same load ran twice: every row stored twice."""
    database, location = fresh_database(spark)
    rows = user_rows(spark, tables_dir)
    users_table_job(spark, rows, database, location=location)
    everything, _ = users_table_job(spark, rows, database, location=location)
    return everything


def users_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new table filled one load at a time, in order of ``load_no``, which it
    stores too: its rows, each with ``table_rows``, the table's row count right
    after the row's load."""
    database, location = fresh_database(spark)
    deliveries = user_rows(spark, tables_dir).select("id", "name", "age", "load_no")
    counts = []
    for (load_no,) in deliveries.select("load_no").distinct().orderBy("load_no").collect():
        table = load_users(spark, deliveries.where(F.col("load_no") == load_no), database,
                           columns_ddl=f"{USERS_COLUMNS}, load_no INT", location=location)
        counts.append((load_no, spark.table(table).count()))
    if not counts:
        return deliveries.withColumn("table_rows", F.lit(0).cast("bigint"))
    after = spark.createDataFrame(counts, "load_no int, table_rows bigint")
    return spark.table(table).join(after, "load_no").select("id", "name", "age", "load_no", "table_rows")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Append delivered users to a catalog table.")
    parser.add_argument("rows", help="Parquet folder of delivered rows (id, name, age, ...)")
    parser.add_argument("--database", default="users_db")
    parser.add_argument("--table", default="users")
    parser.add_argument("--location", help="location of a new database")
    parser.add_argument("--threshold", type=int, default=AGE_THRESHOLD)
    parser.add_argument("--hive", action="store_true", help="use the Hive catalog")
    args = parser.parse_args(argv)
    spark = build_session("users-table", hive_support=args.hive)
    users_table_job(spark, spark.read.parquet(args.rows), args.database, args.table,
                    args.location, args.threshold, show=True)
    spark.stop()


if __name__ == "__main__":
    main()
