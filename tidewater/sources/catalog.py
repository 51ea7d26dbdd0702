"""Catalog tables: databases, managed Parquet tables, appends and scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Back-quote each part of a (possibly qualified) identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None,
                    make_current: bool = False) -> None:
    """Create the database when absent; an existing one is kept as it is.
    ``make_current`` also switches the session to it (``USE``)."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)
    if make_current:
        spark.catalog.setCurrentDatabase(database)


def ensure_table(spark: SparkSession, table: str, columns_ddl: str,
                 file_format: str = "PARQUET", hive_format: bool = False) -> None:
    """Create an unpartitioned managed table when absent; an existing table
    keeps its rows. ``hive_format`` uses ``STORED AS`` (needs Hive support)."""
    storage = f"STORED AS {file_format}" if hive_format else f"USING {file_format}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_identifier(table)} ({columns_ddl}) {storage}")


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a table by column position. No key is enforced, so
    appending the same rows twice stores them twice."""
    df.write.insertInto(table, overwrite=False)


def select_all(spark: SparkSession, table: str) -> DataFrame:
    """``SELECT *`` of a table through SQL."""
    return spark.sql(f"SELECT * FROM {quote_identifier(table)}")


def scan_where(spark: SparkSession, table: str, condition: Column) -> DataFrame:
    """Open a table by name and keep the rows meeting ``condition``; simple
    comparisons reach the Parquet scan as pushed filters."""
    return spark.table(table).where(condition)


def rows_over(spark: SparkSession, table: str, column: str, threshold) -> DataFrame:
    """Rows of a table whose ``column`` is strictly above ``threshold``."""
    return scan_where(spark, table, F.col(column) > F.lit(threshold))
