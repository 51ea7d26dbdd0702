"""Reading the corpus tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path
from tidewater.sources.files import read_table

#: White space that separates words, inside a regular expression's class.
SPACES = r" \t-\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


#: Folders of the tables that :func:`stored` wrote and :func:`drop_stored` has not deleted.
STORED: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table to the shared checkpoint folder and read it back.

    It is then computed once however often it is used, a lost executor costs
    no recomputation, and the planner knows its size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    STORED.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession, paths: list[str]) -> None:
    """Delete some tables of STORED, once nothing reads them any more."""
    for path in paths:
        STORED.remove(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
