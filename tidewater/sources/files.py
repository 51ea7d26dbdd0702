"""File sources and sinks: Parquet tables, text lines, CSV and key/value text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect used for both reading and writing, chosen so that a write
# followed by a read returns every value unchanged: quotes are doubled inside
# quoted fields, surrounding spaces are kept, null is an empty field and the
# empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}

# On reading, an unquoted empty field is null and a quoted empty field ("")
# is the empty string. Spark compares every field with the null marker after
# unquoting, so the reader's marker must be a text no real field holds.
CSV_READ_NULL_MARKER = "\u0000"

#: Session setting that lets small scans be spread over all task slots.
SPREAD_SETTING = "spark.tidewater.spreadScans"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task
    slots (a small table in one file) round-robin over all slots, so that
    expensive per-row work (parsing, tokenising) runs in parallel. This costs
    a shuffle of the table, so it happens only in sessions that set
    ``SPREAD_SETTING`` to ``true``."""
    if df.sparkSession.conf.get(SPREAD_SETTING, "false") != "true":
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``.

    ``spread_rows`` applies :func:`spread`, worth it before expensive per-row
    work (tokenising, parsing); joins and aggregations shuffle anyway.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows else df


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``).

    By default a line ends at ``\\n``, ``\\r\\n`` or ``\\r``; pass
    ``line_sep='\\n'`` to split on line feeds only and keep carriage returns.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer_schema: bool = False, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the header must name the schema's columns (checked, not
    assumed) and values are parsed to the given types without an extra pass.
    With ``infer_schema=True`` Spark samples the data to pick the types.
    Otherwise every column is a string.

    Quoted values may hold line feeds, for which a file is read by one task.
    ``multi_line=False`` reads exports without any in several tasks per file.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "nullValue": CSV_READ_NULL_MARKER, "multiLine": str(multi_line).lower()})
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header line; values holding separators or quotes are
    quoted. ``mode='overwrite'`` replaces an existing folder. Files hold a
    million rows at most, since each is read back by one task."""
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=1_000_000).csv(path)


def write_key_value_text(df: DataFrame, key: str, value: str, path: str,
                         mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines, the layout of Hadoop's text output."""
    df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
              .alias("value")).write.mode(mode).text(path)


def read_key_value_text(spark: SparkSession, path: str, key: str = "key",
                        value: str = "value") -> DataFrame:
    """Read ``key<TAB>value`` lines back into two string columns."""
    parts = F.split(F.col("value"), "\t", 2)
    return read_text_lines(spark, path, line_sep="\n").select(
        parts.getItem(0).alias(key), parts.getItem(1).alias(value))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; by default an existing path is an error."""
    df.write.mode(mode).parquet(path)


def folder(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a folder, created when absent."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = made.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(made)
    return files, made


def preview(df: DataFrame, n: int = 20, truncate: bool | int = True) -> None:
    """Print the first ``n`` rows."""
    df.show(n, truncate=truncate)
