"""CSV lines of ``category,value`` and counts of values above a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_number, truncated_integer

# CSV dialect of the landed lines: comma separator, double-quote quoting with
# doubled quotes inside, no trimming.
LINE_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_rows_from_lines(lines: DataFrame, columns: Sequence[str] = ("category", "value"),
                        line: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse text lines as CSV under given column names, every value a string.

    Lines equal to the header (the column names joined by commas) are
    removed wherever they occur, so files that each start with a header, or
    a stream that repeats it after a restart, give no header rows. Empty and
    null lines are skipped. Extra fields are ignored; missing or empty fields
    are null.
    """
    header = ",".join(columns)
    schema = ", ".join(f"`{c}` string" for c in columns)
    src = F.col(line)
    parsed = F.from_csv(src, schema, LINE_CSV_OPTIONS)
    rows = lines.where(src.isNotNull() & (src != F.lit("")) & (src != F.lit(header)))
    # The parse runs inside a one-row generator, below which no later filter on the fields copies it.
    rows = rows.select(*keep, F.inline(F.array(parsed)).alias(*(f"_{c}" for c in columns)))
    return rows.select(*keep, *[F.nullif(F.col(f"_{c}"), F.lit("")).alias(c) for c in columns])


def value_test(value: Column, threshold: float, truncate: bool) -> Column:
    """True when the text ``value`` is a number above ``threshold``.

    ``truncate=False`` reads a finite decimal number (exponent allowed);
    ``truncate=True`` cuts a plain decimal to its 32-bit integer part first.
    """
    if truncate:
        return F.coalesce(truncated_integer(value) > F.lit(threshold), F.lit(False))
    return F.coalesce(decimal_number(value) > F.lit(threshold), F.lit(False))


def rows_above(rows: DataFrame, value: str = "value", threshold: float = 100,
               truncate: bool = False, number: str | None = "number") -> DataFrame:
    """Rows whose text ``value`` passes :func:`value_test`, with the number
    read from it in ``number`` (the decimal reading)."""
    kept = rows.where(value_test(F.col(value), threshold, truncate))
    if number:
        reading = truncated_integer(value).cast("double") if truncate else decimal_number(value)
        kept = kept.withColumn(number, reading)
    return kept


def counts_above(rows: DataFrame, category: str = "category", value: str = "value",
                 threshold: float = 100, truncate: bool = False) -> DataFrame:
    """Rows per category whose value passes :func:`value_test`; a category
    without a passing row is absent. ``category, count``."""
    kept = rows.where(value_test(F.col(value), threshold, truncate))
    return kept.groupBy(category).agg(F.count(F.lit(1)).alias("count"))
