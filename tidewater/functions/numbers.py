"""Reading numbers out of free text.

Two readings are offered for a threshold test on a text column:

* ``decimal_number`` – the text, trimmed, must be a finite decimal number:
  optional sign, digits, an optional fraction, an optional exponent. Hex,
  ``NaN``, ``Infinity`` and Java's ``1d``/``1f`` suffixes are rejected.
* ``truncated_integer`` – the reading of an engine that casts text to a
  32-bit integer without ANSI mode: optional sign, digits and an optional
  dot with digits; the fraction is cut off and the integer part must fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import trim_whitespace

DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
TRUNCATABLE_NUMBER = r"\A([+-]?[0-9]+)(\.[0-9]*)?\z"


def decimal_number(col: Column | str) -> Column:
    """The finite double a text spells, or null."""
    c = trim_whitespace(F.col(col) if isinstance(col, str) else col)
    value = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncated_integer(col: Column | str) -> Column:
    """The integer part of a plain decimal text as a 32-bit int, or null."""
    c = trim_whitespace(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(TRUNCATABLE_NUMBER),
                  F.regexp_extract(c, TRUNCATABLE_NUMBER, 1).try_cast("int"))
