"""Text expressions: byte decoding, word normalisation and message annotation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Java regular expressions (\s): space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"

# Word normalisation: everything but ASCII letters and white space is deleted
# (not replaced), so "don't" becomes "dont" and "e-mail" becomes "email".
NON_WORD_CHARACTERS = r"[^a-z\s]"
WHITESPACE_RUN = r"\s+"

# Characters outside the Basic Multilingual Plane take two UTF-16 code units.
ANNOTATION_PREFIX = "Processed: "
ANNOTATION_LENGTH_OPEN = " (length: "
ANNOTATION_LENGTH_CLOSE = ")"


def utf8_text(col: Column | str) -> Column:
    """Decode UTF-8 bytes to text, replacing each ill-formed byte sequence
    with U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def normalized_words(col: Column | str) -> Column:
    """Lower-case, delete every character other than a-z and white space,
    split on runs of white space and drop empty tokens.

    Returns ``array<string>``; a null input gives null (no words).
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.regexp_replace(F.lower(c), NON_WORD_CHARACTERS, "")
    return F.array_remove(F.split(cleaned, WHITESPACE_RUN), "")


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count two."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def annotated_message(col: Column | str) -> Column:
    """'Processed: <message> (length: <n>)'; a null message gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(ANNOTATION_PREFIX), c, F.lit(ANNOTATION_LENGTH_OPEN),
                    utf16_length(c).cast("string"), F.lit(ANNOTATION_LENGTH_CLOSE))


def trim_whitespace(col: Column | str) -> Column:
    """Strip the Java white-space characters from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))
