"""Word tokens and word frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import normalized_words
from tidewater.operators.ranking import top_k


def line_tokens(lines: DataFrame, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per normalised word occurrence: ``*keep, position, word``.

    ``position`` is the 1-based index of the word among the kept words of its
    line; a line without words gives no row.
    """
    exploded = lines.select(*keep, F.posexplode(normalized_words(text)).alias("pos", "word"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_counts(lines: DataFrame, text: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each normalised word, optionally per ``by`` columns:
    ``*by, word, count``.

    The count is a partial-then-final aggregation, so a very frequent word is
    summed inside each map task before the shuffle and never concentrates its
    raw occurrences in one task.
    """
    words = lines.select(*by, F.explode(normalized_words(text)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in byte order: ``word, count, rank``."""
    return top_k(counts, "count", ["word"], k, rank_col="rank").select(
        "word", "count", F.col("rank").cast("int").alias("rank"))
