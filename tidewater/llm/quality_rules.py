"""Reject low-quality documents by a table of thresholds.

Every measure is a Spark SQL expression over the words or lines of a text, and
the threshold table compiles into one projection; no user function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import SPACES, documents

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "as", "with", "be", "at", "by", "this", "from", "or", "an",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "est", "que", "pour", "dans", "qui", "par", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "nicht", "ist", "auf", "ein", "eine", "als", "für", "dem",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como",
)


#: Marks of code, markup and debris.
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """Keep texts whose ``measure`` lies between ``least`` and ``most`` (None: no limit)."""

    measure: str
    least: float | None
    most: float | None


#: Measures that end in ``_ratio`` are shares; see :func:`measured` for each.
RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.05),
    Rule("stop_word_ratio", 0.05, None),
    Rule("dup_line_ratio", None, 0.5),
)


def _step(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator. Spark never merges expressions
    across it, so that later steps read an array instead of building it again
    for each of its elements."""
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def measured(docs: DataFrame) -> DataFrame:
    """Measure the ``text`` of each row.

    Returns ``doc`` (the whole input row, whatever its columns) and
    ``measures``: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words
    in three-word windows found twice or more), ``n_stop_words``, and the
    ratios that rules test. A null text measures as an empty one; ratios of
    nothing are 0. Repeated rows are measured alike.
    """
    text = F.coalesce("doc.text", F.lit(""))
    df = _step(docs.select(F.struct("*").alias("doc")),
               words=F.array_remove(F.split(text, f"[{SPACES}]+"), ""),
               lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")))
    words, windows, repeats = F.col("words"), F.col("windows"), F.col("repeats")
    # A window is one long, its hash above its position: sorted, equal windows stand side by side. The hash keeps
    # 64 bits less those of the number of words, 44 bits in a text of a million words.
    df = _step(df, place_bits=F.length(F.bin(F.size(words))))
    shift = lambda kind, value: F.call_function(kind, value, F.col("place_bits"))
    df = _step(df, windows=F.sort_array(F.transform(words, lambda word, i: shift(
        "shiftleft", F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))).bitwiseOR(i.cast("long")))))
    equal = lambda window, i: F.coalesce(shift("shiftrightunsigned", window.bitwiseXOR(F.get(windows, i))) == 0, F.lit(False))
    df = _step(df, repeats=F.sort_array(F.transform(
        F.filter(windows, lambda window, i: equal(window, i - 1) | equal(window, i + 1)),
        lambda window: window.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1).cast("int"))))
    # A repeated window counts the words up to the next one, three at most.
    covered = F.aggregate(F.transform(repeats, lambda at, i: F.least(F.lit(3), F.get(repeats, i + 1) - at)),
                          F.lit(0), lambda total, n: total + n)
    df = _step(
        df,
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=(F.length(text) - F.length(reduce(lambda t, symbol: F.replace(t, F.lit(symbol), F.lit("")), SYMBOLS, text))).cast("long"),
        n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=covered.cast("long"),
        n_stop_words=F.size(F.filter(words, lambda word: word.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long"))
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    return df.select("doc", F.struct(
        *counts,
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_ratio")).alias("measures"))


def passes(rules: Sequence[Rule]) -> Column:
    """Compile a table of rules into one condition on ``measures``."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col("measures")[rule.measure]
        if rule.least is not None:
            verdict = verdict & (value >= rule.least)
        if rule.most is not None:
            verdict = verdict & (value <= rule.most)
    return verdict


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc``, its ``measures`` and whether it passes all ``rules`` (``kept``)."""
    return measured(docs).withColumn("kept", passes(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to train on."""
    m = F.col("measures")
    return judged(documents(spark, tables_dir)).select(
        "doc.doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        ((m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])).alias("base_failed"), "kept",
        *(m[c].alias(c) for c in ("mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio")))
