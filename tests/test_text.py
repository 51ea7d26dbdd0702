import random

from pyspark.sql import functions as F

from tidewater.functions.text import annotated_message, normalized_words, utf16_length, utf8_text
from tidewater.operators.words import line_tokens, top_words, word_counts


def test_word_normalisation_goldens(spark):
    lines = spark.createDataFrame(
        [("Hello world",), ("Hello Hadoop",), ("Goodbye Hadoop",)], "value string")
    got = sorted(tuple(r) for r in word_counts(lines).collect())
    assert got == [("goodbye", 1), ("hadoop", 2), ("hello", 2), ("world", 1)]


def test_characters_are_deleted_not_split(spark):
    df = spark.createDataFrame(
        [("Don't e-mail 42 CAFÉ",), ("",), ("123 !!!",), ("Привет",), (None,),
         ("﻿a\tb\u000bc\rd  e",), ("x’y ok",)], "value string")
    got = [r[0] for r in df.select(normalized_words("value")).collect()]
    assert got == [["dont", "email", "caf"], [], [], [], None, ["a", "b", "c", "d", "e"],
                   ["xy", "ok"]]


def test_line_tokens_positions(spark):
    df = spark.createDataFrame([("p", 1, "  A b  a "), ("p", 2, "!!"), ("q", 1, "z")],
                               "path string, line_no long, value string")
    got = sorted(tuple(r) for r in line_tokens(df, keep=("path", "line_no")).collect())
    assert got == [("p", 1, 1, "a"), ("p", 1, 2, "b"), ("p", 1, 3, "a"), ("q", 1, 1, "z")]


def test_top_words_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = [tuple(r) for r in top_words(counts, 3).orderBy("rank").collect()]
    assert got == [("c", 5, 1), ("a", 2, 2), ("b", 2, 3)]


def test_word_counts_by_path_sum_to_totals(spark):
    rnd = random.Random(7)
    vocab = ["alpha", "Beta", "gam-ma", "don't", "x1y", "  ", "Ωmega"]
    rows = [(f"f{rnd.randint(0, 3)}", " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 8))))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "path string, value string")
    by_path = word_counts(df, by=("path",)).groupBy("word").agg(F.sum("count").alias("n"))
    total = {r.word: r["count"] for r in word_counts(df).collect()}
    assert {r.word: r.n for r in by_path.collect()} == total
    expected = {}
    for _, text in rows:
        cleaned = "".join(ch for ch in text.lower() if ("a" <= ch <= "z") or ch in " \t\n\x0b\f\r")
        for w in cleaned.split():
            expected[w] = expected.get(w, 0) + 1
    assert total == expected


def test_utf16_length_and_annotation(spark):
    df = spark.createDataFrame([("test message 1",), ("a😀",), ("",), (None,), ("é\n\t",)],
                               "m string")
    got = [tuple(r) for r in df.select(utf16_length("m"), annotated_message("m")).collect()]
    assert got == [(14, "Processed: test message 1 (length: 14)"),
                   (3, "Processed: a😀 (length: 3)"),
                   (0, "Processed:  (length: 0)"),
                   (None, None),
                   (3, "Processed: é\n\t (length: 3)")]


def test_utf8_decoding_matches_replacement_decoding(spark):
    # made-up byte strings for the test, many of them deliberately ill-formed
    rnd = random.Random(11)
    samples = [b"ok", b"\xff\xfe", b"\xe2\x82", b"a\xf0\x9f\x98", b"\xed\xa0\x80z", b"\xc3\xa9",
               "😀".encode(), b""]
    samples += [bytes(rnd.randint(0, 255) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(bytearray(b),) for b in samples] + [(None,)], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples] + [None]
