"""Property tests: the Spark expressions against plain-Python versions on
generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions.numbers import decimal_number, truncated_integer
from tidewater.functions.text import normalized_words, utf16_length

JAVA_WHITESPACE = " \t\n\x0b\f\r"
ALPHABET = st.sampled_from(list("abcXYZ -'’é0189\t\n\r\x0b\fΩ😀.,+eE"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _words(text):
    kept = "".join(ch for ch in text.lower() if "a" <= ch <= "z" or ch in JAVA_WHITESPACE)
    return [w for w in re.split(r"[ \t\n\x0b\f\r]+", kept) if w]


def _decimal(text):
    t = text.strip(JAVA_WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


def _truncated(text):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(JAVA_WHITESPACE))
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


@SETTINGS
@given(TEXTS)
def test_normalized_words_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalized_words("t")).collect()]
    assert got == [_words(t) for t in texts]


@SETTINGS
@given(TEXTS)
def test_utf16_length_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(utf16_length("t")).collect()]
    assert got == [len(t.encode("utf-16-le")) // 2 for t in texts]


NUMBERS = st.lists(st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ \t]?\Z"),
    st.text(alphabet=st.sampled_from(list("0123456789.+-eE xNaIfy")), max_size=8)),
    min_size=1, max_size=40)


@SETTINGS
@given(NUMBERS)
def test_number_readings_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(decimal_number("v"), truncated_integer("v")).collect()
    assert [r[0] for r in got] == [_decimal(v) for v in values]
    assert [r[1] for r in got] == [_truncated(v) for v in values]
