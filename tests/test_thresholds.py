import re


from tidewater.functions.numbers import decimal_number, truncated_integer
from tidewater.operators.thresholds import counts_above, csv_rows_from_lines, rows_above
from tidewater.sources.topic import Topic, publish
from tidewater.streaming.landing import landed_lines, start_landing

VALUES = ["101", "200.", " 150 ", "+120", "100.5", "1e3", "3000000000", "100", "abc", "", None,
          "NaN", "Infinity", "0x1F", "1d", "-500", "\t250\r", "1e400", "99.999", "101.0", "n/a",
          "00150", "2147483648", "-2147483648.7", "1.5E2", "+.5", "12 3"]


def _decimal(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


def _truncated(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def test_number_readings_against_python(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    got = df.select(decimal_number("v"), truncated_integer("v")).collect()
    assert [r[0] for r in got] == [_decimal(v) for v in VALUES]
    assert [r[1] for r in got] == [_truncated(v) for v in VALUES]


def test_threshold_examples(spark):
    df = spark.createDataFrame([("A", v) for v in VALUES], "category string, value string")
    numeric = {r.value for r in rows_above(df).collect()}
    assert {"101", "200.", " 150 ", "+120", "100.5", "1e3", "3000000000"} <= numeric
    assert not numeric & {"100", "abc", "", "NaN", "Infinity", "0x1F", "1d", "1e400"}
    trunc = {r.value for r in rows_above(df, truncate=True).collect()}
    assert {"101", "200.", " 150 ", "+120", "101.0"} <= trunc
    assert not trunc & {"100.5", "1e3", "3000000000", "NaN", "abc", ""}


def test_csv_lines_headers_quotes_and_missing_fields(spark):
    # made-up landed lines for the test, including broken ones
    lines = ["category,value", "A,150", '"B,x",200', '"q""t",7,extra', "C", "D,", "", ",5",
             "category,value", " e ,300 ", None]
    df = spark.createDataFrame([(l,) for l in lines], "value string")
    got = [tuple(r) for r in csv_rows_from_lines(df).collect()]
    assert got == [("A", "150"), ("B,x", "200"), ('q"t', "7"), ("C", None), ("D", None),
                   (None, "5"), (" e ", "300 ")]


def test_counts_above_groups_exactly(spark):
    df = spark.createDataFrame([("QX", "150"), ("qx", "150"), ("QX ", "101"), (None, "500"),
                                ("QX", "150"), ("BR", "50")], "category string, value string")
    got = {r.category: r["count"] for r in counts_above(df).collect()}
    assert got == {"QX": 2, "qx": 1, "QX ": 1, None: 1}


def test_two_batch_landing_keeps_every_row_and_restart_lands_once(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    landing, ck = f"{workdir}/landing", f"{workdir}/ck"
    first = spark.createDataFrame([("category,value",), ("A,150",), ("B,50",)], "v string")
    publish(first, topic, None, "v")
    start_landing(spark, topic, landing, ck).awaitTermination()
    second = spark.createDataFrame([("category,value",), ("A,170",), ("C,300",), ("",)], "v string")
    publish(second, topic, None, "v")
    start_landing(spark, topic, landing, ck).awaitTermination()
    start_landing(spark, topic, landing, ck).awaitTermination()
    lines = sorted(r.value for r in landed_lines(spark, landing).collect())
    assert lines == sorted(["category,value", "A,150", "B,50", "category,value", "A,170",
                            "C,300", ""])
    counts = counts_above(csv_rows_from_lines(landed_lines(spark, landing)))
    assert {r.category: r["count"] for r in counts.collect()} == {"A": 2, "C": 1}


def test_text_after_a_number_is_no_number(spark):
    from tidewater.functions.numbers import decimal_number, truncated_integer
    rows = spark.createDataFrame([("150\x85",), ("150\u2028",), ("150",), ("150\n",)], "v string")
    assert [tuple(r) for r in rows.select(decimal_number("v"), truncated_integer("v")).collect()] == [
        (None, None), (None, None), (150.0, 150), (150.0, 150)]


def test_large_csv_files_are_read_by_several_tasks(spark, workdir):
    from tidewater.sources.files import read_csv, write_csv
    rows = spark.createDataFrame([(f'a "{i}", b', None if i % 2 else "") for i in range(20_000)], "x string, y string").coalesce(1)
    write_csv(rows, f"{workdir}/plain")
    write_csv(spark.createDataFrame([("two\nlines", "z")], "x string, y string"), f"{workdir}/lines")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        split = read_csv(spark, f"{workdir}/plain", multi_line=False)
        assert split.rdd.getNumPartitions() > 3
        assert split.exceptAll(rows).count() == rows.exceptAll(split).count() == 0
        assert read_csv(spark, f"{workdir}/plain").rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in read_csv(spark, f"{workdir}/lines").collect()] == [("two\nlines", "z")]
