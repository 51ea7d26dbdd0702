"""Streams over a topic folder: no published message is lost or repeated."""

import os
import subprocess
import sys
import time
from pathlib import Path

from pyspark.sql import functions as F

from tidewater.operators.thresholds import csv_rows_from_lines, counts_above
from tidewater.operators.transactions import decode_transactions, parse_errors
from tidewater.sources.files import read_csv, write_csv
from tidewater.sources.topic import Topic, create_topic, publish, read_topic, stream_topic
from tidewater.streaming.annotate import start_message_annotation


def send(spark, topic, *texts):
    publish(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), topic, None, "text")


def landed(spark, topic, workdir):
    query = stream_topic(spark, topic).writeStream.option("checkpointLocation", f"{workdir}/ck") \
        .trigger(availableNow=True).start(f"{workdir}/out", format="parquet")
    query.awaitTermination()
    return sorted(r.v for r in spark.read.parquet(f"{workdir}/out").select(F.col("value").cast("string").alias("v")).collect())


def test_a_segment_with_an_old_file_time_is_read(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    send(spark, topic, "new")
    assert landed(spark, topic, workdir) == ["new"]
    before = set(Path(topic.name).glob("*.parquet"))
    send(spark, topic, "late")
    old = time.time() - 8 * 86400
    for path in set(Path(topic.name).glob("*.parquet")) - before:
        os.utime(path, (old, old))
    assert landed(spark, topic, workdir) == ["late", "new"]


def test_latest_reads_every_segment_that_arrives_after_the_start(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    create_topic(spark, topic)
    send(spark, topic, "before")

    def annotated():
        start_message_annotation(spark, topic, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
        return sorted(r.message for r in spark.read.schema("message string").parquet(f"{workdir}/out").collect())

    assert annotated() == []
    present = set(Path(topic.name).glob("*.parquet"))
    send(spark, topic, "after")
    same = min(p.stat().st_mtime for p in present)
    for path in set(Path(topic.name).glob("*.parquet")) - present:
        os.utime(path, (same, same))  # written before the start, committed after it
    assert annotated() == ["after"]


CONSOLE_JOB = """
import sys
from tidewater.session import build_session
from tidewater.sources.topic import Topic
from tidewater.streaming.annotate import start_message_annotation
spark = build_session(master="local[2]")
start_message_annotation(spark, Topic(sys.argv[1]), None, sys.argv[2], starting="earliest", console=True).awaitTermination()
"""


def test_the_console_shows_every_message(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    send(spark, topic, *(f"message-{i:04d}." for i in range(1100)))
    shown = subprocess.run([sys.executable, "-c", CONSOLE_JOB, topic.name, f"{workdir}/ck"], cwd=Path(__file__).parents[1],
                           capture_output=True, text=True, check=True).stdout
    assert all(f"Processed: message-{i:04d}." in shown for i in range(1100))


def test_each_message_has_its_own_offset(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    for _ in range(2):
        send(spark, topic, *map(str, range(10)))
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 20


def test_text_after_an_object_is_no_transaction(spark):
    good = '{"user_id": "u", "product_id": "p", "amount": 1.5, "timestamp": 1778000000000}'
    values = [good, f" {good}\n", good + '{"x": 1}', good + " junk}", good + "," + good, "5", None]
    rows = spark.createDataFrame([(i, v.encode() if v is not None else None) for i, v in enumerate(values)], "n int, value binary")
    decoded = {r.n: r.user_id for r in decode_transactions(rows, keep=("n",)).collect()}
    assert decoded == {0: "u", 1: "u", 2: None, 3: None, 4: None, 5: None, 6: None}
    assert {r.n for r in parse_errors(rows, keep=("n",)).collect()} == {2, 3, 4, 5, 6}


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("a,101",), ("a,5",)], "value string")
    counts = counts_above(csv_rows_from_lines(lines))
    assert [tuple(r) for r in counts.collect()] == [("a", 1)]
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1


def test_csv_keeps_line_feeds_inside_values(spark, workdir):
    rows = [("Cap, \"red\"\nlarge", 1), ("a\r\nb", 2), (None, 3), ("", 4)]
    write_csv(spark.createDataFrame(rows, "product string, n int"), f"{workdir}/csv")
    assert sorted((tuple(r) for r in read_csv(spark, f"{workdir}/csv", "product string, n int").collect()), key=lambda r: r[1]) == rows
