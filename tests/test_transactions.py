import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.transactions import encode_transaction, parse_transaction
from tidewater.operators.transactions import (decode_transactions, epoch_window_totals,
                                              parse_error_reasons, parse_errors,
                                              top_users_by_amount, window_totals)
from tidewater.plans.transactions import publish_transactions, read_published_transactions
from tidewater.sources.topic import FILES_SCHEMA, Topic
from tidewater.streaming.late import late_transactions_job

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)
BASE_MS = int(BASE.timestamp() * 1000)


def _json(user, seconds, amount):
    return ('{\n"user_id": "%s",\n"product_id": "p1",\n"amount": %s,\n"timestamp": %d\n}'
            % (user, amount, BASE_MS + seconds * 1000))


# The late-data case: (user, event seconds after BASE, amount) per micro-batch.
BATCHES = [
    [("a", 10, 1), ("a", 299, 2), ("b", 300, 4)],
    [("a", 200, 8), ("b", 700, 16)],
    [("b", 710, 32)],
    [("a", 20, 64), ("b", 610, 128)],
]


def _segment_rows(batch_no, batch):
    arrival = BASE + dt.timedelta(hours=batch_no, minutes=30)
    return [(batch_no, i, u.encode(), _json(u, s, a).encode(), arrival)
            for i, (u, s, a) in enumerate(batch)]


def _write_segment(spark, topic_dir, batch_no, rows, mtime):
    staging = f"{topic_dir}-staging-{batch_no}"
    spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.parquet(staging)
    (src,) = glob.glob(f"{staging}/*.parquet")
    os.makedirs(topic_dir, exist_ok=True)
    target = f"{topic_dir}/segment-{batch_no:04d}.parquet"
    os.rename(src, target)
    os.utime(target, (mtime, mtime))


def _fixture_topic(spark, workdir, upto=len(BATCHES), start=0):
    topic_dir = f"{workdir}/topic"
    for b in range(start, upto):
        _write_segment(spark, topic_dir, b, _segment_rows(b, BATCHES[b]), 1_000_000 + b * 10)
    return Topic(topic_dir)


def _as_rows(df):
    rows = [(r.window_start.strftime("%H:%M"), r.user_id, r.transaction_count, r.total_amount)
            for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(map(str, r)))


def test_parse_is_strict_about_json_types(spark):
    # made-up message values for the test, most of them deliberately malformed
    values = ['{"user_id":"u1","product_id":"p","amount":1.5,"timestamp":1700000000000}',
              '{"user_id":123,"product_id":true,"amount":"2.5","timestamp":1.5}',
              '{"user_id":" U1","amount":"NaN","timestamp":"12"}',
              '{"user_id":"u1","product_id":"p","amount":1',
              "{'user_id':'u1'}", "[1,2]", "heartbeat 42", None,
              '{"user_id":null,"product_id":{"a":1},"amount":7,"timestamp":1700000000}',
              '{"user_id":"u1","product_id":"p","amount":1,"timestamp":2} tail',
              ' \n{"user_id":"u2","product_id":"p","amount":1,"timestamp":2}\n ']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(parse_transaction("v").alias("t")).select("t.*").collect()]
    assert got == [("u1", "p", 1.5, 1700000000000), (None, None, None, None),
                   (" U1", None, None, None), (None, None, None, None),
                   (None, None, None, None), (None, None, None, None),
                   (None, None, None, None), (None, None, None, None),
                   (None, None, 7.0, 1700000000), (None, None, None, None),
                   ("u2", "p", 1.0, 2)]


def test_decode_event_time_units_and_errors(spark):
    rows = [(0, 0, None, bytearray(_json("a", 0, 1).encode()), BASE),
            (0, 1, None, bytearray(b'{"user_id":"a","product_id":"p","amount":2,"timestamp":1700000000}'), BASE),
            (0, 2, None, bytearray(b'{"user_id":"a","amount":3}'), BASE),
            (0, 3, None, None, BASE)]
    msgs = spark.createDataFrame(rows, FILES_SCHEMA)
    d = decode_transactions(msgs).orderBy("offset").collect()
    assert d[0].event_time.replace(tzinfo=None) == BASE.replace(tzinfo=None)
    assert d[1].event_time.year == 1970 and d[1].timestamp_value == 1700000000
    assert d[2].event_time is None and d[3].user_id is None
    assert [r.offset for r in parse_errors(msgs).orderBy("offset").collect()] == [2, 3]


def test_window_totals_count_null_amounts_and_group_null_users(spark):
    t = lambda s: BASE + dt.timedelta(seconds=s)
    tx = spark.createDataFrame(
        [("a", 1.0, t(1)), ("a", None, t(2)), ("a", 2.0, t(301)), (None, 5.0, t(3)),
         ("A", 1.0, t(4)), ("a", 9.0, None)], "user_id string, amount double, event_time timestamp")
    got = _as_rows(window_totals(tx))
    assert got == sorted([("00:00", "a", 2, 1.0), ("00:05", "a", 1, 2.0), ("00:00", None, 1, 5.0),
                          ("00:00", "A", 1, 1.0)], key=lambda r: tuple(map(str, r)))

    daily = window_totals(tx, "1 day").collect()
    assert {(r.user_id, r.transaction_count) for r in daily} == {("a", 3), (None, 1), ("A", 1)}


def test_epoch_window_totals_floor(spark):
    tx = spark.createDataFrame([("a", 1.0, 1780750000000), ("a", 2.0, -1), ("a", 3.0, 299)],
                               "user_id string, amount double, timestamp_value long")
    got = sorted(r.window_start_s for r in epoch_window_totals(tx).collect())
    assert got == [-300, 0, 1780749999900]


def test_top_users_skip_null_users(spark):
    tx = spark.createDataFrame([("a", 5.0), ("b", 5.0), (None, 99.0), ("c", None), ("a", 1.0)],
                               "user_id string, amount double")
    got = [tuple(r) for r in top_users_by_amount(tx, 10).orderBy("rank").collect()]
    assert got == [("a", 6.0, 2, 1), ("b", 5.0, 1, 2), ("c", None, 1, 3)]


EXPECTED_UPDATES = [(0, "00:00", "a", 2, 3.0), (0, "00:05", "b", 1, 4.0), (1, "00:00", "a", 3, 11.0),
                    (1, "00:10", "b", 1, 16.0), (2, "00:10", "b", 2, 48.0), (3, "00:10", "b", 3, 176.0)]
EXPECTED_FINAL = [("00:00", "a", 3, 11.0), ("00:05", "b", 1, 4.0), ("00:10", "b", 3, 176.0)]
EXPECTED_FINAL.sort(key=lambda r: tuple(map(str, r)))


def test_late_transactions_are_those_the_totals_lack(spark, workdir):
    def late(topic):
        rows = late_transactions_job(spark, topic, f"{workdir}/in-time", f"{workdir}/late-ck", segments_per_batch=1, partitions=2)
        return [(r.user_id, r.amount) for r in rows.collect()]

    assert late(_fixture_topic(spark, workdir, upto=2)) == []
    topic = _fixture_topic(spark, workdir, upto=len(BATCHES), start=2)
    assert late(topic) == [("a", 64.0)]
    assert late(topic) == [("a", 64.0)]  # a run without new messages


def test_publish_round_trip_rounds_and_keeps_text(spark, workdir):
    t = BASE + dt.timedelta(milliseconds=1234)
    # made-up transactions for the test
    rows = [(" Üser😀", "sku-1", 2.675, t), ("u2", "sku,\"2\"", -1.005, t), ("u2", "p", 10.0, t)]
    tx = spark.createDataFrame(rows, "user_id string, product_id string, amount double, event_time timestamp")
    topic = Topic(f"{workdir}/published")
    publish_transactions(tx, topic)
    back = sorted(tuple(r) for r in read_published_transactions(spark, topic).collect())
    ms = BASE_MS + 1234
    assert back == sorted([(" Üser😀", " Üser😀", "sku-1", 2.68, ms), ("u2", "u2", 'sku,"2"', -1.01, ms),
                           ("u2", "u2", "p", 10.0, ms)])
    enc = tx.select(encode_transaction(F.col("user_id"), F.col("product_id"), F.col("amount"),
                                       F.col("event_time")).alias("j")).first().j
    assert '"timestamp":%d' % ms in enc


def test_parse_error_reasons(spark):
    # made-up message values for the test, each failing in its own way
    values = [None, "heartbeat 7", '{"user_id":"u1"} tail', "[1, 2]",
              '{"product_id":"p","amount":1,"timestamp":5}',
              '{"user_id":"u","product_id":7,"amount":1,"timestamp":5}',
              '{"user_id":"u","product_id":"p","amount":"1","timestamp":5}',
              '{"user_id":"u","product_id":"p","amount":1}',
              '{"user_id":"u","product_id":"p","amount":1,"timestamp":5}']
    rows = [(0, i, None, None if v is None else bytearray(v.encode()), BASE) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, FILES_SCHEMA)
    decoded = decode_transactions(msgs, keep=("offset",), raw="raw_value")
    errors = decoded.where("user_id IS NULL OR product_id IS NULL OR amount IS NULL OR timestamp_value IS NULL")
    got = [r.reason for r in parse_error_reasons(errors).orderBy("offset").collect()]
    assert got == ["null value", "not a JSON object", "not a JSON object", "not a JSON object",
                   "missing or mistyped user_id", "missing or mistyped product_id",
                   "missing or mistyped amount", "missing or mistyped timestamp"]
