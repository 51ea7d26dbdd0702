import pytest
from pyspark.errors import AnalysisException

from tidewater.sources.topic import Topic, create_topic, publish, read_topic, stream_topic


def test_kafka_topics_need_servers():
    with pytest.raises(ValueError):
        Topic("transactions", transport="kafka")
    with pytest.raises(ValueError):
        Topic("transactions", transport="pigeon")


def test_kafka_path_reaches_the_connector(spark):
    topic = Topic("transactions", transport="kafka", servers="broker:9092",
                  kafka_options={"groupIdPrefix": "monitor"})
    # Without the connector package Spark reports the missing source; with
    # it, the same call starts reading from the broker.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        stream_topic(spark, topic, "latest")


def test_files_topic_publish_and_read(spark, workdir):
    topic = Topic(f"{workdir}/topic", partitions=3)
    create_topic(spark, topic)
    assert read_topic(spark, topic).count() == 0
    df = spark.createDataFrame([("u1", "a"), ("u1", "b"), (None, "c")], "k string, v string")
    publish(df, topic, "k", "v")
    rows = read_topic(spark, topic).collect()
    assert sorted(bytes(r.value).decode() for r in rows) == ["a", "b", "c"]
    by_key = {}
    for r in rows:
        if r.key is not None:
            by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    assert all(0 <= r.partition < 3 for r in rows)
    assert len({(r.partition, r.offset) for r in rows}) == 3


def test_latest_needs_a_checkpoint(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    create_topic(spark, topic)
    with pytest.raises(ValueError):
        stream_topic(spark, topic, "latest")
    with pytest.raises(ValueError):
        stream_topic(spark, topic, "middle")


def test_publishing_continues_after_the_greatest_offset(spark, workdir, monkeypatch):
    from pyspark.sql import functions as F

    from tidewater.sources import topic as module
    topic = Topic(f"{workdir}/topic")
    scans = []
    scan = module._next_offset
    monkeypatch.setattr(module, "_next_offset", lambda *args: scans.append(1) or scan(*args))
    df = spark.createDataFrame([("a",), ("b",)], "v string").repartition(2)
    for _ in range(3):
        publish(df, topic, None, "v")
    publish(df.limit(0), topic, None, "v")
    assert len(scans) == 1  # the offset was recorded from then on
    # A segment that came by other means, with greater offsets.
    read_topic(spark, topic).withColumn("offset", F.col("offset") + 10**12).coalesce(1).write.mode("append").parquet(topic.name)
    publish(df, topic, None, "v")
    assert len(scans) == 2
    rows = read_topic(spark, topic)
    assert rows.count() == 14 == rows.select("offset").distinct().count()
