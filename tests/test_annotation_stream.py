import time

from tidewater.sources.topic import Topic, create_topic, publish
from tidewater.streaming.annotate import start_message_annotation


def test_latest_start_then_resume(spark, workdir):
    topic = Topic(f"{workdir}/topic")
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    create_topic(spark, topic)
    publish(spark.createDataFrame([("old message",)], "v string"), topic, None, "v")
    time.sleep(1.1)
    start_message_annotation(spark, topic, out, ck).awaitTermination()
    time.sleep(1.1)
    publish(spark.createDataFrame([("test message 1",), ("a😀",)], "v string"), topic, None, "v")
    start_message_annotation(spark, topic, out, ck).awaitTermination()
    publish(spark.createDataFrame([("",), (None,)], "v string"), topic, None, "v")
    start_message_annotation(spark, topic, out, ck).awaitTermination()
    start_message_annotation(spark, topic, out, ck).awaitTermination()
    got = sorted((r.message, r.annotated) for r in spark.read.parquet(out).collect() if r.message is not None)
    assert got == [("", "Processed:  (length: 0)"), ("a😀", "Processed: a😀 (length: 3)"),
                   ("test message 1", "Processed: test message 1 (length: 14)")]
    assert spark.read.parquet(out).count() == 4
