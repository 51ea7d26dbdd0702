import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.sources.topic import read_topic, stream_topic, topic_from_args


@pytest.mark.parametrize("key", [b"u1", None])
@pytest.mark.parametrize("files", [1, 2])
def test_recorded_topic_in_one_file_or_a_folder(spark, workdir, files, key):
    time = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [{"partition": 0, "offset": n, "msg_value": b"text %d" % n, "broker_ts": time} | ({"msg_key": key} if key else {})
            for n in range(4)]
    table = f"{workdir}/recorded.parquet"
    if files == 1:
        pq.write_table(pa.Table.from_pylist(rows), table)
    else:
        (spark.createDataFrame(rows).repartition(files).selectExpr("* except (partition)", "int(partition) AS partition")
              .write.parquet(table))
    topic = topic_from_args(workdir, recorded_table="recorded", spark=spark)
    expected = [(n, key, b"text %d" % n) for n in range(4)]
    found = lambda df: sorted((r["offset"], r["key"] and bytes(r["key"]), bytes(r["value"])) for r in df.collect())
    assert found(read_topic(spark, topic)) == expected
    query = stream_topic(spark, topic).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{workdir}/checkpoint") \
        .start(f"{workdir}/copy", format="parquet")
    query.awaitTermination()
    assert found(spark.read.parquet(f"{workdir}/copy")) == expected
