"""Message topics with two interchangeable transports.

A topic carries keyed messages. Whatever the transport, reading one gives the
columns ``partition INT, offset BIGINT, key BINARY, value BINARY,
timestamp TIMESTAMP``:

* ``kafka`` – a Kafka topic, through Spark's Kafka connector (the connector
  package must be on the classpath).
* ``files`` – a folder of Parquet segments, each holding messages with those
  columns (names configurable). Publishing appends a segment; a stream picks
  segments up in modification-time order, so a segment is the unit of a
  micro-batch when ``segments_per_batch=1``. This transport needs no broker
  and serves recorded topic dumps as well.

Starting positions: ``earliest`` reads everything; ``latest`` reads only what
is published after the first start. A checkpoint makes a restart continue
after the last processed message, for both transports.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import folder, spread

TOPIC_COLUMNS = ("partition", "offset", "key", "value", "timestamp")
FILES_SCHEMA = "partition int, offset bigint, key binary, value binary, timestamp timestamp"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives and how its columns are named.

    ``name`` is the Kafka topic, or for the files transport the folder of
    segments or a single one. ``glob`` restricts the files transport to matching file names.
    ``columns`` maps the standard column names to those stored in the
    segments; a standard column mapped to ``None`` is read as null.
    """

    name: str
    transport: str = "files"
    servers: str | None = None
    glob: str | None = None
    partitions: int = 4
    columns: dict[str, str | None] = field(default_factory=lambda: {c: c for c in TOPIC_COLUMNS})
    kafka_options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.transport not in ("files", "kafka"):
            raise ValueError(f"unknown transport {self.transport!r}")
        if self.transport == "kafka" and not self.servers:
            raise ValueError("a kafka topic needs bootstrap servers")


def recorded_topic(path: str, key: str | None = "msg_key",
                   value: str = "msg_value", timestamp: str = "broker_ts") -> Topic:
    """A topic dump stored as a Parquet table (``partition, offset, <key>, <value>,
    <timestamp>``) in one file or a folder of files, read through the files transport."""
    return Topic(name=path, columns={
        "partition": "partition", "offset": "offset", "key": key,
        "value": value, "timestamp": timestamp})


def topic_from_args(name: str, servers: str | None = None, recorded_table: str | None = None,
                    spark: SparkSession | None = None, **kafka_options: str) -> Topic:
    """The topic a command line names: Kafka when ``servers`` are given, a
    recorded topic table ``<name>/<recorded_table>.parquet`` (``partition,
    offset, [msg_key,] msg_value, broker_ts``) when ``recorded_table`` is, a
    folder of segments otherwise."""
    if servers:
        return Topic(name, transport="kafka", servers=servers, kafka_options=kafka_options)
    if recorded_table:
        path = f"{name.rstrip('/')}/{recorded_table}.parquet"
        has_key = spark is None or "msg_key" in spark.read.parquet(path).columns
        return recorded_topic(path, key="msg_key" if has_key else None)
    return Topic(name)


def _standard_columns(df: DataFrame, topic: Topic) -> DataFrame:
    types = {"partition": "int", "offset": "bigint", "key": "binary",
             "value": "binary", "timestamp": "timestamp"}
    cols = []
    for name in TOPIC_COLUMNS:
        source = topic.columns.get(name)
        col = F.col(source) if source else F.lit(None)
        cols.append(col.cast(types[name]).alias(name))
    return df.select(*cols)


def _kafka_reader(reader, topic: Topic, starting: str):
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", topic.servers)
              .option("subscribe", topic.name)
              .option("startingOffsets", starting))
    for k, v in topic.kafka_options.items():
        reader = reader.option(k, v)
    return reader


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Batch read of every message currently in the topic."""
    if topic.transport == "kafka":
        df = _kafka_reader(spark.read, topic, "earliest").load()
        return df.select(*TOPIC_COLUMNS)
    reader = spark.read
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return _standard_columns(spread(reader.parquet(topic.name)), topic)


def _segment_schema(spark: SparkSession, topic: Topic):
    """Schema of the stored segments: fixed for the standard layout (so an
    empty topic folder can be streamed), read from the files otherwise."""
    if dict(topic.columns) == {c: c for c in TOPIC_COLUMNS}:
        return FILES_SCHEMA
    reader = spark.read
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.name).schema


def _segments_at_start(spark: SparkSession, topic: Topic, checkpoint: str) -> DataFrame:
    """The segments present at the first start under this checkpoint, column
    ``_segment``. Recorded once, read back on every restart."""
    path = f"{checkpoint.rstrip('/')}/segments_at_start"
    reader = spark.read.schema(_segment_schema(spark, topic))
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    # Only the folder is listed; no message is read.
    present = [(re.sub("^file:/+", "file:/", segment),) for segment in reader.parquet(topic.name).inputFiles()]
    spark.createDataFrame(present, "_segment string").write.mode("ignore").parquet(path)
    return spark.read.schema("_segment string").parquet(path)


def _stream_path(spark: SparkSession, topic: Topic) -> str:
    """Where a stream finds the segments. Spark streams folders and patterns, but no
    single file, which is therefore given as a pattern that only its name matches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(topic.name)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    name = path.toString()
    return f"{name[:-1]}[{name[-1]}]" if found and len(found) == 1 and found[0].isFile() else topic.name


def stream_topic(spark: SparkSession, topic: Topic, starting: str = "earliest",
                 checkpoint: str | None = None,
                 segments_per_batch: int | None = None,
                 max_messages_per_batch: int | None = None) -> DataFrame:
    """Streaming read of a topic.

    ``starting`` is ``earliest`` or ``latest``; it applies to a first start
    only, a restart resumes from ``checkpoint``. ``latest`` on the files
    transport skips the segments that existed when the checkpoint was
    created, which needs the checkpoint location.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if topic.transport == "kafka":
        reader = _kafka_reader(spark.readStream, topic, starting)
        if max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_messages_per_batch))
        return reader.load().select(*TOPIC_COLUMNS)

    reader = spark.readStream.schema(_segment_schema(spark, topic))
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if segments_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(segments_per_batch))
    # By default a file much older than the newest one seen is never read.
    df = reader.option("maxFileAge", "36500d").parquet(_stream_path(spark, topic))
    if starting == "latest":
        if checkpoint is None:
            raise ValueError("starting='latest' on the files transport needs a checkpoint")
        present = _segments_at_start(spark, topic, checkpoint)
        df = df.withColumn("_segment", F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")).join(present, "_segment", "left_anti")
    return _standard_columns(df, topic)


def create_topic(spark: SparkSession, topic: Topic) -> None:
    """Make sure a files-transport topic folder exists (an empty topic can
    then be streamed). Kafka topics are created by the broker."""
    if topic.transport == "files":
        spark.createDataFrame([], FILES_SCHEMA).write.mode("append").parquet(topic.name)


def _recorded_offset(files, record, segments: int) -> int | None:
    """The first free offset as the latest publish recorded it, if the topic
    has as many segments as then."""
    last = max((tuple(map(int, f.getPath().getName().split("-"))) for f in files.listStatus(record)), default=None)
    return last[1] if last and last[0] == segments else None


def _last_offset(spark: SparkSession, *segments: str) -> int | None:
    """The greatest offset in segments or folders of segments."""
    return spark.read.schema(FILES_SCHEMA).parquet(*segments).agg(F.max("offset")).first()[0]


def _next_offset(spark: SparkSession, topic: Topic) -> int:
    """The first offset that no message of a files-transport topic has, by a
    scan of the topic."""
    try:
        last = _last_offset(spark, topic.name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def publish(df: DataFrame, topic: Topic, key: str | None, value: str) -> None:
    """Append messages to a topic.

    ``key`` and ``value`` name string or binary columns; text is sent as
    UTF-8. On the files transport a message goes to partition
    ``pmod(hash(key), partitions)`` (by value when the key is null), gets an
    offset above all earlier ones and the publish time as timestamp; one
    publisher at a time may write to a topic. Each publish records the next free
    offset and the number of segments; if that is no longer theirs, since a publish
    broke off or segments came from elsewhere, the topic is scanned for the offset.
    """
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    value_col = F.col(value).cast("binary")
    out = df.select(key_col.alias("key"), value_col.alias("value"))
    if topic.transport == "kafka":
        writer = (out.write.format("kafka")
                  .option("kafka.bootstrap.servers", topic.servers)
                  .option("topic", topic.name))
        for k, v in topic.kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = df.sparkSession
    files, record = folder(spark, f"{topic.name.rstrip('/')}/_next_offsets")
    segments = lambda: {f.getPath().toString() for f in files.listStatus(record.getParent()) if f.getPath().getName().endswith(".parquet")}
    before = segments()
    start = _recorded_offset(files, record, len(before))
    if start is None:
        start = _next_offset(spark, topic)
    partition = F.pmod(F.hash(F.coalesce(F.col("key"), F.col("value"))), F.lit(topic.partitions))
    (out.select(partition.cast("int").alias("partition"), (F.monotonically_increasing_id() + start).alias("offset"),
                "key", "value", F.current_timestamp().alias("timestamp"))
        .write.mode("append").parquet(topic.name))
    # Read back, as an Observation would stay in the session, where it keeps fitted classifiers from being sent to executors.
    after = segments()
    last = _last_offset(spark, *(after - before)) if after - before else None
    name = f"{len(after)}-{start if last is None else last + 1}"
    files.create(spark._jvm.org.apache.hadoop.fs.Path(record, name)).close()
