"""The application topic as a batch or streaming DataFrame.

A topic is either a Kafka topic (``TopicSource.kafka``) or a captured copy of
it in Parquet files with the same columns (``TopicSource.files``), which is how
topics are replayed offline. Both give the columns key, value, topic,
partition, offset, timestamp and timestampType.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendflow.loans import TOPIC_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where to read a topic from."""

    kind: str
    location: str
    pattern: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, **options: str) -> "TopicSource":
        """A Kafka topic; extra options pass through to the Kafka source."""
        return TopicSource("kafka", bootstrap_servers, topic, dict(options))

    @staticmethod
    def files(directory: str, pattern: str | None = None, **options: str) -> "TopicSource":
        """Captured topic rows in Parquet files of a directory, optionally filtered by file name glob."""
        return TopicSource("files", directory.rstrip("/"), pattern, dict(options))

    @staticmethod
    def table(data_dir: str, name: str = "app_messages") -> "TopicSource":
        """A captured topic stored as ``<data_dir>/<name>.parquet``, one file or a folder of files."""
        return TopicSource("table", data_dir.rstrip("/"), f"{name}.parquet")


def _kafka_reader(reader, src: TopicSource, starting: str):
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", src.location)
        .option("subscribe", src.pattern)
        .option("startingOffsets", starting)
    )
    for k, v in src.options.items():
        r = r.option(k, v)
    return r


def _read_captured(reader, src: TopicSource) -> DataFrame:
    """The rows of a captured topic by a batch or streaming reader."""
    reader = reader.schema(TOPIC_SCHEMA)
    for k, v in src.options.items():
        reader = reader.option(k, v)
    if src.kind == "table":  # named by a glob, since a stream refuses the plain path of a single file
        return reader.parquet(f"{src.location}/{{{src.pattern}}}")
    if src.pattern:
        reader = reader.option("pathGlobFilter", src.pattern)
    return reader.parquet(src.location)


def read_topic(spark: SparkSession, src: TopicSource) -> DataFrame:
    """The whole topic as a bounded DataFrame, earliest to latest offsets."""
    if src.kind == "kafka":
        return _kafka_reader(spark.read, src, "earliest").option("endingOffsets", "latest").load()
    return _read_captured(spark.read, src)


def stream_topic(
    spark: SparkSession,
    src: TopicSource,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame starting at the earliest offset of every partition.

    ``max_offsets_per_trigger`` caps a Kafka micro-batch; for a file-backed
    topic ``max_files_per_trigger`` caps the files per micro-batch.
    """
    if src.kind == "kafka":
        r = _kafka_reader(spark.readStream, src, "earliest")
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return r.load()
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _read_captured(r, src)


@dataclass(frozen=True)
class TopicSink:
    """Where to publish messages: a Kafka topic, or a folder of Parquet files with the same columns."""

    kind: str
    location: str
    topic: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str | None = None, **options: str) -> "TopicSink":
        """A Kafka topic; without ``topic`` each message names its own in a column. Extra options pass through."""
        return TopicSink("kafka", bootstrap_servers, topic, dict(options))

    @staticmethod
    def folder(path: str) -> "TopicSink":
        return TopicSink("files", path.rstrip("/"))

    def configured(self, writer):
        """A batch or streaming writer set up for this sink."""
        if self.kind != "kafka":
            return writer.format("parquet").option("path", self.location)
        options = {"kafka.bootstrap.servers": self.location, **({"topic": self.topic} if self.topic else {}), **self.options}
        return writer.format("kafka").options(**options)


def outgoing(messages: DataFrame, sink: TopicSink) -> DataFrame:
    """The columns that a sink takes: key and value, and for Kafka also topic, partition and headers where given."""
    if sink.kind != "kafka":
        return messages
    if "topic" not in messages.columns and not sink.topic:
        raise ValueError("name a topic in the sink or in a column of the messages")
    return messages.select(*[c for c in ("key", "value", "topic", "partition", "headers") if c in messages.columns])


def publish(messages: DataFrame, sink: TopicSink) -> None:
    """Send a table of messages to a topic or write it to a new folder."""
    sink.configured(outgoing(messages, sink).write).save()


def publish_stream(messages: DataFrame, sink: TopicSink, checkpoint: str) -> DataStreamWriter:
    """A writer, not started yet, that publishes a stream of messages. Kafka may get a message twice after a failure."""
    return sink.configured(outgoing(messages, sink).writeStream).option("checkpointLocation", checkpoint)


def kafka_offset_options(ranges: dict[int, tuple], topic: str) -> dict[str, str]:
    """startingOffsets / endingOffsets JSON for a bounded Kafka read of given partitions.

    ``ranges`` maps partition to (start, end); 'earliest' and 'latest' are
    accepted as in the Kafka source (-2 and -1).
    """
    import json

    code = {"earliest": -2, "latest": -1}
    start = {str(p): code.get(s, s) for p, (s, _) in ranges.items()}
    end = {str(p): code.get(e, e) for p, (_, e) in ranges.items()}
    return {"startingOffsets": json.dumps({topic: start}), "endingOffsets": json.dumps({topic: end})}


def offset_range_filter(ranges: dict[int, tuple] | None) -> Column:
    """Predicate selecting offsets in [start, end) per partition of a captured topic.

    'earliest' and 'latest' leave that side unbounded, which is what they mean
    on a complete capture. ``None`` reads every partition in full.
    """
    if ranges is None:
        return F.lit(True)
    cond = F.lit(False)
    for p, (start, end) in ranges.items():
        c = F.col("partition") == F.lit(int(p))
        if start != "earliest":
            c = c & (F.col("offset") >= F.lit(int(start)))
        if end != "latest":
            c = c & (F.col("offset") < F.lit(int(end)))
        cond = cond | c
    return cond


def read_offset_range(spark: SparkSession, src: TopicSource, ranges: dict[int, tuple] | None) -> DataFrame:
    """A bounded slice of the topic between start (inclusive) and end (exclusive) offsets."""
    if src.kind == "kafka" and ranges is not None:
        import json

        opts = kafka_offset_options(ranges, src.pattern)
        assign = json.dumps({src.pattern: sorted(int(p) for p in ranges)})  # only the named partitions
        r = spark.read.format("kafka").option("kafka.bootstrap.servers", src.location)
        return r.option("assign", assign).options(**opts).load()
    return read_topic(spark, src).where(offset_range_filter(ranges))


def read_from_time(spark: SparkSession, src: TopicSource, start) -> DataFrame:
    """Per partition, every message from the first one created at or after ``start`` to the end.

    Against Kafka this is the ``startingTimestamp`` option (the broker looks up
    each partition's first offset at or after the time); on a captured topic
    the start offsets are computed per partition and applied as a filter.
    """
    if src.kind == "kafka":
        millis = int(start.timestamp() * 1000)
        r = spark.read.format("kafka").option("kafka.bootstrap.servers", src.location).option("subscribe", src.pattern)
        return r.option("startingTimestamp", str(millis)).option("startingOffsetsByTimestampStrategy", "latest").option("endingOffsets", "latest").load()
    from lendflow.operators.topic_audit import replay_from_time

    return replay_from_time(read_topic(spark, src), start)
