"""Message topics, read and written as Kafka-shaped rows.

A topic row has Kafka's source columns: ``key`` and ``value`` (bytes),
``topic``, ``partition``, ``offset``, broker ``timestamp`` and
``timestampType``. A :class:`Topic` points either at a Kafka cluster, through
Spark's own Kafka connector, or at a folder of Parquet files holding rows of
that shape (an exported topic, or a test fixture). Jobs are written against
the row shape only, so they run unchanged on either.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from tessera.sources.files import table_path
from tessera.sources.versions import VersionedTable

# Where reading starts: ``earliest``, ``latest``, a time (ISO 8601, UTC) or the first offset of each partition.
Start = str | dict[int, int]

# Messages that a topic folder can number within one microsecond.
_PER_MICROSECOND = 4096

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``kafka`` holds connector options (``kafka.bootstrap.servers``, security
    settings); they come from the caller, never from this library. Without
    them the topic is the folder ``path``, optionally narrowed to the files
    matching ``glob``.
    """

    name: str
    path: str | None = None
    glob: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    def is_kafka(self) -> bool:
        return bool(self.kafka)


def exported_topic(name: str, tables_dir: str, table: str) -> Topic:
    """A topic exported to the Parquet table ``table`` in a folder of tables: one file, or a folder of files.

    The path is written as a pattern, because a stream does not take a single file.
    """
    folder, _, file = table_path(tables_dir, table).rpartition("/")
    return Topic(name, path=f"{folder}/{{{file}}}")


def kafka_read_options(topics: list[str], options: dict[str, str], starting: Start = "earliest",
                       streaming: bool = True) -> dict[str, str]:
    """Options for Spark's Kafka source over one or several topics. Offsets must name every partition."""
    opts = {**options, "subscribe": ",".join(topics)}
    if isinstance(starting, dict):
        opts["startingOffsets"] = json.dumps({t: {str(p): o for p, o in starting.items()} for t in topics})
    elif starting in ("earliest", "latest"):
        opts["startingOffsets"] = starting
    else:
        opts["startingTimestamp"] = str(round(_utc(starting).timestamp() * 1000))
    if not streaming:
        opts["endingOffsets"] = "latest"
    return opts


def kafka_write_options(options: dict[str, str]) -> dict[str, str]:
    """Those of a topic's connector options that Spark's Kafka sink takes; reading options are left out."""
    return {k: v for k, v in options.items() if k.startswith("kafka.")}


def topic_end(spark: SparkSession, topic: Topic) -> Start:
    """Where the next message will stand: an offset for each partition of a folder, the present time for Kafka."""
    if topic.is_kafka():
        return datetime.now(UTC).isoformat()
    ends = read_topic(spark, topic).groupBy("partition").agg((F.max("offset") + 1).alias("next")).dropna()
    return {r["partition"]: r["next"] for r in ends.collect()}


def kept_start(spark: SparkSession, topic: Topic, starting: Start, checkpoint: str) -> Start:
    """Where a stream with this checkpoint started at first, so that a restart misses nothing sent in between.

    The first call finds the topic's end, if that is asked for, and writes the
    position beside the checkpoint; later calls return it, whatever they ask for.
    """
    if starting == "earliest":
        return starting
    kept = VersionedTable(f"{checkpoint.rstrip('/')}-start")
    if kept.version(spark) is None:
        position = topic_end(spark, topic) if starting == "latest" else starting
        kept.replace(spark.createDataFrame([(json.dumps(position),)], "position string").coalesce(1))
    position = json.loads(kept.read(spark).first()["position"])
    return {int(p): o for p, o in position.items()} if isinstance(position, dict) else position


def read_topics(spark: SparkSession, topics: list[Topic], streaming: bool,
                starting: Start = "earliest") -> DataFrame:
    """Read one or several topics as one table of messages.

    Topics that share a location are read in one scan and told apart by
    the ``topic`` column; other locations are read beside it. From a folder,
    ``latest`` gives messages stamped from now on. A stream that may restart
    passes its :func:`kept_start` instead. Partitions that given offsets do not
    name are read from their beginning.
    """
    places: dict[tuple, list[Topic]] = {}
    for topic in topics:
        places.setdefault((topic.path, topic.glob, tuple(sorted(topic.kafka.items()))), []).append(topic)
    return reduce(DataFrame.unionByName, (_read_location(spark, found, streaming, starting) for found in places.values()))


def _read_location(spark: SparkSession, topics: list[Topic], streaming: bool, starting: Start) -> DataFrame:
    first = topics[0]
    names = [t.name for t in topics]
    if first.is_kafka():
        opts = kafka_read_options(names, first.kafka, starting, streaming)
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(MESSAGE_SCHEMA)
    if first.glob:
        reader = reader.option("pathGlobFilter", first.glob)
    if streaming and first.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(first.max_files_per_trigger))
    df = reader.parquet(first.path).where(F.col("topic").isin(names))
    if starting == "earliest":
        return df
    if isinstance(starting, dict):
        first = F.create_map(*(F.lit(x) for pair in starting.items() for x in pair)) if starting else F.lit(None).cast("map<int,long>")
        return df.where(F.coalesce(F.col("offset") >= F.try_element_at(first, F.col("partition")), F.lit(True)))
    since = datetime.now(UTC) if starting == "latest" else _utc(starting)
    return df.where(F.col("timestamp") >= F.timestamp_micros(F.lit(round(since.timestamp() * 1_000_000))))


def _utc(time: str) -> datetime:
    found = datetime.fromisoformat(time)
    return found if found.tzinfo else found.replace(tzinfo=UTC)


def read_topic(spark: SparkSession, topic: Topic, streaming: bool = False,
               starting: Start = "earliest") -> DataFrame:
    """Read one topic from ``starting`` on."""
    return read_topics(spark, [topic], streaming, starting)


def message_rows(value: Column, topic: Column | str, key: Column | None = None) -> list[Column]:
    """Columns of an outgoing message: optional key, JSON value and topic."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    key_col = key if key is not None else F.lit(None).cast("binary")
    return [key_col.alias("key"), value.cast("binary").alias("value"), topic_col.alias("topic")]


def write_messages(messages: DataFrame, target: Topic) -> None:
    """Publish rows of (key, value, topic) to Kafka or append them to a topic folder.

    Each row is one message; a ``topic`` column routes rows to different
    topics in one write. A folder-backed topic stamps the write time as the
    broker time and makes a partition of each task. Offsets start from the write
    time, so they rise from write to write, with gaps.
    """
    if target.is_kafka():
        messages.select("key", "value", "topic").write.format("kafka").options(**kafka_write_options(target.kafka)).save()
        return
    (messages.select(
        "key", "value", "topic",
        F.spark_partition_id().alias("partition"),
        (F.unix_micros(F.current_timestamp()) * _PER_MICROSECOND + F.monotonically_increasing_id() % (1 << 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(target.path))
