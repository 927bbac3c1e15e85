"""The message topic: subscribe to it as a stream, read its archive, publish to it.

A topic record has the columns of ``TOPIC_SCHEMA``: ``key`` and ``value`` as
text plus ``topic``, ``kafka_partition``, ``kafka_offset``, ``broker_ts`` and
``timestamp_type``. Two transports carry the same columns:

* ``kafka``: Spark's Kafka source and sink. The option maps are built here.
  The connector jar is not bundled, so this path needs ``spark-sql-kafka`` on
  the classpath.
* ``parquet``: a folder of Parquet files with the record columns, landed by
  any archiver. Streams read it with Spark's file source, in file order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.schema import TOPIC_SCHEMA

RECORD_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)


@dataclass(frozen=True)
class TopicSource:
    """Where a topic is read from.

    ``fmt`` is ``"kafka"`` or ``"parquet"``. For Kafka, ``location`` is the
    bootstrap server list and ``topic`` the topic name; for Parquet,
    ``location`` is the folder. ``starting`` is ``"latest"`` or ``"earliest"``
    and only applies when a query starts without a checkpoint.
    """

    fmt: str
    location: str
    topic: str | None = None
    starting: str = "latest"
    group_prefix: str = "postline-ingest"
    max_per_trigger: int | None = None
    extra: dict[str, str] = field(default_factory=dict)


def kafka_source_options(src: TopicSource) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    Spark manages offsets in the query checkpoint, so deserialisers,
    ``auto.offset.reset`` and ``enable.auto.commit`` are not passed (the
    source rejects them); ``startingOffsets`` plays the part of the reset
    policy and only applies to a first start.
    """
    if not src.topic:
        raise ValueError("a Kafka source needs a topic")
    opts = {
        "kafka.bootstrap.servers": src.location,
        "subscribe": src.topic,
        "startingOffsets": src.starting,
        "groupIdPrefix": src.group_prefix,
        "failOnDataLoss": "true",
    }
    if src.max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(src.max_per_trigger)
    opts.update(src.extra)
    return opts


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for writing ``key, value`` records to Kafka with full acknowledgement."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source rows as topic records: key and value decoded from bytes as text."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("timestamp_type"),
    )


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of topic records archived as Parquet."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def subscribe_topic(spark: SparkSession, src: TopicSource) -> DataFrame:
    """A streaming DataFrame of topic records.

    A Parquet topic is read one file at a time unless ``max_per_trigger``
    says otherwise; a Kafka topic is read per partition in offset order.
    """
    if src.fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in kafka_source_options(src).items():
            reader = reader.option(k, v)
        return from_kafka_columns(reader.load())
    if src.fmt == "parquet":
        reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", src.max_per_trigger or 1)
        for k, v in src.extra.items():
            reader = reader.option(k, v)
        return reader.parquet(src.location).select(*RECORD_COLUMNS)
    raise ValueError(f"unknown topic format {src.fmt!r}")


def subscribe_values(df: DataFrame) -> DataFrame:
    """Record identity and value as text; the key, broker time and timestamp type are dropped."""
    return df.select("topic", "kafka_partition", "kafka_offset", F.col("value").cast("string").alias("value"))


def publish_topic(df: DataFrame, fmt: str, target: str, topic: str | None = None) -> None:
    """Write ``key, value`` records to a Kafka topic or to a Parquet folder with the same columns.

    The Parquet folder is appended to, like a topic.
    """
    records = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        w = records.write.format("kafka")
        for k, v in kafka_sink_options(target, topic or "").items():
            w = w.option(k, v)
        w.save()
    elif fmt == "parquet":
        records.write.mode("append").parquet(target)
    else:
        raise ValueError(f"unknown topic format {fmt!r}")


def kafka_sender(servers: str, topic: str) -> Callable[[DataFrame, str], None]:
    """A ``send`` for ``publish_stream`` that writes each micro-batch to a Kafka topic.

    Kafka may get a micro-batch twice after a failure, with the same keys.
    """

    def send(records: DataFrame, _batch_path: str) -> None:
        publish_topic(records, "kafka", servers, topic)

    return send
