"""The one stored post schema and the schemas of the raw inputs.

Every reader, writer, table definition and JSON serialisation in the package
derives from ``POST_FIELDS``, so the column list is written down exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class PostField:
    name: str
    json_path: str
    kind: str  # "string" or "int"

    @property
    def spark_type(self):
        return StringType() if self.kind == "string" else IntegerType()

    @property
    def ddl_type(self) -> str:
        return "STRING" if self.kind == "string" else "INT"


# Stored post columns in table order, with where each is read in a raw message.
POST_FIELDS: tuple[PostField, ...] = (
    PostField("created_at", "$.created_at", "string"),
    PostField("text", "$.text", "string"),
    PostField("name", "$.user.name", "string"),
    PostField("followers_count", "$.user.followers_count", "int"),
    PostField("friends_count", "$.user.friends_count", "int"),
    PostField("retweet_count", "$.retweet_count", "int"),
    PostField("reply_count", "$.reply_count", "int"),
)

POST_COLUMNS: tuple[str, ...] = tuple(f.name for f in POST_FIELDS)

POST_SCHEMA = StructType([StructField(f.name, f.spark_type, True) for f in POST_FIELDS])

POST_DDL = ", ".join(f"{f.name} {f.ddl_type}" for f in POST_FIELDS)

# Identity of a topic record: copies of one record share these three values.
RECORD_KEY: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset")

TOPIC_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("value", StringType(), True),
        StructField("topic", StringType(), False),
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("broker_ts", TimestampType(), False),
        StructField("timestamp_type", IntegerType(), False),
    ]
)

FEED_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("value", StringType(), False),
    ]
)

STORE_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", BinaryType(), False),
    ]
)

TERM_SCHEMA = StructType(
    [
        StructField("term_id", LongType(), False),
        StructField("term", StringType(), False),
        StructField("added_at", TimestampType(), False),
        StructField("active", BooleanType(), False),
    ]
)
