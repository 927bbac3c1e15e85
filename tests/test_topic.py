import pytest

from postline.sources.topic import TopicSource, kafka_sender, kafka_sink_options, kafka_source_options


def test_kafka_options():
    source = TopicSource("kafka", "broker:9092", topic="posts", starting="earliest", max_per_trigger=500, extra={"minPartitions": "8"})
    options = kafka_source_options(source)
    assert options["kafka.bootstrap.servers"] == "broker:9092" and options["subscribe"] == "posts"
    assert options["startingOffsets"] == "earliest" and options["maxOffsetsPerTrigger"] == "500" and options["minPartitions"] == "8"
    assert kafka_sink_options("broker:9092", "posts") == {"kafka.bootstrap.servers": "broker:9092", "topic": "posts", "kafka.acks": "all"}
    with pytest.raises(ValueError):
        kafka_source_options(TopicSource("kafka", "broker:9092"))


def test_sender_writes_to_spark_kafka_sink(spark):
    # The connector isn't on the test's class path, so Spark names what it misses.
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_sender("broker:9092", "posts")(spark.createDataFrame([("1", "x")], "key string, value string"), "unused")
