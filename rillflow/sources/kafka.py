"""Kafka topics as streams of text messages.

:func:`read_topic` subscribes to one topic from the earliest offset; the streaming query's
checkpoint stores the consumed offsets, so a restarted query resumes after the last processed
message.  :func:`decode_topic` turns Kafka-shaped rows (topic, value bytes, ...) into text and is
shared by live streams and by tests on Kafka-shaped DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Stream one topic's messages; needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", starting_offsets)
                   .option("failOnDataLoss", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_topic(reader.load(), topic)


def decode_topic(messages: DataFrame, topic: str) -> DataFrame:
    """The messages of ``topic`` as (topic, value) with the value decoded as UTF-8 text, unchanged."""
    return (messages.where(F.col("topic") == F.lit(topic))
                    .select("topic", F.decode(F.col("value"), "UTF-8").alias("value")))
