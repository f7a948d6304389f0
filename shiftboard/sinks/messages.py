"""Publishing report messages: one keyless message per value.

A folder of text files (one message per line) stands in for the topic offline
and can be replayed; Kafka needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append each ``value`` as one line of a text file under ``path``."""
    messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Append each ``value`` as one keyless record of ``topic``."""
    writer = (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
