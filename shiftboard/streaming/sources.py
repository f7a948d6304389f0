"""Streaming sources of report messages.

In production the messages come from a Kafka topic; a folder of Parquet log
segments (files holding offset ranges, added in log order) gives the same
``msg_offset, msg_partition, broker_ts, value`` columns for replays and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftboard.schemas import MESSAGE


def segment_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1, schema: T.StructType = MESSAGE
) -> DataFrame:
    """Messages from a folder of Parquet log segments, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """Messages of a Kafka topic, from the earliest offset by default.

    Needs the Spark Kafka connector on the classpath. Kafka offsets count per
    partition, so (partition, offset) identifies a record.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )
