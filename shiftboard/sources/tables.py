"""Batch sources: the project's tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shiftboard.operators.decode import decode_messages, decode_reports, one_per_offset
from shiftboard.operators.reports import valid_reports


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet scans prune columns and push filters."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when its files give fewer splits than there are slots.

    Spark cuts files into about as many splits as there are slots, unless a slot would get
    less than 4 MB (``spark.sql.files.openCostInBytes``). With under half as many, the table
    holds only a few MB for each slot, often in one row group that a single task reads; its rows
    are dealt out round-robin. Larger tables are never shuffled here.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > slots:
        return df
    return df.repartition(slots)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The report message log, spread over the task slots (see ``spread``)."""
    return spread(read_table(spark, folder, "defect_messages"))


def machines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "machines")


def failure_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "failure_types")


def stored_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shift_statistics")


def inspected_boards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inspected_boards")


def statistics_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statistics_writes")


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "report_requests"))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "archive_lines"))


def decoded_messages(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Decoded reports of the message table, one per distinct offset."""
    return decode_reports(messages(spark, folder), keep)


def valid_message_reports(
    spark: SparkSession,
    folder: str,
    keep: tuple[str, ...] = ("msg_offset",),
    zone: str = "UTC",
    only: Column | None = None,
) -> DataFrame:
    """Valid reports of the message table with production date and shift, one per offset.

    ``only`` is a further condition on the reports. Copies of an offset are identical, so
    both filters run before the shuffle that leaves one of them.
    """
    wanted = valid_reports(decode_messages(messages(spark, folder), keep), zone)
    if only is not None:
        wanted = wanted.where(only)
    return valid_reports(one_per_offset(wanted.drop("stat_date", "shift")), zone)
