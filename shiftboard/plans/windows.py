"""Batch jobs over sliding 5-minute windows of the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftboard.operators import windows as ops
from shiftboard.sources import tables


def sliding_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per 5-minute window sliding by 1 minute, date, shift and failure."""
    return ops.sliding_failure_counts(tables.valid_message_reports(spark, folder))


def latest_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The count of the latest window per failure, date and shift."""
    return ops.latest_window_counts(sliding_failure_counts(spark, folder))


def peak_window_per_shift(spark: SparkSession, folder: str) -> DataFrame:
    """The peak window count per failure, date and shift, and where it first occurred."""
    return ops.peak_window_per_shift(sliding_failure_counts(spark, folder))
