"""Batch jobs for trends and anomalies of the defect counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftboard.operators import trends as ops
from shiftboard.sources import tables


def daily_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_failure_trend(tables.valid_message_reports(spark, folder))


def failure_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ops.failure_mix_drift(tables.valid_message_reports(spark, folder))


def shift_count_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return ops.shift_count_zscore(tables.valid_message_reports(spark, folder))


def shift_over_shift_change(spark: SparkSession, folder: str) -> DataFrame:
    return ops.shift_over_shift_change(tables.valid_message_reports(spark, folder))


def shift_failure_association(spark: SparkSession, folder: str) -> DataFrame:
    return ops.shift_failure_association(tables.valid_message_reports(spark, folder))


def defect_burst_detection(spark: SparkSession, folder: str) -> DataFrame:
    return ops.defect_burst_detection(tables.valid_message_reports(spark, folder))
