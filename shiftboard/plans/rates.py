"""Batch jobs that set reports against inspected boards, other machines and the log of stored statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftboard.operators import rates as ops
from shiftboard.sources import tables


def machine_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ops.machine_failure_rate(tables.valid_message_reports(spark, folder), tables.inspected_boards(spark, folder))


def shift_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.shift_quality_report(tables.valid_message_reports(spark, folder), tables.inspected_boards(spark, folder))


def machine_pattern_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.machine_pattern_similarity(tables.valid_message_reports(spark, folder), tables.machines(spark, folder))


def shift_statistics_history(spark: SparkSession, folder: str) -> DataFrame:
    """When did a stored count stop agreeing with the reports logged by then?"""
    valid = tables.valid_message_reports(spark, folder, keep=("msg_offset", "broker_ts"))
    return ops.shift_statistics_history(tables.statistics_writes(spark, folder), valid)
