"""Batch jobs that look for what lies behind a change in the defects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftboard.operators import causes as ops
from shiftboard.session import work_dir
from shiftboard.sinks import delays
from shiftboard.sources import tables

WEEK_BEFORE = dt.date(2026, 3, 9), dt.date(2026, 3, 15)
WEEK_AFTER = dt.date(2026, 3, 16), dt.date(2026, 3, 22)


def failure_rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return ops.failure_rate_change_points(tables.valid_message_reports(spark, folder), tables.inspected_boards(spark, folder))


def defect_area_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ops.defect_area_scan(tables.valid_message_reports(spark, folder), tables.machines(spark, folder))


def failure_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return ops.failure_sequences(tables.valid_message_reports(spark, folder))


def defect_change_drivers(
    spark: SparkSession, folder: str, before: tuple[dt.date, dt.date] = WEEK_BEFORE, after: tuple[dt.date, dt.date] = WEEK_AFTER
) -> DataFrame:
    """What changed from one week to the next: boards inspected, or quality?"""
    valid, boards = tables.valid_message_reports(spark, folder), tables.inspected_boards(spark, folder)
    return ops.defect_change_drivers(valid, boards, before, after)


def period_delay_sketches(
    spark: SparkSession, folder: str, start: dt.date = WEEK_BEFORE[0], end: dt.date = WEEK_AFTER[1], sketches: str | None = None
) -> DataFrame:
    """Arrival delays of a period from daily sketches, kept at ``sketches`` for further questions if given."""
    path = sketches or work_dir(spark, "delay-sketches")
    delays.add_delay_days(spark, tables.valid_message_reports(spark, folder, keep=("msg_offset", "broker_ts")), path)
    return delays.period_delays(spark, path, start, end)
