"""Batch jobs over the message table: shift totals and their breakdowns.

Each job takes the session and the folder holding the tables, and returns the
result as a DataFrame. Breakdowns that read their counts several times compute those at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.operators import decode as decode_ops
from shiftboard.operators import totals as ops
from shiftboard.sources import tables

ENTRY_SHIFT = 2
ENTRY_DATE = "2026-03-10"
BREAKDOWN_START = "2026-03-09"
BREAKDOWN_END = "2026-03-15"
PLANT_ZONE = "Europe/Berlin"


def decode_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message decoded into typed report fields, malformed ones included."""
    return decode_ops.decode_reports(tables.messages(spark, folder)).select(
        "msg_offset", "event_time", "machine", "failure", "posx", "posy", "epoch_seconds"
    )


def shift_failure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports per failure type, production date and shift."""
    return ops.shift_failure_totals(tables.valid_message_reports(spark, folder))


def shift_breakdown_entry(spark: SparkSession, folder: str, shift: int = ENTRY_SHIFT, date: str = ENTRY_DATE) -> DataFrame:
    """How many of each failure type occurred in one shift of one date."""
    return ops.shift_failure_totals(tables.valid_message_reports(spark, folder, only=ops.in_shift(shift, date)))


def machine_shift_breakdown(
    spark: SparkSession, folder: str, machine: int | None = None, start: str = BREAKDOWN_START, end: str = BREAKDOWN_END
) -> DataFrame:
    """Per date, shift and failure counts of one machine; by default the machine with the most reports."""
    only = F.col("machine") == machine if machine is not None else None
    counts = ops.machine_shift_counts(tables.valid_message_reports(spark, folder, only=only))
    target = machine if machine is not None else ops.busiest_machine(counts)
    return ops.machine_shift_breakdown(counts, target, start, end)


def shift_number_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.shift_number_totals(tables.valid_message_reports(spark, folder))


def weekly_failure_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.weekly_failure_totals(tables.valid_message_reports(spark, folder))


def hourly_defect_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_defect_profile(tables.valid_message_reports(spark, folder))


def machine_failure_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.machine_failure_totals(tables.valid_message_reports(spark, folder), tables.machines(spark, folder))


def failure_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return ops.failure_pareto(tables.valid_message_reports(spark, folder), tables.failure_types(spark, folder))


def plant_zone_shift_totals(spark: SparkSession, folder: str, zone: str = PLANT_ZONE) -> DataFrame:
    """Shift totals by the plant's local wall clock."""
    return ops.plant_zone_shift_totals(tables.decoded_messages(spark, folder), zone)


def daily_top_machines(spark: SparkSession, folder: str) -> DataFrame:
    """The five machines with most reports each day, for the daily quality meeting."""
    return ops.daily_top_machines(tables.valid_message_reports(spark, folder), tables.machines(spark, folder))
