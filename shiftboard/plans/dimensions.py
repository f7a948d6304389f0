"""Batch jobs on the machine and failure-type dimensions and the stored statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftboard.operators import dimensions as dims
from shiftboard.operators import statistics as stats
from shiftboard.sources import tables

LOOKUP_SHIFT = "2"
LOOKUP_DATE = "2026-03-04"


def machines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All machines in the shape the report form loads: id, name, max_x, max_y."""
    return dims.machines_scan(tables.machines(spark, folder))


def failures_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All failure types in the shape the report form loads: id, name, description."""
    return dims.failures_scan(tables.failure_types(spark, folder))


def machine_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    return dims.machine_grid_cells(tables.machines(spark, folder))


def dimension_json(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dimension_json(tables.machines(spark, folder), tables.failure_types(spark, folder))


def machine_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dims.machine_name_conflicts(tables.machines(spark, folder))


def named_shift_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return dims.named_shift_statistics(tables.stored_statistics(spark, folder), tables.failure_types(spark, folder))


def shift_statistics_lookup(
    spark: SparkSession, folder: str, shift: str | None = LOOKUP_SHIFT, date: str | None = LOOKUP_DATE
) -> DataFrame:
    """Stored counts of one shift on one date, parameters given as request text."""
    return stats.shift_statistics_lookup(tables.stored_statistics(spark, folder), shift, date)


def failure_count_series(
    spark: SparkSession, folder: str, shift: str | None = LOOKUP_SHIFT, date: str | None = LOOKUP_DATE
) -> DataFrame:
    return stats.failure_count_series(shift_statistics_lookup(spark, folder, shift, date))


def statistics_json(spark: SparkSession, folder: str) -> DataFrame:
    return stats.statistics_json(tables.stored_statistics(spark, folder))
