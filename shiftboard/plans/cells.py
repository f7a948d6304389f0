"""Batch jobs on board positions: heatmaps, hot spots and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftboard.operators import cells as ops
from shiftboard.sources import tables


def position_defect_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return ops.position_defect_heatmap(tables.valid_message_reports(spark, folder), tables.machines(spark, folder))


def grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ops.grid_coverage(position_defect_heatmap(spark, folder))


def top_defect_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_defect_cells(tables.valid_message_reports(spark, folder))


def approx_top_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_top_cells(tables.valid_message_reports(spark, folder))


def approx_distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_cells(tables.valid_message_reports(spark, folder))


def defect_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return ops.defect_cooccurrence(tables.valid_message_reports(spark, folder))


def defect_cell_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ops.defect_cell_clusters(position_defect_heatmap(spark, folder))


def defect_position_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return ops.defect_position_kmeans(position_defect_heatmap(spark, folder))
