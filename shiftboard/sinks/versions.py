"""Shift statistics kept as complete versions, one per commit.

    data/commit=<id>/stat_date=<date>/   counts that one commit wrote, never changed afterwards
    versions/                            which commit holds each date's counts in each version

A commit writes the dates it touches to a folder of its own. Then it publishes the version: the list of all
dates with their commits, appended as one file, which appears whole or not at all. Readers join the
data with that list, so they never see a commit under way, and one that was cut short leaves files that no version
names. Untouched dates are shared between versions. One writer at a time, as for the other tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftboard.operators.statistics import STATISTICS_COLUMNS, STATISTICS_KEY, merge_keyed
from shiftboard.schemas import SHIFT_STATISTICS
from shiftboard.sinks.store import partition_values, read_or_empty

VERSIONS = T.StructType(
    [T.StructField("as_of", T.DateType()), T.StructField("stat_date", T.DateType()), T.StructField("commit", T.StringType())]
)
STORED = T.StructType([*SHIFT_STATISTICS.fields, T.StructField("commit", T.StringType())])


def last_writes(writes: DataFrame) -> DataFrame:
    """The last count that ``writes`` (as ``statistics_writes``) set for each key."""
    last = F.max_by("fail_count", F.struct("written_at", "write_id")).alias("fail_count")
    return writes.groupBy(*STATISTICS_KEY).agg(last).select(*STATISTICS_COLUMNS)


def published(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/versions", VERSIONS)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version: ``as_of`` and the statistics as they stood then."""
    stored = read_or_empty(spark, f"{root}/data", STORED)
    return stored.join(published(spark, root), ["commit", "stat_date"]).select("as_of", *STATISTICS_KEY, "fail_count")


def read_version(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The statistics as they stood at the end of ``day``, by default the last version."""
    versions = published(spark, root)
    as_of = (versions if day is None else versions.where(F.col("as_of") <= day)).agg(F.max("as_of")).first()[0]
    return read_versions(spark, root).where(F.col("as_of") == as_of).drop("as_of")


def prepare(spark: SparkSession, root: str, counts: DataFrame) -> tuple[str, list[dt.date]]:
    """Write the dates that ``counts`` touches, merged with the last version, under a new commit id."""
    dates = partition_values(counts, "stat_date")
    stored = read_version(spark, root).where(F.col("stat_date").isin(dates))
    commit = f"c{uuid.uuid4().hex}"
    merged = merge_keyed(stored, counts, STATISTICS_KEY, STATISTICS_COLUMNS)
    merged.hint("rebalance", "stat_date").write.partitionBy("stat_date").parquet(f"{root}/data/commit={commit}")
    return commit, dates


def publish(spark: SparkSession, root: str, as_of: dt.date, commit: str, dates: list[dt.date]) -> None:
    """Make the prepared ``commit`` a version. The list has one row per date, so it is small and one file."""
    versions = published(spark, root)
    last = versions.agg(F.max("as_of")).first()[0]
    kept = versions.where((F.col("as_of") == last) & ~F.col("stat_date").isin(dates)).select("stat_date", "commit").collect()
    rows = [(as_of, day, commit) for day in dates] + [(as_of, *row) for row in kept]
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")


def commit_writes(spark: SparkSession, root: str, as_of: dt.date, writes: DataFrame) -> bool:
    """Add the version of ``as_of`` from that day's ``writes``; False if it or a later one exists already."""
    if not published(spark, root).where(F.col("as_of") >= as_of).isEmpty():
        return False
    counts = last_writes(writes).persist()
    try:
        publish(spark, root, as_of, *prepare(spark, root, counts))
    finally:
        counts.unpersist()
    return True


def commit_days(spark: SparkSession, root: str, writes: DataFrame) -> None:
    """One commit for each UTC date of ``written_at``, in order; days committed before are passed over."""
    dated = writes.withColumn("written_on", F.to_date("written_at")).persist()
    try:
        for day in sorted(partition_values(dated, "written_on")):
            commit_writes(spark, root, day, dated.where(F.col("written_on") == day))
    finally:
        dated.unpersist()
