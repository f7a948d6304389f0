"""Sliding-window counts: the aggregate the streaming job keeps.

Each report lies in five half-open 5-minute windows whose starts are whole
minutes (size 5 minutes, slide 1 minute). Date and shift come from the report,
not the window, so a window spanning 08:00 gives one row per shift.

``F.window`` expands each row into its windows inside the same code-generated
stage as the partial aggregate; only one row per window key and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.operators.common import counted
from shiftboard.operators.totals import WITH_REPORTS

WINDOW_DURATION = "5 minutes"
SLIDE_DURATION = "1 minute"


def windowed(valid: DataFrame, size: str = WINDOW_DURATION, slide: str = SLIDE_DURATION):
    """Group valid reports by sliding window, production date, shift and failure."""
    return valid.groupBy(
        F.window("event_time", size, slide).alias("window"),
        F.col("stat_date").alias("report_date"),
        "shift",
        "failure",
    )


def flatten_window_counts(counts: DataFrame) -> DataFrame:
    """Window struct to ``window_start`` / ``window_end`` columns."""
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "report_date",
        F.col("shift").cast("int").alias("shift"),
        F.col("failure").cast("int").alias("failure"),
        "cnt",
    )


def sliding_failure_counts(valid: DataFrame, size: str = WINDOW_DURATION, slide: str = SLIDE_DURATION) -> DataFrame:
    """Report count per sliding window, date, shift and failure; ``size`` and ``slide`` are whole minutes.

    Reports are counted per minute first, so that only the counts are repeated for each window.
    """
    minutes = counted(
        valid.withColumn("event_time", F.date_trunc("minute", "event_time")), "event_time", "stat_date", "shift", "failure"
    )
    return flatten_window_counts(windowed(minutes, size, slide).agg(F.sum("reports").alias("cnt")))


SLIDING_FAILURE_COUNTS_SQL = WITH_REPORTS + """,
windows AS (
  SELECT date_trunc('minute', event_time) - to_minutes(i) AS window_start, stat_date AS report_date, shift, failure
  FROM valid_reports, range(5) AS t(i))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, report_date, shift, failure, count(*) AS cnt
FROM windows GROUP BY ALL
"""


def latest_window_counts(window_counts: DataFrame) -> DataFrame:
    """Per (failure, date, shift): the count of the window with the greatest start.

    This is what a statistics row holds when every window's count overwrites it
    in time order. It is not a shift total.
    """
    return window_counts.groupBy("failure", "report_date", "shift").agg(
        F.max_by("cnt", "window_start").alias("fail_count")
    ).select(
        F.col("failure").cast("bigint").alias("id_failure"),
        "fail_count",
        F.col("report_date").alias("stat_date"),
        F.col("shift").cast("bigint").alias("shift"),
    )


LATEST_WINDOW_COUNTS_SQL = WITH_REPORTS + """,
windows AS (
  SELECT date_trunc('minute', event_time) - to_minutes(i) AS window_start, stat_date, shift, failure
  FROM valid_reports, range(5) AS t(i)),
counts AS (SELECT window_start, stat_date, shift, failure, count(*) AS cnt FROM windows GROUP BY ALL)
SELECT CAST(failure AS BIGINT) AS id_failure, arg_max(cnt, window_start) AS fail_count, stat_date,
       CAST(shift AS BIGINT) AS shift
FROM counts GROUP BY failure, stat_date, shift
"""


def peak_window_per_shift(window_counts: DataFrame) -> DataFrame:
    """Per (failure, date, shift): the greatest window count and the earliest window reaching it."""
    peak = F.min_by("window_start", F.struct(-F.col("cnt"), F.col("window_start")))
    return window_counts.groupBy("failure", "report_date", "shift").agg(
        F.max("cnt").alias("peak_count"), peak.alias("peak_window_start")
    ).select(
        F.col("failure").cast("bigint").alias("id_failure"),
        F.col("report_date").alias("stat_date"),
        F.col("shift").cast("bigint").alias("shift"),
        "peak_count",
        "peak_window_start",
    )


PEAK_WINDOW_PER_SHIFT_SQL = WITH_REPORTS + """,
windows AS (
  SELECT date_trunc('minute', event_time) - to_minutes(i) AS window_start, stat_date, shift, failure
  FROM valid_reports, range(5) AS t(i)),
counts AS (SELECT window_start, stat_date, shift, failure, count(*) AS cnt FROM windows GROUP BY ALL)
SELECT CAST(failure AS BIGINT) AS id_failure, stat_date, CAST(shift AS BIGINT) AS shift,
       max(cnt) AS peak_count, arg_min(window_start, (-cnt, window_start)) AS peak_window_start
FROM counts GROUP BY failure, stat_date, shift
"""
