"""The raw report archive: headerless CSV lines of decoded reports.

A line is ``event time, machine, failure, posx, posy, epoch seconds`` with the
event time as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC and empty fields for nulls.
Lines are parsed with a fixed schema by Spark's CSV expression; a field that is
empty or not of its type is null, and the time must match its format exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.functions.shifts import production_date
from shiftboard.functions.timeconv import parse_archive_time
from shiftboard.operators.decode import REPORT_FIELDS
from shiftboard.schemas import ARCHIVE_LINE_DDL

ARCHIVE_COLUMNS = ["event_time", *REPORT_FIELDS, "epoch_seconds"]


def parse_archive_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed archive rows, one per line, repeated lines kept."""
    parsed = lines.select(F.from_csv(F.col(column), ARCHIVE_LINE_DDL).alias("_csv"))
    return parsed.select(
        parse_archive_time(F.col("_csv.event_time")).alias("event_time"),
        *[F.col(f"_csv.{name}").alias(name) for name in REPORT_FIELDS],
        F.col("_csv.epoch_seconds").alias("epoch_seconds"),
    )


def with_report_date(rows: DataFrame) -> DataFrame:
    """Archive rows plus the UTC date of their event time (null without one)."""
    return rows.select(*ARCHIVE_COLUMNS, production_date(F.col("event_time")).alias("report_date"))


ARCHIVE_ROWS_SQL = """
WITH archive_split AS (
  SELECT string_split(line, ',') AS f FROM archive_lines),
archive_typed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
              THEN TRY_CAST(replace(replace(f[1], 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time,
         TRY_CAST(nullif(f[2], '') AS INTEGER) AS machine, TRY_CAST(nullif(f[3], '') AS INTEGER) AS failure,
         TRY_CAST(nullif(f[4], '') AS INTEGER) AS posx, TRY_CAST(nullif(f[5], '') AS INTEGER) AS posy,
         TRY_CAST(nullif(f[6], '') AS BIGINT) AS epoch_seconds
  FROM archive_split)
"""

ARCHIVE_TO_PARQUET_SQL = ARCHIVE_ROWS_SQL + """
SELECT event_time, machine, failure, posx, posy, epoch_seconds, CAST(event_time AS DATE) AS report_date FROM archive_typed
"""

ARCHIVE_VALID_SQL = ARCHIVE_ROWS_SQL + """,
archive_valid AS (
  SELECT failure, CAST(event_time AS DATE) AS stat_date, CAST(hour(event_time) // 8 + 1 AS INTEGER) AS shift
  FROM archive_typed WHERE event_time IS NOT NULL AND failure IS NOT NULL),
incoming AS (SELECT CAST(failure AS BIGINT) AS id_failure, count(*) AS fail_count, stat_date, CAST(shift AS BIGINT) AS shift
             FROM archive_valid GROUP BY failure, stat_date, shift)
"""

ARCHIVE_BACKFILL_STATISTICS_SQL = ARCHIVE_VALID_SQL + """
SELECT id_failure, fail_count, stat_date, shift FROM incoming
UNION ALL
SELECT s.id_failure, s.fail_count, s.stat_date, s.shift FROM shift_statistics s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.id_failure = s.id_failure AND i.stat_date = s.stat_date AND i.shift = s.shift)
"""
