"""Counts of valid reports by shift, date, machine and failure type.

Every aggregate here groups already-decoded reports on a handful of low
cardinality keys, so Spark combines map-side first: the shuffle carries one row
per key and task, never the skew of a hot machine or failure type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftboard.functions.shifts import hour_of_day
from shiftboard.operators.common import materialize
from shiftboard.operators.decode import DECODED_REPORTS_SQL

WITH_REPORTS = "WITH " + DECODED_REPORTS_SQL


def shift_failure_totals(valid: DataFrame) -> DataFrame:
    """Reports per (failure, production date, shift): what the statistics table is meant to hold."""
    return valid.groupBy("failure", "stat_date", "shift").agg(F.count(F.lit(1)).alias("fail_count")).select(
        F.col("failure").cast("bigint").alias("id_failure"),
        "fail_count",
        "stat_date",
        F.col("shift").cast("bigint").alias("shift"),
    )


SHIFT_FAILURE_TOTALS_SQL = WITH_REPORTS + """
SELECT CAST(failure AS BIGINT) AS id_failure, count(*) AS fail_count, stat_date, CAST(shift AS BIGINT) AS shift
FROM valid_reports GROUP BY failure, stat_date, shift
"""


def in_shift(shift: int, date: dt.date | str) -> Column:
    """Condition on reports or totals: they belong to one shift of one date."""
    return (F.col("shift") == F.lit(shift)) & (F.col("stat_date") == F.lit(date).cast("date"))


SHIFT_BREAKDOWN_ENTRY_SQL = WITH_REPORTS + """
SELECT CAST(failure AS BIGINT) AS id_failure, count(*) AS fail_count, stat_date, CAST(shift AS BIGINT) AS shift
FROM valid_reports WHERE shift = 2 AND stat_date = DATE '2026-03-10' GROUP BY failure, stat_date, shift
"""


def machine_shift_counts(valid: DataFrame) -> DataFrame:
    """Reports per (machine, date, shift, failure), computed once (see ``materialize``)."""
    return materialize(
        valid.where(F.col("machine").isNotNull())
        .groupBy("machine", "stat_date", "shift", "failure")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def busiest_machine(counts: DataFrame):
    """The machine with the most valid reports (the smaller id on a tie), as a scalar column."""
    per_machine = counts.groupBy("machine").agg(F.sum("reports").alias("reports"))
    return per_machine.orderBy(F.desc("reports"), F.asc("machine")).limit(1).select("machine").scalar()


def machine_shift_breakdown(counts: DataFrame, machine, start, end) -> DataFrame:
    """Reports per (date, shift, failure) of one machine between two dates, both included.

    ``counts`` holds reports per (machine, date, shift, failure); ``machine`` is
    an id or a one-value column such as ``busiest_machine``.
    """
    machine_col = machine if not isinstance(machine, (int, str)) else F.lit(machine).cast("int")
    return counts.where(
        (F.col("machine") == machine_col)
        & F.col("stat_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select("stat_date", "shift", "failure", "reports")


MACHINE_SHIFT_BREAKDOWN_SQL = WITH_REPORTS + """,
top AS (SELECT machine FROM valid_reports WHERE machine IS NOT NULL GROUP BY machine
        ORDER BY count(*) DESC, machine ASC LIMIT 1)
SELECT stat_date, shift, failure, count(*) AS reports FROM valid_reports
WHERE machine = (SELECT machine FROM top) AND stat_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
GROUP BY stat_date, shift, failure
"""


def shift_number_totals(valid: DataFrame) -> DataFrame:
    """Totals by shift number over the whole period, and the mean per production date.

    The divisor is the number of dates with any valid report, computed once as a
    scalar subquery.
    """
    per_date = materialize(valid.groupBy("shift", "failure", "stat_date").agg(F.count(F.lit(1)).alias("reports")))
    dates = per_date.select(F.countDistinct("stat_date")).scalar()
    return (
        per_date.groupBy("shift", "failure")
        .agg(F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("active_dates"))
        .select("shift", "failure", "reports", "active_dates", (F.col("reports") / dates).alias("mean_per_date"))
    )


SHIFT_NUMBER_TOTALS_SQL = WITH_REPORTS + """
SELECT shift, failure, count(*) AS reports, count(DISTINCT stat_date) AS active_dates,
       count(*) / (SELECT count(DISTINCT stat_date) FROM valid_reports) AS mean_per_date
FROM valid_reports GROUP BY shift, failure
"""


def weekly_failure_totals(valid: DataFrame) -> DataFrame:
    """Reports per ISO 8601 week (week-based year and week number) and failure."""
    return (
        valid.select(
            F.extract(F.lit("YEAROFWEEK"), F.col("stat_date")).cast("int").alias("iso_year"),
            F.weekofyear("stat_date").cast("int").alias("iso_week"),
            "failure",
        )
        .groupBy("iso_year", "iso_week", "failure")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


WEEKLY_FAILURE_TOTALS_SQL = WITH_REPORTS + """
SELECT CAST(isoyear(stat_date) AS INTEGER) AS iso_year, CAST(weekofyear(stat_date) AS INTEGER) AS iso_week,
       failure, count(*) AS reports
FROM valid_reports GROUP BY ALL
"""


def hourly_defect_profile(valid: DataFrame) -> DataFrame:
    """Reports per UTC hour and failure, with the hour's share of that failure's reports."""
    counts = valid.groupBy(hour_of_day(F.col("event_time")).alias("hour"), "failure").agg(
        F.count(F.lit(1)).alias("reports")
    )
    # At most 24 rows per failure reach each window partition.
    per_failure = Window.partitionBy("failure")
    return counts.select(
        "hour", "failure", "reports", (F.col("reports") / F.sum("reports").over(per_failure)).alias("share_of_failure")
    )


HOURLY_DEFECT_PROFILE_SQL = WITH_REPORTS + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, failure, count(*) AS reports,
       count(*) / sum(count(*)) OVER (PARTITION BY failure) AS share_of_failure
FROM valid_reports GROUP BY hour(event_time), failure
"""


def machine_failure_totals(valid: DataFrame, machines: DataFrame) -> DataFrame:
    """Reports per (machine, failure) over the whole period, with the machine's name as stored.

    The dimension is joined after aggregating, to at most one row per pair; Spark
    broadcasts it when its size is under the broadcast threshold and falls back to
    a sort-merge join otherwise.
    """
    counts = (
        valid.where(F.col("machine").isNotNull())
        .groupBy("machine", "failure")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    names = machines.select(F.col("machine_id"), F.col("name").alias("machine_name"))
    return counts.join(names, counts["machine"] == names["machine_id"], "left").select(
        "machine", "failure", "machine_name", "reports"
    )


MACHINE_FAILURE_TOTALS_SQL = WITH_REPORTS + """
SELECT r.machine, r.failure, m.name AS machine_name, count(*) AS reports
FROM valid_reports r LEFT JOIN machines m ON m.machine_id = r.machine
WHERE r.machine IS NOT NULL GROUP BY r.machine, r.failure, m.name
"""


def failure_pareto(valid: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Failures ranked by report count with share and cumulative share.

    The ranking window runs over the per-failure counts: one row per failure type,
    a small input whatever the volume of reports.
    """
    counts = materialize(valid.groupBy("failure").agg(F.count(F.lit(1)).alias("reports")))
    ranked = Window.orderBy(F.desc("reports"), F.asc("failure"))
    total = counts.select(F.sum("reports")).scalar()
    names = failure_types.select(F.col("failure_id"), F.col("name").alias("failure_name"))
    return (
        counts.select(
            "failure",
            "reports",
            F.row_number().over(ranked).alias("pareto_rank"),
            (F.sum("reports").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) / total).alias(
                "cumulative_share"
            ),
            (F.col("reports") / total).alias("share"),
        )
        .join(names, F.col("failure") == F.col("failure_id"), "left")
        .select("failure", "failure_name", "pareto_rank", "reports", "share", "cumulative_share")
    )


FAILURE_PARETO_SQL = WITH_REPORTS + """,
counts AS (SELECT failure, count(*) AS reports FROM valid_reports GROUP BY failure),
ranked AS (SELECT failure, reports,
                  CAST(row_number() OVER (ORDER BY reports DESC, failure ASC) AS INTEGER) AS pareto_rank,
                  reports / sum(reports) OVER () AS share,
                  sum(reports) OVER (ORDER BY reports DESC, failure ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    / sum(reports) OVER () AS cumulative_share
           FROM counts)
SELECT r.failure, f.name AS failure_name, r.pareto_rank, r.reports, r.share, r.cumulative_share
FROM ranked r LEFT JOIN failure_types f ON f.failure_id = r.failure
"""


def plant_zone_shift_totals(decoded: DataFrame, zone: str) -> DataFrame:
    """Shift totals with date and shift taken from the plant's wall clock in ``zone``."""
    from shiftboard.operators.reports import valid_reports

    return shift_failure_totals(valid_reports(decoded, zone))


PLANT_ZONE_SHIFT_TOTALS_SQL = WITH_REPORTS + """,
local AS (SELECT failure, timezone('Europe/Berlin', timezone('UTC', event_time)) AS wall FROM valid_reports)
SELECT CAST(failure AS BIGINT) AS id_failure, count(*) AS fail_count, CAST(wall AS DATE) AS stat_date,
       CAST(hour(wall) // 8 + 1 AS BIGINT) AS shift
FROM local GROUP BY ALL
"""


def daily_top_machines(valid: DataFrame, machines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` machines with most reports each day, with name and share of the day's reports.

    Reports are counted once per (date, machine), the null machine included so
    that the day's total covers every valid report; the ranking window then runs
    over one row per machine and day.
    """
    per_machine = materialize(valid.groupBy("stat_date", "machine").agg(F.count(F.lit(1)).alias("reports")))
    day_totals = per_machine.groupBy("stat_date").agg(F.sum("reports").alias("day_reports"))
    ranked = Window.partitionBy("stat_date").orderBy(F.desc("reports"), F.asc("machine"))
    top = (
        per_machine.where(F.col("machine").isNotNull())
        .select("stat_date", "machine", "reports", F.row_number().over(ranked).alias("day_rank"))
        .where(F.col("day_rank") <= k)
    )
    names = machines.select(F.col("machine_id"), F.col("name").alias("machine_name"))
    return (
        top.join(day_totals, "stat_date")
        .join(names, F.col("machine") == F.col("machine_id"), "left")
        .select(
            "stat_date",
            F.col("day_rank").cast("int").alias("day_rank"),
            F.col("machine").cast("int").alias("machine"),
            "machine_name",
            "reports",
            (F.col("reports") / F.col("day_reports")).alias("share"),
        )
    )


DAILY_TOP_MACHINES_SQL = WITH_REPORTS + """,
per_machine AS (SELECT stat_date, machine, count(*) AS reports FROM valid_reports GROUP BY ALL),
day_totals AS (SELECT stat_date, sum(reports) AS day_reports FROM per_machine GROUP BY stat_date),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY stat_date ORDER BY reports DESC, machine ASC) AS INTEGER) AS day_rank
           FROM per_machine WHERE machine IS NOT NULL)
SELECT r.stat_date, r.day_rank, r.machine, m.name AS machine_name, r.reports, r.reports / t.day_reports AS share
FROM ranked r JOIN day_totals t USING (stat_date) LEFT JOIN machines m ON m.machine_id = r.machine
WHERE r.day_rank <= 5
"""
