"""Trends and anomalies over daily and per-shift counts.

All of these start from per-key counts (a few rows per date), so the window
functions and self-joins below run on aggregates, never on raw reports. Trailing
sums over the previous days are built by expanding each count to the later dates
it contributes to and summing per target date: an equi-join-free, skew-free way
to get a calendar window in which missing dates count as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftboard.operators.common import counted, materialize
from shiftboard.operators.totals import WITH_REPORTS

TRAILING_DAYS = 7


def _count(df: DataFrame, *keys: str) -> DataFrame:
    """Per-key counts, computed once and read by every branch of the plan."""
    return materialize(counted(df, *keys))


def _spread_forward(counts: DataFrame, first: int, last: int, value: str = "reports") -> DataFrame:
    """Each count row repeated for the dates ``first``..``last`` days after its own ``stat_date``."""
    others = [c for c in counts.columns if c not in ("stat_date", value)]
    return counts.select(
        F.explode(
            F.sequence(F.date_add("stat_date", first), F.date_add("stat_date", last))
        ).alias("stat_date"),
        *others,
        F.col(value),
    )


def daily_failure_trend(valid: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Daily reports per failure with a trailing ``days``-day mean (missing days count 0).

    Rows cover every date with a valid report times every failure value seen; the
    failure values are gathered once into a small array (one entry per failure
    type) and spread over the dates.
    """
    daily = _count(valid, "stat_date", "failure")
    failures = daily.select(F.array_sort(F.collect_set("failure"))).scalar()
    grid = daily.select("stat_date").distinct().select("stat_date", F.explode(failures).alias("failure"))
    trailing = (
        _spread_forward(daily, 0, days - 1)
        .groupBy("stat_date", "failure")
        .agg(F.sum("reports").alias("window_sum"))
    )
    return (
        grid.join(daily, ["stat_date", "failure"], "left")
        .join(trailing, ["stat_date", "failure"], "left")
        .select(
            "stat_date",
            F.col("failure").cast("int").alias("failure"),
            F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
            (F.coalesce("window_sum", F.lit(0)) / F.lit(days)).alias("avg_7d"),
        )
    )


DAILY_FAILURE_TREND_SQL = WITH_REPORTS + """,
daily AS (SELECT stat_date, failure, count(*) AS n FROM valid_reports GROUP BY ALL),
dates AS (SELECT DISTINCT stat_date FROM valid_reports),
fails AS (SELECT DISTINCT failure FROM valid_reports),
grid AS (SELECT stat_date, failure FROM dates CROSS JOIN fails)
SELECT g.stat_date, g.failure, coalesce(d.n, 0) AS reports,
       coalesce((SELECT sum(n) FROM daily w WHERE w.failure = g.failure
                  AND w.stat_date BETWEEN g.stat_date - 6 AND g.stat_date), 0) / 7.0 AS avg_7d
FROM grid g LEFT JOIN daily d ON d.stat_date = g.stat_date AND d.failure = g.failure
"""


def failure_mix_drift(valid: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Total variation distance between each date's failure mix and the previous ``days`` days'."""
    daily = _count(valid, "stat_date", "failure")
    baseline = (
        _spread_forward(daily, 1, days)
        .groupBy("stat_date", "failure")
        .agg(F.sum("reports").alias("base"))
    )
    day_totals = daily.groupBy("stat_date").agg(F.sum("reports").alias("reports"))
    base_totals = baseline.groupBy("stat_date").agg(F.sum("base").alias("baseline_reports"))
    shares = (
        daily.join(baseline, ["stat_date", "failure"], "full")
        .join(day_totals, "stat_date", "left_semi")
        .join(day_totals.withColumnRenamed("reports", "day_total"), "stat_date")
        .join(base_totals, "stat_date", "left")
        .groupBy("stat_date")
        .agg(
            (
                F.sum(
                    F.abs(
                        F.coalesce("reports", F.lit(0)) / F.col("day_total")
                        - F.coalesce("base", F.lit(0)) / F.col("baseline_reports")
                    )
                )
                / 2
            ).alias("tv_distance")
        )
    )
    return day_totals.join(base_totals, "stat_date", "left").join(shares, "stat_date", "left").select(
        "stat_date",
        F.col("reports").cast("bigint").alias("reports"),
        F.coalesce("baseline_reports", F.lit(0)).cast("bigint").alias("baseline_reports"),
        F.when(F.coalesce("baseline_reports", F.lit(0)) > 0, F.col("tv_distance")).alias("tv_distance"),
    )


FAILURE_MIX_DRIFT_SQL = WITH_REPORTS + """,
daily AS (SELECT stat_date, failure, count(*) AS n FROM valid_reports GROUP BY ALL),
dates AS (SELECT stat_date, sum(n) AS reports FROM daily GROUP BY stat_date),
base AS (SELECT d.stat_date, w.failure, sum(w.n) AS n FROM dates d JOIN daily w
         ON w.stat_date BETWEEN d.stat_date - 7 AND d.stat_date - 1 GROUP BY ALL),
base_tot AS (SELECT stat_date, sum(n) AS baseline_reports FROM base GROUP BY stat_date),
mix AS (
  SELECT coalesce(a.stat_date, b.stat_date) AS stat_date, coalesce(a.failure, b.failure) AS failure,
         coalesce(a.n, 0) AS n_day, coalesce(b.n, 0) AS n_base
  FROM (SELECT * FROM daily) a FULL JOIN base b ON a.stat_date = b.stat_date AND a.failure = b.failure)
SELECT d.stat_date, d.reports, coalesce(t.baseline_reports, 0) AS baseline_reports,
       CASE WHEN coalesce(t.baseline_reports, 0) > 0 THEN
         (SELECT sum(abs(m.n_day / d.reports - m.n_base / t.baseline_reports)) / 2 FROM mix m
          WHERE m.stat_date = d.stat_date) END AS tv_distance
FROM dates d LEFT JOIN base_tot t ON t.stat_date = d.stat_date
"""


def shift_count_zscore(valid: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Each (date, shift, failure) count against the same shift on the ``days`` previous dates.

    Mean and population standard deviation treat dates without reports as 0. The
    variance is formed from exact integer sums, so equal counts give exactly 0.
    """
    counts = _count(valid, "stat_date", "shift", "failure")
    previous = (
        _spread_forward(counts, 1, days)
        .groupBy("stat_date", "shift", "failure")
        .agg(F.sum("reports").alias("s1"), F.sum(F.col("reports") * F.col("reports")).alias("s2"))
    )
    s1 = F.coalesce("s1", F.lit(0))
    s2 = F.coalesce("s2", F.lit(0))
    spread = F.lit(days) * s2 - s1 * s1
    mean = s1 / F.lit(days)
    sd = F.sqrt(spread) / F.lit(days)
    return counts.join(previous, ["stat_date", "shift", "failure"], "left").select(
        "stat_date",
        F.col("shift").cast("int").alias("shift"),
        F.col("failure").cast("int").alias("failure"),
        "reports",
        mean.alias("mean_prev"),
        sd.alias("sd_prev"),
        F.when(spread > 0, (F.col("reports") - mean) / sd).alias("zscore"),
    )


SHIFT_COUNT_ZSCORE_SQL = WITH_REPORTS + """,
counts AS (SELECT stat_date, shift, failure, count(*) AS n FROM valid_reports GROUP BY ALL),
prev AS (
  SELECT c.stat_date, c.shift, c.failure, c.n, coalesce(p.n, 0) AS pn
  FROM counts c CROSS JOIN range(1, 8) AS t(i)
  LEFT JOIN counts p ON p.stat_date = c.stat_date - CAST(t.i AS INTEGER) AND p.shift = c.shift AND p.failure = c.failure)
SELECT stat_date, shift, failure, any_value(n) AS reports, avg(pn) AS mean_prev, stddev_pop(pn) AS sd_prev,
       CASE WHEN stddev_pop(pn) > 0 THEN (any_value(n) - avg(pn)) / stddev_pop(pn) END AS zscore
FROM prev GROUP BY stat_date, shift, failure
"""


def _next_slot(date: Column, shift: Column) -> tuple[Column, Column]:
    """The shift slot after (date, shift); shift 3 is followed by shift 1 of the next date."""
    last = shift >= 3
    return (
        F.when(last, F.date_add(date, 1)).otherwise(date),
        F.when(last, F.lit(1)).otherwise(shift + 1),
    )


def shift_over_shift_change(valid: DataFrame) -> DataFrame:
    """Each (date, shift, failure) count against the same failure in the preceding shift slot."""
    counts = _count(valid, "stat_date", "shift", "failure")
    next_date, next_shift = _next_slot(F.col("stat_date"), F.col("shift"))
    previous = counts.select(
        next_date.alias("stat_date"),
        next_shift.cast("int").alias("shift"),
        "failure",
        F.col("reports").alias("previous_reports"),
    )
    prev = F.coalesce("previous_reports", F.lit(0)).cast("bigint")
    return counts.join(previous, ["stat_date", "shift", "failure"], "left").select(
        "stat_date",
        F.col("shift").cast("int").alias("shift"),
        F.col("failure").cast("int").alias("failure"),
        "reports",
        prev.alias("previous_reports"),
        (F.col("reports") - prev).alias("change"),
    )


SHIFT_OVER_SHIFT_CHANGE_SQL = WITH_REPORTS + """,
counts AS (SELECT stat_date, shift, failure, count(*) AS n FROM valid_reports GROUP BY ALL)
SELECT c.stat_date, c.shift, c.failure, c.n AS reports, coalesce(p.n, 0) AS previous_reports,
       c.n - coalesce(p.n, 0) AS change
FROM counts c LEFT JOIN counts p ON p.failure = c.failure AND
  ((c.shift > 1 AND p.stat_date = c.stat_date AND p.shift = c.shift - 1) OR
   (c.shift = 1 AND p.stat_date = c.stat_date - 1 AND p.shift = 3))
"""


def shift_failure_association(valid: DataFrame) -> DataFrame:
    """Shift-by-failure contingency table with expected counts, residuals and chi-square.

    Every input is a per-shift or per-failure count, so the table has at most
    3 x (failure values) rows; the chi-square sum runs over that table.
    """
    observed = _count(valid, "shift", "failure").withColumnRenamed("reports", "observed_count")
    per_failure = observed.groupBy("failure").agg(F.sum("observed_count").alias("failure_total"))
    per_shift = observed.groupBy("shift").agg(F.sum("observed_count").alias("shift_total"))
    total = per_failure.select(F.sum("failure_total")).scalar()
    cells = (
        per_failure.select("failure", "failure_total", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("shift"))
        .join(observed, ["shift", "failure"], "left")
        .join(per_shift, "shift", "left")
    )
    o = F.coalesce("observed_count", F.lit(0)).cast("bigint")
    e = F.coalesce("shift_total", F.lit(0)) * F.col("failure_total") / total
    table = cells.select(
        F.col("shift").cast("int").alias("shift"),
        F.col("failure").cast("int").alias("failure"),
        o.alias("observed"),
        e.alias("expected"),
    )
    contribution = F.when(F.col("expected") > 0, F.pow(F.col("observed") - F.col("expected"), 2) / F.col("expected"))
    chi_square = table.select(F.sum(contribution)).scalar()
    return table.select(
        "shift",
        "failure",
        "observed",
        "expected",
        F.when(F.col("expected") > 0, (F.col("observed") - F.col("expected")) / F.sqrt("expected")).alias("residual"),
        chi_square.alias("chi_square"),
    )


SHIFT_FAILURE_ASSOCIATION_SQL = WITH_REPORTS + """,
n AS (SELECT count(*) AS n FROM valid_reports),
fails AS (SELECT failure, count(*) AS ft FROM valid_reports GROUP BY failure),
shifts AS (SELECT shift, count(*) AS st FROM valid_reports GROUP BY shift),
obs AS (SELECT shift, failure, count(*) AS o FROM valid_reports GROUP BY ALL),
cells AS (
  SELECT CAST(s.i AS INTEGER) AS shift, f.failure, coalesce(o.o, 0) AS observed,
         coalesce(sh.st, 0) * f.ft / (SELECT n FROM n) AS expected
  FROM fails f CROSS JOIN range(1, 4) AS s(i)
  LEFT JOIN obs o ON o.shift = s.i AND o.failure = f.failure
  LEFT JOIN shifts sh ON sh.shift = s.i)
SELECT shift, failure, observed, expected,
       CASE WHEN expected > 0 THEN (observed - expected) / sqrt(expected) END AS residual,
       (SELECT sum(CASE WHEN expected > 0 THEN (observed - expected) ^ 2 / expected END) FROM cells) AS chi_square
FROM cells
"""


MINUTES_PER_DAY = 1440


def defect_burst_detection(valid: DataFrame, min_reports: int = 5, rate_factor: float = 4.0) -> DataFrame:
    """Runs of consecutive hot minutes per machine.

    A minute is hot when the machine has at least ``min_reports`` reports in it and
    at least ``rate_factor`` times its mean per-minute rate of that date. Runs are
    found gaps-and-islands style: minute index minus row number is constant
    within a run. Both the rate and the runs are computed on per-minute counts,
    so a busy machine contributes at most 1440 rows per day.
    """
    minute = F.floor(F.unix_seconds("event_time") / 60).cast("bigint")
    per_minute = materialize(
        valid.where(F.col("machine").isNotNull())
        .groupBy("machine", minute.alias("minute"), F.col("stat_date"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    daily = per_minute.groupBy("machine", "stat_date").agg(F.sum("reports").alias("day_reports"))
    hot = per_minute.join(daily, ["machine", "stat_date"]).where(
        (F.col("reports") >= min_reports)
        & (F.col("reports") >= F.lit(rate_factor) * F.col("day_reports") / MINUTES_PER_DAY)
    )
    run = F.col("minute") - F.row_number().over(Window.partitionBy("machine").orderBy("minute"))
    return (
        hot.select("machine", "minute", "reports", run.alias("run"))
        .groupBy("machine", "run")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("reports").alias("reports"),
        )
        .select(
            F.col("machine").cast("int").alias("machine"),
            F.timestamp_seconds(F.col("first_minute") * 60).alias("burst_start"),
            F.timestamp_seconds((F.col("last_minute") + 1) * 60).alias("burst_end"),
            (F.col("last_minute") - F.col("first_minute") + 1).alias("minutes"),
            F.col("reports").cast("bigint").alias("reports"),
        )
    )


DEFECT_BURST_DETECTION_SQL = WITH_REPORTS + """,
per_minute AS (
  SELECT machine, stat_date, epoch(event_time)::BIGINT // 60 AS minute, count(*) AS reports
  FROM valid_reports WHERE machine IS NOT NULL GROUP BY ALL),
daily AS (SELECT machine, stat_date, sum(reports) AS day_reports FROM per_minute GROUP BY ALL),
hot AS (
  SELECT p.machine, p.minute, p.reports FROM per_minute p JOIN daily d USING (machine, stat_date)
  WHERE p.reports >= 5 AND p.reports >= 4.0 * d.day_reports / 1440),
runs AS (SELECT *, minute - row_number() OVER (PARTITION BY machine ORDER BY minute) AS run FROM hot)
SELECT machine, make_timestamp(min(minute) * 60000000) AS burst_start,
       make_timestamp((max(minute) + 1) * 60000000) AS burst_end,
       max(minute) - min(minute) + 1 AS minutes, sum(reports) AS reports
FROM runs GROUP BY machine, run
"""
