"""Forecast of per-shift failure counts from past shift totals.

For each failure type and shift number, a least-squares line is fitted to its
daily counts over the last ``history_days`` dates (dates without reports count
0), and evaluated at the coming shift slots. The fit uses Spark's regression
aggregates, so each (failure, shift) series is reduced where it lies; the series
are one row per date and shift, a small input whatever the report volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_DAYS = 14
HORIZON_SHIFTS = 3


def failure_count_forecast(
    totals: DataFrame, history_days: int = HISTORY_DAYS, horizon: int = HORIZON_SHIFTS, last: Column | None = None
) -> DataFrame:
    """Forecast counts of each failure type for the ``horizon`` shift slots after the ``last`` one.

    ``totals`` has ``stat_date, shift, failure, reports`` rows (zero rows absent).
    ``last`` is the shift in which the log ends, a struct of ``stat_date`` and ``shift``; reports of later shifts
    come from clocks that run ahead and are left out. By default it is the last shift of ``totals``.
    """
    slot = F.struct("stat_date", "shift")
    if last is None:
        last = totals.select(F.max(slot)).scalar()
    else:
        totals = totals.where(slot <= last)
    last_date = last["stat_date"]
    last_slot = F.unix_date(last_date) * 3 + last["shift"] - 1
    series_keys = totals.select("failure", "shift").distinct()
    history = series_keys.select(
        "failure",
        "shift",
        F.explode(F.sequence(F.date_sub(last_date, history_days - 1), last_date)).alias("stat_date"),
    ).where(slot <= last)
    observed = history.join(totals, ["stat_date", "shift", "failure"], "left").select(
        "failure",
        "shift",
        F.datediff("stat_date", last_date).alias("t"),
        F.coalesce("reports", F.lit(0)).cast("double").alias("n"),
    )
    fits = observed.groupBy("failure", "shift").agg(
        F.regr_slope("n", "t").alias("slope"),
        F.regr_intercept("n", "t").alias("intercept"),
        F.avg("n").alias("mean"),
    )
    slots = totals.select("failure").distinct().select(
        "failure", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).select("failure", (last_slot + F.col("step")).alias("slot"))
    coming = slots.select(
        "failure",
        F.date_from_unix_date(F.floor(F.col("slot") / 3).cast("int")).alias("stat_date"),
        (F.pmod(F.col("slot"), F.lit(3)) + 1).cast("int").alias("shift"),
    )
    predicted = coming.join(fits, ["failure", "shift"], "left").select(
        F.col("failure").cast("int").alias("failure"),
        "stat_date",
        "shift",
        F.greatest(
            F.coalesce(
                F.col("intercept") + F.col("slope") * F.datediff("stat_date", last_date), F.col("mean"), F.lit(0.0)
            ),
            F.lit(0.0),
        ).alias("forecast"),
    )
    return predicted
