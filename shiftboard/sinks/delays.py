"""Arrival delays as small daily summaries: one quantile sketch per machine, shift and date.

Sketches of any days merge into one, so a question about a period reads its days' sketches and never the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.operators.quality import delay_seconds
from shiftboard.sinks import store
from shiftboard.schemas import DELAY_SKETCHES

#: Sketch size. Ranks are off by less than half a per cent, in nearly all cases also after merging.
SIZE = 800
PERCENTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def add_delay_days(spark: SparkSession, valid: DataFrame, path: str) -> None:
    """Summarize the dates of ``valid`` that the table at ``path`` does not hold yet; it needs ``broker_ts``."""
    known = store.partition_values(store.read_or_empty(spark, path, DELAY_SKETCHES), "stat_date")
    new = valid.where("machine IS NOT NULL").where(~F.col("stat_date").isin(known)) if known else valid.where("machine IS NOT NULL")
    days = new.groupBy(
        F.col("machine").cast("bigint").alias("machine"), "stat_date", F.col("shift").cast("bigint").alias("shift")
    ).agg(F.count(F.lit(1)).alias("reports"), F.kll_sketch_agg_double(delay_seconds(), SIZE).alias("delays"))
    store.write_partitions(days, path, DELAY_SKETCHES.fieldNames(), "stat_date")


def period_delays(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Delay percentiles in seconds per machine and shift, over the dates from ``start`` to ``end`` inclusive."""
    days = store.read_or_empty(spark, path, DELAY_SKETCHES).where(F.col("stat_date").between(start, end))
    merged = days.groupBy("machine", "shift").agg(
        F.sum("reports").alias("reports"), F.kll_merge_agg_double("delays", SIZE).alias("delays")
    )
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged.select("machine", "shift", "reports", *quantiles)
