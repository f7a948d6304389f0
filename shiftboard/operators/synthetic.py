"""Demo load: synthetic defect reports drawn from the dimensions.

Every value is drawn from the md5 of a key such as ``seed:day:row:field``, so the
same parameters give the same rows however Spark splits the work. Days come from
``range`` and rows from ``sequence``; machines and failure types are looked up
by their rank, a join against the fixed-size dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.functions.encoding import encode_report


def draw(seed: int, *parts: Column | str, modulus: Column | int) -> Column:
    """Deterministic draw in [0, modulus) from the md5 of ``seed:part:...``."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    value = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    mod = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.when(mod > 0, F.pmod(value, mod))


def ranked(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a 0-based rank by ``key``; only used on the small dimension tables."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(key)) - 1)


def synthesize_reports(
    spark: SparkSession,
    machines: DataFrame,
    failure_types: DataFrame,
    days: int = 5,
    last_day: str = "2026-03-31",
    low: int = 50,
    high: int = 79,
    seed: int = 7,
) -> DataFrame:
    """Reports for each of ``days`` days ending on ``last_day``: ``low``..``high`` rows a day.

    Each row draws a machine with a non-empty grid, a failure type, a cell on that
    machine's grid and a UTC time of its day. ``days <= 0`` gives no rows.
    """
    eligible = ranked(machines.where((F.col("max_x") > 0) & (F.col("max_y") > 0)), "machine_id", "m_rank")
    failures = ranked(failure_types.select("failure_id"), "failure_id", "f_rank")
    n_machines = eligible.select(F.count(F.lit(1))).scalar()
    n_failures = failures.select(F.count(F.lit(1))).scalar()
    end = dt.date.fromisoformat(last_day)
    day_list = spark.range(max(days, 0)).select(F.date_sub(F.lit(end), F.col("id").cast("int")).alias("day"))
    day_key = F.date_format("day", "yyyy-MM-dd")
    per_day = day_list.select("day", (F.lit(low) + draw(seed, day_key, "rows", modulus=high - low + 1)).alias("n"))
    rows = per_day.where("n > 0").select("day", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("row"))
    picks = rows.select(
        "day",
        "row",
        draw(seed, day_key, F.col("row"), "machine", modulus=n_machines).alias("m_rank"),
        draw(seed, day_key, F.col("row"), "failure", modulus=n_failures).alias("f_rank"),
        draw(seed, day_key, F.col("row"), "second", modulus=86400).alias("second"),
    )
    placed = picks.join(eligible, "m_rank").join(failures, "f_rank")
    event_time = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + F.col("second"))
    out = placed.select(
        "machine_id",
        "failure_id",
        draw(seed, day_key, F.col("row"), "posx", modulus=F.col("max_x")).cast("int").alias("posx"),
        draw(seed, day_key, F.col("row"), "posy", modulus=F.col("max_y")).cast("int").alias("posy"),
        event_time.alias("event_time"),
    )
    return out.select(
        "*",
        encode_report(
            F.col("machine_id"), F.col("failure_id"), F.col("posx"), F.col("posy"), F.unix_seconds("event_time")
        ).alias("value"),
    )
