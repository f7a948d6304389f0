"""Jobs that produce report messages: form submissions, demo load and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.functions.shifts import assign_shift, production_date
from shiftboard.operators import forecast as forecast_ops
from shiftboard.operators import requests as req
from shiftboard.operators import synthetic
from shiftboard.operators.common import materialize
from shiftboard.session import work_dir
from shiftboard.sinks.messages import publish_to_folder
from shiftboard.sources import tables

DEMO_DAYS = 5
DEMO_LAST_DAY = "2026-03-31"
DEMO_SEED = 7


def report_submission(spark: SparkSession, folder: str, topic_folder: str | None = None) -> DataFrame:
    """Encode every form request as a report message and publish it; returns the messages."""
    messages = req.report_submission(tables.report_requests(spark, folder))
    publish_to_folder(messages, topic_folder or work_dir(spark, "report-topic"))
    return messages


def random_report_generator(
    spark: SparkSession,
    folder: str,
    days: int = DEMO_DAYS,
    last_day: str = DEMO_LAST_DAY,
    low: int = 50,
    high: int = 79,
    seed: int = DEMO_SEED,
    topic_folder: str | None = None,
) -> DataFrame:
    """Synthesize demo reports from the dimensions and publish them; returns the reports."""
    reports = synthetic.synthesize_reports(
        spark, tables.machines(spark, folder), tables.failure_types(spark, folder), days, last_day, low, high, seed
    )
    publish_to_folder(reports, topic_folder or work_dir(spark, "demo-topic"))
    return reports


def failure_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each failure type's count in the next three shifts from the past shift totals."""
    valid = tables.valid_message_reports(spark, folder)
    totals = materialize(valid.groupBy("stat_date", "shift", "failure").agg(F.count(F.lit(1)).alias("reports")))
    log_end = tables.read_table(spark, folder, "defect_messages").agg(F.max("broker_ts").alias("ts"))
    last = log_end.select(F.struct(production_date(F.col("ts")).alias("stat_date"), assign_shift(F.col("ts")).alias("shift"))).scalar()
    return forecast_ops.failure_count_forecast(totals, last=last)
