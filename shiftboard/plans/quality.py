"""Batch jobs auditing the message log and the form input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.operators import decode as decode_ops
from shiftboard.operators import quality as ops
from shiftboard.operators import requests as req
from shiftboard.session import work_dir
from shiftboard.sources import tables


def audited_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message, copies included, with its decoded fields and first quarantine reason."""
    decoded = decode_ops.decode_messages(
        tables.messages(spark, folder), ("msg_offset", "msg_partition", "broker_ts", "value"), object_flag=True
    )
    return ops.quarantine_reasons(decoded)


def malformed_message_quarantine(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the messages that cannot become reports, with their first reason, to a table of their own.

    Only these are shuffled and written; ``operators.quality.passed_messages`` gives the others.
    """
    path = path or work_dir(spark, "quarantine")
    found = ops.malformed_message_quarantine(audited_messages(spark, folder))
    found.write.mode("errorifexists").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def unknown_reference_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unknown_reference_reports(
        tables.valid_message_reports(spark, folder), tables.machines(spark, folder), tables.failure_types(spark, folder)
    )


def duplicate_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    once = tables.messages(spark, folder).select("msg_offset", "broker_ts", "value").distinct()
    return ops.duplicate_payload_report(once)


def report_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.report_delay_profile(tables.valid_message_reports(spark, folder, ("msg_offset", "broker_ts")))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_delay_quantiles(tables.valid_message_reports(spark, folder, ("msg_offset", "broker_ts")))


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports a 5-minute watermark can drop; the offset block size follows the log's span."""
    lo, hi = tables.read_table(spark, folder, "defect_messages").agg(F.min("msg_offset"), F.max("msg_offset")).first()
    block = ops.offset_block((hi - lo + 1) if lo is not None else 0)
    events = decode_ops.decode_messages(tables.messages(spark, folder)).select("msg_offset", "event_time")
    return ops.late_report_audit(tables.decoded_messages(spark, folder), block=block, events=events)


def coerce_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    return req.coerce_report_fields(tables.report_requests(spark, folder))


def request_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_input_audit(tables.report_requests(spark, folder))


def duplicate_submission_detection(spark: SparkSession, folder: str) -> DataFrame:
    return req.duplicate_submission_detection(tables.report_requests(spark, folder))


