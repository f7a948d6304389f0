"""Laws that hold whatever the data: sums, round trips, plan shape."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import support
from shiftboard.functions import coerce_int
from shiftboard.operators.decode import decode_messages
from shiftboard.plans import generate, totals, windows
from shiftboard.sources import tables


def test_totals_and_windows_sum_to_valid_reports(spark):
    folder = support.data_dir("sf0.01")
    valid = tables.valid_message_reports(spark, folder).count()
    assert totals.shift_failure_totals(spark, folder).agg(F.sum("fail_count")).first()[0] == valid
    assert windows.sliding_failure_counts(spark, folder).agg(F.sum("cnt")).first()[0] == 5 * valid
    latest = windows.latest_window_counts(spark, folder).withColumnRenamed("fail_count", "latest")
    joined = latest.join(totals.shift_failure_totals(spark, folder), ["id_failure", "stat_date", "shift"], "full")
    assert joined.where(F.col("latest").isNull() | F.col("fail_count").isNull()).count() == 0
    assert joined.where((F.col("latest") < 1) | (F.col("latest") > F.col("fail_count"))).count() == 0


def test_submission_round_trips_through_decoding(spark):
    folder = support.data_dir("odd")
    published = generate.report_submission(spark, folder)
    as_messages = published.select(
        F.col("request_id").alias("msg_offset"), F.col("value").cast("binary").alias("value")
    )
    decoded = decode_messages(as_messages, ("msg_offset",))
    requests = tables.report_requests(spark, folder).select(
        F.col("request_id").alias("msg_offset"),
        coerce_int(F.col("id_machine")).alias("m"),
        coerce_int(F.col("id_failure")).alias("f"),
        coerce_int(F.col("pos_x")).alias("x"),
        coerce_int(F.col("pos_y")).alias("y"),
        F.floor(F.unix_micros("received_at") / 1_000_000).alias("t"),
    )
    mismatched = decoded.join(requests, "msg_offset").where(
        ~(
            F.col("machine").eqNullSafe(F.col("m"))
            & F.col("failure").eqNullSafe(F.col("f"))
            & F.col("posx").eqNullSafe(F.col("x"))
            & F.col("posy").eqNullSafe(F.col("y"))
            & (F.col("epoch_seconds") == F.col("t"))
        )
    )
    assert mismatched.count() == 0
    assert decoded.count() == tables.report_requests(spark, folder).count()


def test_demo_reports_round_trip(spark):
    folder = support.data_dir("sf0.001")
    reports = generate.random_report_generator(spark, folder, days=3)
    back = decode_messages(
        reports.select(F.monotonically_increasing_id().alias("msg_offset"), "*", F.col("value").cast("binary").alias("raw"))
        .drop("value")
        .withColumnRenamed("raw", "value"),
        ("msg_offset", "machine_id", "failure_id", "event_time"),
    )
    assert back.where(
        (F.col("machine") != F.col("machine_id")) | (F.col("failure") != F.col("failure_id"))
    ).count() == 0


def leading_int(text):
    m = re.match(r"[ \t]*([+-]?[0-9]+)", text) if text is not None else None
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t+-0123456789.xpx１a", max_size=14)), min_size=1, max_size=40))
def test_coerce_matches_a_plain_reading(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.orderBy("i").select(coerce_int(F.col("t")).alias("v")).collect()]
    assert got == [leading_int(t) for t in texts]


def test_quarantine_and_passed_messages_split_the_log(spark, scratch):
    from shiftboard.operators.quality import passed_messages
    from shiftboard.plans import quality

    folder = support.data_dir("odd")
    quarantined = quality.malformed_message_quarantine(spark, folder, f"{scratch}/quarantine")
    passed = passed_messages(quality.audited_messages(spark, folder))
    distinct = tables.messages(spark, folder).select("msg_offset").distinct().count()
    assert quarantined.count() + passed.count() == distinct
    assert quarantined.join(passed, "msg_offset").count() == 0
    raw = tables.messages(spark, folder).dropDuplicates(["msg_offset"])
    same = passed.join(raw, ["msg_offset", "msg_partition", "broker_ts", "value"])
    assert same.count() == passed.count()


def test_one_shift_is_filtered_before_the_shuffle(spark):
    from shiftboard.plans import totals

    plan = totals.shift_breakdown_entry(spark, support.data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Aggregate [msg_offset") :]
    assert "2026-03-10" in below
