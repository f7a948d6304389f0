"""Live alerts on small logs made here, under different batches and restarts."""

import datetime as dt
import json
import random

import pytest

from shiftboard.schemas import MESSAGE
from shiftboard.streaming import alerts, jobs
from shiftboard.streaming.sources import segment_stream

ONCE = jobs.Trigger(available_now=True)
START = dt.datetime(2020, 12, 10, 8)


def made_log():
    rng, rows, minute = random.Random(6), [], 0.0
    for offset in range(400):
        minute += rng.choice([0.1, 1, 5, 20])
        place = {"machine": 1, "failure": rng.randrange(3), "posx": rng.randrange(2), "posy": rng.choice([0, 0, None])}
        seconds = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) + rng.randrange(6)
        arrived = START + dt.timedelta(minutes=minute)
        rows.append((offset, offset % 3, arrived, json.dumps(place | {"timestamp": seconds}).encode()))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def expected_alerts(rows):
    series, found = {}, set()
    for offset, _, arrived, value in rows:
        report = json.loads(value)
        if report["posy"] is None:
            continue
        key = report["failure"], report["posx"]
        start, last, times = series.get(key, (None, None, None))
        if last is None or arrived - last > dt.timedelta(minutes=60):
            start, times = arrived, set()
        if len(times) < 3 and len(times | {report["timestamp"]}) == 3:
            found.add((offset, arrived, start))
        series[key] = (start, arrived, times | {report["timestamp"]})
    return found


@pytest.mark.parametrize("sizes", [[50, 200, 100, 1000], [333, 1000]])
def test_each_series_raises_one_alert(spark, scratch, sizes):
    rows = made_log()
    log, left = f"{scratch}/log", rows
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    for size in sizes:  # each run resumes from the checkpoint
        spark.createDataFrame(left[:size], MESSAGE).coalesce(1).write.mode("append").parquet(log)
        left = left[size:]
        found = alerts.repeat_defects(segment_stream(spark, log))
        jobs.await_all(spark, [alerts.start_alerts(found, f"{scratch}/alerts", f"{scratch}/ck", ONCE)])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    found = spark.read.parquet(f"{scratch}/alerts").collect()
    expected = expected_alerts(rows)
    assert len(found) == len(expected) > 20
    assert {(r.msg_offset, r.alerted_at, r.series_start) for r in found} == expected


def test_only_submissions_without_a_message_in_time_are_lost(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")

    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    sent = [[(1, at(0), "a"), (2, at(0), "a"), (3, at(1), "b"), (4, at(2), "c"), (5, at(3), "d")], [(6, at(90), "e")], [(7, at(300), "f")]]
    logged = [[("a", at(15)), ("c", at(17.01))], [("d", at(2.9)), ("e", at(91))], [("f", at(300))]]
    for requests, messages in zip(sent, logged):
        spark.createDataFrame(requests, "request_id long, received_at timestamp, value string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/requests")
        spark.createDataFrame(messages, "value string, logged_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        streams = [
            spark.readStream.schema(schema).parquet(f"{scratch}/{name}")
            for name, schema in (("requests", "request_id long, received_at timestamp, value string"), ("log", "value string, logged_at timestamp"))
        ]
        lost = alerts.lost_submissions(*streams)
        jobs.await_all(spark, [alerts.start_alerts(lost, f"{scratch}/lost", f"{scratch}/ck", ONCE)])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.request_id for r in spark.read.parquet(f"{scratch}/lost").collect()) == [3, 4, 5]
