"""Streaming behaviour on small logs built here: late data, restarts, redelivery."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from shiftboard.schemas import MESSAGE
from shiftboard.streaming import jobs
from shiftboard.streaming.sources import segment_stream

ONCE = jobs.Trigger(available_now=True)
DAY = dt.datetime(2020, 12, 10)


def clock(hhmmss):
    h, m, s = (int(x) for x in hhmmss.split(":"))
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def report(offset, failure, event, arrival):
    """One message: the event time is the inspector's, the broker time is when the log got it."""
    seconds = int(clock(event).replace(tzinfo=dt.timezone.utc).timestamp())
    payload = json.dumps({"machine": 1, "failure": failure, "posx": 0, "posy": 0, "timestamp": seconds})
    return (offset, 0, clock(arrival), payload.encode())


# Four log segments; all reports are shift 2 of 2020-12-10. Late reports reach
# the log long after their event time.
BATCHES = [
    [report(0, 1, "08:00:10", "08:00:11"), report(1, 1, "08:01:10", "08:01:11"), report(2, 2, "08:02:10", "08:02:11")],
    [report(3, 1, "08:20:00", "08:20:01")],
    [report(4, 1, "08:20:10", "08:20:11"), report(5, 2, "08:00:20", "08:20:12")],
    [report(6, 3, "08:00:30", "08:20:13"), report(7, 4, "08:12:00", "08:20:14")],
]


def write_segments(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_archive_survives_restart_without_repeats(spark, scratch):
    log = os.path.join(scratch, "log")
    write_segments(spark, log, BATCHES[:2])
    root = os.path.join(scratch, "job")

    def run():
        decoded = jobs.decoded_stream(segment_stream(spark, log))
        jobs.await_all(spark, [jobs.start_archive(decoded, f"{root}/archive", f"{root}/ck", ONCE)])

    run()
    assert jobs.read_archive(spark, f"{root}/archive").count() == 4
    run()
    assert jobs.read_archive(spark, f"{root}/archive").count() == 4
    write_segments(spark, log, BATCHES[2:])
    run()
    archived = jobs.read_archive(spark, f"{root}/archive")
    assert archived.count() == 8
    assert archived.where(F.col("event_time").isNull()).count() == 0


def test_redelivered_offsets_pass_once(spark, scratch):
    log = os.path.join(scratch, "log")
    first = BATCHES[0] + [BATCHES[0][1]]
    write_segments(spark, log, [first, BATCHES[1] + [BATCHES[1][0]]])
    paths = jobs.JobPaths(os.path.join(scratch, "job"))
    jobs.run_report_job(spark, segment_stream(spark, log), paths, ONCE, outputs=())
    offsets = sorted(r.msg_offset for r in spark.read.parquet(paths.messages).collect())
    assert offsets == [0, 1, 2, 3]


def test_console_prints_changed_window_counts(spark, scratch, capsys):
    log = os.path.join(scratch, "log")
    write_segments(spark, log, BATCHES[:2])
    decoded = jobs.decode_messages(segment_stream(spark, log), ("msg_offset", "broker_ts"))
    query = jobs.start_console(jobs.window_counts(decoded), f"{scratch}/counts", f"{scratch}/ck", ONCE)
    jobs.await_all(spark, [query])
    printed = capsys.readouterr().out
    assert "batch 0" in printed and "batch 1" in printed
    assert "2020-12-10 08:16:00" in printed


def test_one_failing_query_stops_the_job(spark, scratch):
    import pytest

    log = os.path.join(scratch, "log")
    write_segments(spark, log, BATCHES)
    decoded = jobs.decode_messages(segment_stream(spark, log), ("msg_offset", "broker_ts"))

    def broken_sink(batch, batch_id):
        raise RuntimeError("sink unavailable")

    failing = decoded.writeStream.option("checkpointLocation", os.path.join(scratch, "ck1")).foreachBatch(broken_sink).start()
    healthy = jobs.start_console(
        jobs.window_counts(decoded), f"{scratch}/counts", f"{scratch}/ck2", jobs.Trigger("1 second")
    )
    with pytest.raises(Exception):
        jobs.await_all(spark, [failing, healthy])
    assert not healthy.isActive and not failing.isActive


def test_a_fast_clock_does_not_end_the_windows_of_others(spark, scratch):
    log = os.path.join(scratch, "log")
    fast = [report(10, 5, "23:00:00", "08:03:00")]
    write_segments(spark, log, [BATCHES[0], fast, [report(11, 1, "08:03:30", "08:03:31")]])
    decoded = jobs.decode_messages(segment_stream(spark, log), ("msg_offset", "broker_ts"))
    query = jobs.start_window_count_table(jobs.window_counts(decoded), f"{scratch}/windows", f"{scratch}/ck", ONCE)
    jobs.await_all(spark, [query])
    counts = {(r.failure, r.window_start.strftime("%H:%M")): r.cnt for r in jobs.read_window_counts(spark, f"{scratch}/windows").collect()}
    assert counts[(1, "08:00")] == 3 and counts[(5, "23:00")] == 1


def test_no_record_is_lost_to_equal_offsets_or_a_lagging_partition(spark, scratch):
    log = os.path.join(scratch, "log")
    first = report(0, 1, "08:30:00", "08:30:01")
    other = (0, 1, *first[2:])
    write_segments(spark, log, [[first, other], [(1, 1, *report(1, 1, "08:00:00", "08:00:01")[2:])], [first]])
    paths = jobs.JobPaths(os.path.join(scratch, "job"))
    jobs.run_report_job(spark, segment_stream(spark, log), paths, ONCE, outputs=("archive",))
    kept = sorted((r.msg_partition, r.msg_offset) for r in spark.read.parquet(paths.messages).collect())
    assert kept == [(0, 0), (1, 0), (1, 1)]
    assert jobs.read_archive(spark, paths.archive).count() == 3


def test_console_prints_whole_counts_with_fast_clocks(spark, scratch, capsys):
    log = os.path.join(scratch, "log")
    write_segments(spark, log, [
        [report(0, 1, "08:10:10", "08:03:00")],
        [report(1, 1, "08:10:20", "08:10:21")],
        [report(2, 1, "08:10:30", "08:10:31")],
    ])
    decoded = jobs.decode_messages(segment_stream(spark, log), ("msg_offset", "broker_ts"))
    query = jobs.start_console(jobs.window_counts(decoded), f"{scratch}/counts", f"{scratch}/ck", ONCE)
    jobs.await_all(spark, [query])
    lines = [line for line in capsys.readouterr().out.splitlines() if line.startswith("2020-12-10 08:10:00")]
    assert [int(line.rsplit(" | ", 1)[1]) for line in lines] == [1, 2, 3]


def test_meter_finds_the_report_that_came_too_late(spark, scratch):
    log, paths = os.path.join(scratch, "log"), jobs.JobPaths(f"{scratch}/job")

    def run():
        jobs.run_report_job(spark, segment_stream(spark, log), paths, ONCE, outputs=("dropped_meter",), state_partitions=2)

    write_segments(spark, log, BATCHES[:2])
    run()
    for batch in BATCHES[2:]:
        write_segments(spark, log, [batch])
        run()
    run()
    meter = jobs.read_dropped_meter(spark, paths.meter).collect()
    counts = jobs.read_window_counts(spark, paths.counts_of("dropped_meter"))
    assert [(r.reports, r.counted + r.dropped) for r in meter] == [(8, 40)]
    assert meter[0].counted == counts.agg(F.sum("cnt")).first()[0]
    assert meter[0].dropped >= 5
    batches = jobs.read_dropped_batches(spark, paths.meter).collect()
    assert sum(r.dropped for r in batches) == meter[0].dropped


def test_command_line_reads_a_topic(spark, scratch, monkeypatch):
    import shiftboard.__main__ as cli
    from shiftboard.streaming import sources

    seen = {}
    monkeypatch.setattr(cli, "build_session", lambda **conf: spark)
    monkeypatch.setattr(sources, "kafka_stream", lambda *args, **options: seen.update(source=args[1:], options=options) or "topic")
    monkeypatch.setattr(jobs, "run_report_job", lambda spark, messages, *args, **kwargs: seen.update(messages=messages))
    topic = ["stream", "tracking-data", scratch, "--kafka", "broker:9092", "--kafka-option", "failOnDataLoss=false"]
    assert cli.main([*topic, "--kafka-option", "kafka.security.protocol=SSL", "--starting-offsets", "latest"]) == 0
    assert seen["source"] == ("broker:9092", "tracking-data", "latest") and seen["messages"] == "topic"
    assert seen["options"] == {"failOnDataLoss": "false", "kafka.security.protocol": "SSL"}
