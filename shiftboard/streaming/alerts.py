"""Live alerts over the report log: defects that keep coming back, and submissions that never arrived."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiftboard.operators.decode import decode_messages
from shiftboard.operators.reports import positioned_reports, valid_reports
from shiftboard.streaming.jobs import AS_DATA_ARRIVES, Trigger

#: A longer pause between reports of one defect ends their series.
GAP_MINUTES = 60
#: Different event times in a series that raise its alert.
REPEATS = 3
#: Groups of board positions that share a state; more of them for a busier log.
GROUPS = 256
#: How far one part of the log may lag behind another.
LAG = "1 hour"

PLACE = ["machine", "failure", "posx", "posy"]
ALERTS = "machine int, failure int, posx int, posy int, msg_offset long, alerted_us long, started_us long"
SERIES = "open_series string"


def repeat_defects(messages: DataFrame, gap_minutes: int = GAP_MINUTES, repeats: int = REPEATS, groups: int = GROUPS) -> DataFrame:
    """One row for each series of ``repeats`` reports of one failure at one board position.

    Reports follow one another in a series while each reaches the log at most ``gap_minutes`` after the one
    before. Those with equal event times are resends and count once, as do redelivered messages. The report that
    completes the number raises the only alert of its series.

    Positions are dealt into ``groups`` by a hash. A group's state holds its open series: start, last report and
    at most ``repeats`` event times; a series is dropped once no report can join it any more.
    """
    gap = gap_minutes * 60_000_000

    def follow(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else []
        series = {tuple(place): (started, last, times) for place, started, last, times in known}
        alerts = []
        if not state.hasTimedOut:
            reports = pd.concat(batches).sort_values(["broker_us", "msg_offset"])
            for *place, offset, arrived, event in reports[[*PLACE, "msg_offset", "broker_us", "event_us"]].values.tolist():
                started, last, times = series.get(tuple(place), (arrived, arrived, []))
                if arrived - last > gap:
                    started, times = arrived, []
                if len(times) < repeats and event not in times:
                    times = [*times, event]
                    if len(times) == repeats:
                        alerts.append((*place, offset, arrived, started))
                series[tuple(place)] = (started, max(last, arrived), times)
        passed = state.getCurrentWatermarkMs()
        still_open = [(place, *rest) for place, rest in series.items() if (rest[1] + gap) // 1000 >= passed]
        if still_open:
            state.update((json.dumps(still_open),))
            state.setTimeoutTimestamp(min(last for _, _, last, _ in still_open) // 1000 + gap // 1000 + 1000)
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=[field.split()[0] for field in ALERTS.split(", ")])

    reports = positioned_reports(valid_reports(decode_messages(messages, ("msg_offset", "broker_ts"))))
    alerts = (
        reports.withWatermark("broker_ts", LAG)
        .select(
            F.pmod(F.xxhash64(*PLACE), F.lit(groups)).alias("group"),
            *PLACE,
            "msg_offset",
            "broker_ts",
            F.unix_micros("broker_ts").alias("broker_us"),
            F.unix_micros("event_time").alias("event_us"),
        )
        .groupBy("group")
        .applyInPandasWithState(follow, ALERTS, SERIES, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return alerts.select(
        "msg_offset",
        F.timestamp_micros("alerted_us").alias("alerted_at"),
        F.timestamp_micros("started_us").alias("series_start"),
        *PLACE,
    )


def lost_submissions(requests: DataFrame, log: DataFrame, minutes: int = 15, lag: str = "10 minutes") -> DataFrame:
    """The rows of ``requests`` whose ``value`` the ``log`` does not hold within ``minutes`` of ``received_at``.

    Both are streams; the log has ``value`` and ``logged_at``. Requests and messages are forgotten as soon as both
    streams have passed the time in which they can meet. Requests with equal values are cleared by one message.
    """
    sent = requests.withWatermark("received_at", lag)
    logged = log.select(F.col("value").alias("logged_value"), "logged_at").withWatermark("logged_at", lag)
    in_time = F.col("logged_at").between(F.col("received_at"), F.col("received_at") + F.expr(f"INTERVAL {minutes} MINUTES"))
    met = sent.join(logged, (F.col("value") == F.col("logged_value")) & in_time, "left_outer")
    return met.where("logged_at IS NULL").drop("logged_value", "logged_at")


def start_alerts(alerts: DataFrame, path: str, checkpoint: str, trigger: Trigger = AS_DATA_ARRIVES) -> StreamingQuery:
    """Append each alert once to a Parquet table, in the batch that raises it."""
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger.options()).start() if trigger.options() else writer.start()
