"""Data quality of the message log: quarantine, unknown references, duplicates, lateness.

The late-report audit needs, for every message, the greatest event time among
all messages with a smaller offset: a prefix maximum in log order. It is computed
in two levels so that no single task sees the whole log: offsets are cut into
fixed-size blocks, each block gets its own running maximum in a window, and the
maxima of all earlier blocks come from a small per-block summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftboard.functions.shifts import shift_end
from shiftboard.operators.totals import WITH_REPORTS

AHEAD_TOLERANCE_SECONDS = 300
WATERMARK_DELAY_SECONDS = 300
OFFSET_BLOCK = 1 << 20
MIN_OFFSET_BLOCK = 1 << 10


def offset_block(span: int) -> int:
    """Block size for prefix maxima over ``span`` offsets: about its square root, a power of two.

    Each block is one window partition and the per-block summary has span/block
    rows, so both stay near sqrt(span) rows: a thousand for a million messages,
    a million for a trillion.
    """
    block = MIN_OFFSET_BLOCK
    while block * block < span:
        block <<= 1
    return block


def quarantine_reasons(decoded: DataFrame) -> DataFrame:
    """Each message with the first reason it cannot become a complete, timely report, or null.

    ``decoded`` carries msg_offset, broker_ts and value next to the decoded fields
    and the ``_object`` flag of ``decode_messages(..., object_flag=True)``.
    """
    empty = F.col("value").isNull() | (F.length("value") == 0)
    ahead = F.unix_micros("event_time") - F.unix_micros("broker_ts") > AHEAD_TOLERANCE_SECONDS * 1_000_000
    reason = (
        F.when(empty, "empty")
        .when(~F.col("_object"), "unreadable")
        .when(F.col("epoch_seconds").isNull(), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(ahead, "ahead")
        .when(F.col("failure").isNull(), "no_failure")
        .when(F.col("machine").isNull() | F.col("posx").isNull() | F.col("posy").isNull(), "incomplete")
    )
    return decoded.select("*", reason.alias("reason"))


def malformed_message_quarantine(audited: DataFrame) -> DataFrame:
    """Messages with a reason, once each, their value copied byte for byte."""
    return audited.where(F.col("reason").isNotNull()).select("msg_offset", "broker_ts", "value", "reason").distinct()


def passed_messages(audited: DataFrame) -> DataFrame:
    """Messages without a reason, once each and unchanged."""
    return audited.where(F.col("reason").isNull()).select("msg_offset", "msg_partition", "broker_ts", "value").distinct()


MALFORMED_MESSAGE_QUARANTINE_SQL = WITH_REPORTS + """,
reasons AS (
  SELECT msg_offset, broker_ts, value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN NOT is_object THEN 'unreadable'
         WHEN epoch_seconds IS NULL THEN 'no_time'
         WHEN event_time IS NULL THEN 'bad_time'
         WHEN epoch_us(event_time) - epoch_us(broker_ts) > 300000000 THEN 'ahead'
         WHEN failure IS NULL THEN 'no_failure'
         WHEN machine IS NULL OR posx IS NULL OR posy IS NULL THEN 'incomplete' END AS reason
  FROM decoded)
SELECT msg_offset, broker_ts, value, reason FROM reasons WHERE reason IS NOT NULL
"""


def unknown_reference_reports(valid: DataFrame, machines: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Valid reports naming an unknown machine or failure, or lying off the machine's grid.

    Both dimensions are small fixed tables; Spark broadcasts them when they fit
    the broadcast threshold, so the reports are not shuffled for the lookups.
    """
    m = machines.select(F.col("machine_id"), "max_x", "max_y")
    f = failure_types.select(F.col("failure_id"))
    joined = valid.join(m, valid["machine"] == m["machine_id"], "left").join(
        f, valid["failure"] == f["failure_id"], "left"
    )
    off_grid = (
        F.col("posx").isNull()
        | F.col("posy").isNull()
        | (F.col("posx") < 0)
        | (F.col("posy") < 0)
        | (F.col("posx") >= F.col("max_x"))
        | (F.col("posy") >= F.col("max_y"))
    )
    problem = (
        F.when(F.col("machine_id").isNull(), "unknown_machine")
        .when(F.col("failure_id").isNull(), "unknown_failure")
        .when(off_grid, "off_grid")
    )
    return (
        joined.select("msg_offset", "machine", "failure", "posx", "posy", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


UNKNOWN_REFERENCE_REPORTS_SQL = WITH_REPORTS + """,
checked AS (
  SELECT r.msg_offset, r.machine, r.failure, r.posx, r.posy,
    CASE WHEN m.machine_id IS NULL THEN 'unknown_machine'
         WHEN f.failure_id IS NULL THEN 'unknown_failure'
         WHEN r.posx IS NULL OR r.posy IS NULL OR r.posx < 0 OR r.posy < 0 OR r.posx >= m.max_x OR r.posy >= m.max_y
           THEN 'off_grid' END AS problem
  FROM valid_reports r LEFT JOIN machines m ON m.machine_id = r.machine
  LEFT JOIN failure_types f ON f.failure_id = r.failure)
SELECT * FROM checked WHERE problem IS NOT NULL
"""


def duplicate_payload_report(messages_once: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct offsets, with their spread.

    The grouping key is the raw bytes; a hot payload is combined map-side like
    any other key.
    """
    return (
        messages_once.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_PAYLOAD_REPORT_SQL = WITH_REPORTS + """
SELECT value, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM decoded WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""


def delay_seconds():
    """Arrival delay: broker time minus event time, in seconds with fractions."""
    return (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / 1_000_000


def report_delay_profile(valid: DataFrame) -> DataFrame:
    """Per production day: reports, late ones (over 5 minutes, over 1 hour), early ones and delay stats."""
    delay = delay_seconds()
    return valid.select(F.col("stat_date").alias("report_date"), delay.alias("delay")).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("delay") > 300, True)).alias("late_5m"),
        F.count(F.when(F.col("delay") > 3600, True)).alias("late_1h"),
        F.count(F.when(F.col("delay") < 0, True)).alias("ahead"),
        F.max("delay").alias("max_delay_s"),
        F.avg("delay").alias("mean_delay_s"),
    )


REPORT_DELAY_PROFILE_SQL = WITH_REPORTS + """,
d AS (SELECT stat_date AS report_date, (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 AS delay FROM valid_reports)
SELECT report_date, count(*) AS reports, count(*) FILTER (WHERE delay > 300) AS late_5m,
       count(*) FILTER (WHERE delay > 3600) AS late_1h, count(*) FILTER (WHERE delay < 0) AS ahead,
       max(delay) AS max_delay_s, avg(delay) AS mean_delay_s
FROM d GROUP BY report_date
"""


def approx_delay_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the arrival delay per production day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    groups are combined map-side; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx(delay_seconds(), [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy(F.col("stat_date").alias("report_date")).agg(q.alias("_q")).select(
        "report_date",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
    )


def prior_max_event_time(decoded: DataFrame, block: int = OFFSET_BLOCK, events: DataFrame | None = None) -> DataFrame:
    """Adds ``prior_max``: the greatest non-null event_time among messages with a smaller offset.

    ``decoded`` must hold one row per offset. Offsets are grouped into blocks of
    ``block`` consecutive values: a window per block gives the running maximum
    inside it, and the block maxima (one row per block) give, per block, the
    maximum of all earlier blocks, which is joined back on the block number.

    ``events`` (msg_offset, event_time; copies allowed, a maximum ignores them)
    feeds the block maxima. Taking it straight from the message log keeps that
    branch to a parse and a map-side combined aggregate, instead of repeating the
    deduplication behind ``decoded``.
    """
    block_col = F.floor(F.col("msg_offset") / block)
    in_block = Window.partitionBy("_block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = decoded.select("*", block_col.alias("_block")).select(
        "*", F.max("event_time").over(in_block).alias("_local_max")
    )
    source = decoded if events is None else events
    summary = source.groupBy(block_col.alias("_block")).agg(F.max("event_time").alias("_block_max"))
    earlier = summary.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    return (
        local.join(earlier, "_block", "left")
        .withColumn("prior_max", F.greatest("_local_max", "_before"))
        .drop("_block", "_local_max", "_before")
    )


def late_report_audit(
    decoded: DataFrame,
    delay_seconds_: int = WATERMARK_DELAY_SECONDS,
    block: int = OFFSET_BLOCK,
    events: DataFrame | None = None,
) -> DataFrame:
    """Valid reports that a watermark of ``delay_seconds_`` behind the log's event-time maximum can drop.

    windows_lost counts the report's five sliding windows that end at or before
    its watermark; shift_closed tells whether its whole shift has. ``events`` is
    passed on to ``prior_max_event_time``.
    """
    with_prior = prior_max_event_time(decoded, block, events)
    valid = with_prior.where(F.col("event_time").isNotNull() & F.col("failure").isNotNull())
    watermark = F.col("prior_max") - F.make_dt_interval(secs=F.lit(delay_seconds_))
    minute_start = F.floor(F.unix_seconds("event_time") / 60) * 60
    lost = F.least(
        F.greatest(F.floor((F.unix_seconds("watermark") - minute_start) / 60), F.lit(0)), F.lit(5)
    ).cast("int")
    return (
        valid.select("msg_offset", "event_time", "failure", watermark.alias("watermark"))
        .select(
            "msg_offset",
            "event_time",
            "failure",
            "watermark",
            F.coalesce(lost, F.lit(0)).alias("windows_lost"),
            F.coalesce(shift_end(F.col("event_time")) <= F.col("watermark"), F.lit(False)).alias("shift_closed"),
        )
        .where(F.col("windows_lost") >= 1)
    )


LATE_REPORT_AUDIT_SQL = WITH_REPORTS + """,
prior AS (
  SELECT *, max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 MINUTE AS watermark
  FROM decoded),
v AS (
  SELECT msg_offset, event_time, failure, watermark,
         CAST(least(greatest(floor((epoch(watermark) - epoch(date_trunc('minute', event_time))) / 60), 0), 5) AS INTEGER) AS lost,
         make_timestamp((epoch_us(event_time) // 28800000000 + 1) * 28800000000) <= watermark AS closed
  FROM prior WHERE event_time IS NOT NULL AND failure IS NOT NULL)
SELECT msg_offset, event_time, failure, watermark, coalesce(lost, 0) AS windows_lost, coalesce(closed, false) AS shift_closed
FROM v WHERE coalesce(lost, 0) >= 1
"""


# The archive holds every distinct message decoded, offsets left out.
ARCHIVED_MESSAGES_SQL = WITH_REPORTS + """
SELECT event_time, machine, failure, posx, posy, epoch_seconds FROM decoded
"""

DISTINCT_MESSAGES_SQL = WITH_REPORTS + """
SELECT msg_offset, msg_partition, broker_ts, value FROM decoded
"""
