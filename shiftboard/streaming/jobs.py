"""The streaming report job and its queries.

The job runs in two hops, each query with its own checkpoint:

1. Redelivered copies of a log record (same partition and offset) are removed, with
   state kept for a day of broker time, so that a lagging partition loses nothing,
   and each record is decoded and written once to a Parquet table of distinct messages.
2. That table is read as a stream; it feeds independent queries, which read its typed columns only:
   - the raw archive: every decoded message, malformed and late ones included,
     appended as headerless CSV;
   - the console changelog of sliding 5-minute window counts, once a minute;
   - the statistics upsert: per-shift totals, replacing stored counts, once a minute;
   - optionally the window-count upsert, which writes each changed window
     count over its shift's row (a row then holds one window's count).

Two hops, because a query may carry only one watermark: broker time for the
redelivery state, event time for the windows. Inspection clocks may be wrong, so no
single report may end the windows of all others: a report whose clock runs ahead of
the log does not move the watermark. Shift totals have no watermark at all: their
state is a few rows per failure type and day, and no report is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shiftboard.operators.archive import ARCHIVE_COLUMNS, parse_archive_lines
from shiftboard.operators.decode import decode_messages
from shiftboard.operators.reports import valid_reports
from shiftboard.operators.windows import SLIDE_DURATION, WINDOW_DURATION
from shiftboard.schemas import DECODED_MESSAGE, WINDOW_COUNTS
from shiftboard.sinks import store
from shiftboard.streaming.sources import segment_stream

#: How far a clock may run ahead of the log before its reports are counted apart.
CLOCK_LEAD = "5 minutes"
#: Windows end five minutes after the newest report at most and stay open for ten more.
WATERMARK_DELAY = "15 minutes"
REDELIVERY_DELAY = "1 day"
AGGREGATE_TRIGGER = "1 minute"

# Archive lines write the event time as yyyy-MM-ddTHH:mm:ss.SSSZ in UTC.
ARCHIVE_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
#: Windows that hold a report: window duration over slide.
WINDOWS_PER_REPORT = 5
WINDOW_COUNT_KEY = ["window_start", "report_date", "shift", "failure"]
STORED_COUNTS = T.StructType([*WINDOW_COUNTS.fields, T.StructField("closes", T.TimestampType())])


@dataclass(frozen=True)
class Trigger:
    """When a query runs: every ``interval``, or once over all available data."""

    interval: str | None = AGGREGATE_TRIGGER
    available_now: bool = False

    def options(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        if self.interval:
            return {"processingTime": self.interval}
        return {}


AS_DATA_ARRIVES = Trigger(interval=None)


def distinct_offsets(messages: DataFrame, delay: str = REDELIVERY_DELAY) -> DataFrame:
    """Each log record once. Offsets count per partition; copies share their broker time."""
    return messages.withWatermark("broker_ts", delay).dropDuplicates(["msg_partition", "msg_offset", "broker_ts"])


def decoded_stream(messages: DataFrame, delay: str = REDELIVERY_DELAY) -> DataFrame:
    """Decoded reports of the stream, one per offset, malformed ones included."""
    return decode_messages(distinct_offsets(messages, delay), ("msg_offset", "broker_ts"))


def window_entries(decoded: DataFrame) -> DataFrame:
    """Every valid report once for each of its windows; ``closes`` says when the entry's count ends.

    That is the window's end, or for reports with a clock ahead of the log the minute they arrived in.
    """
    ahead = F.col("event_time") > F.col("broker_ts") + F.expr(f"INTERVAL {CLOCK_LEAD}")
    arrived = F.when(ahead, F.date_trunc("minute", "broker_ts"))
    return (
        valid_reports(decoded)
        .select(
            F.window("event_time", WINDOW_DURATION, SLIDE_DURATION).alias("window"),
            "event_time",
            F.col("stat_date").alias("report_date"),
            "shift",
            "failure",
            arrived.alias("arrived"),
        )
        .withColumn("closes", F.coalesce("arrived", "window.end"))
    )


def window_counts(decoded: DataFrame, watermark: str = WATERMARK_DELAY) -> DataFrame:
    """Running sliding-window counts; ``decoded`` must carry ``broker_ts``.

    A window's state expires once the watermark passes ``closes``. Reports of fast clocks have
    another ``closes`` and so counts of their own, which ``whole_counts`` adds to the others.
    """
    return counted_entries(window_entries(decoded), watermark)


def metered_counts(decoded: DataFrame, watermark: str = WATERMARK_DELAY) -> DataFrame:
    """``window_counts``, and for each date and shift a row without a window that counts its reports.

    Those rows never expire, so no report is too late for them. As they come from the same query
    as the window counts, both always stand at the same message.
    """
    entries = window_entries(decoded)
    newest = F.col("window.start") > F.col("event_time") - F.expr(f"INTERVAL {SLIDE_DURATION}")
    both = F.array(F.col("window"), F.lit(None))
    entries = entries.select(
        "report_date", "shift", "failure", "closes",
        F.explode(F.when(newest, both).otherwise(F.array("window"))).alias("window"),
    )
    in_window = F.col("window").isNotNull()
    return counted_entries(
        entries.withColumns({"closes": F.when(in_window, F.col("closes")), "failure": F.when(in_window, F.col("failure"))}),
        watermark,
    )


def counted_entries(entries: DataFrame, watermark: str) -> DataFrame:
    counts = (
        entries.withWatermark("closes", watermark)
        .groupBy("closes", "window", "report_date", "shift", "failure")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "report_date",
        F.col("shift").cast("int").alias("shift"),
        F.col("failure").cast("int").alias("failure"),
        "cnt",
        "closes",
    )


def whole_counts(counts: DataFrame) -> DataFrame:
    """Window counts with the reports of fast clocks added to the others."""
    return counts.groupBy(*[c for c in WINDOW_COUNTS.fieldNames() if c != "cnt"]).agg(F.sum("cnt").alias("cnt"))


def shift_totals(decoded: DataFrame, zone: str = "UTC") -> DataFrame:
    """Running per-shift totals of all valid reports, however late.

    Date and shift follow the plant's wall clock if ``zone`` is given.
    """
    totals = valid_reports(decoded, zone).groupBy("stat_date", "shift", "failure")
    return totals.agg(F.count(F.lit(1)).alias("fail_count")).select(
        F.col("failure").cast("bigint").alias("id_failure"),
        "fail_count",
        "stat_date",
        F.col("shift").cast("bigint").alias("shift"),
    )


def _start(writer, trigger: Trigger, name: str | None) -> StreamingQuery:
    if name:
        writer = writer.queryName(name)
    options = trigger.options()
    if options:
        writer = writer.trigger(**options)
    return writer.start()


def start_archive(decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = AS_DATA_ARRIVES) -> StreamingQuery:
    """Append every decoded message to a headerless CSV archive; exactly once per checkpoint."""
    writer = (
        decoded.select(*ARCHIVE_COLUMNS)
        .writeStream.format("csv")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", ARCHIVE_WRITE_FORMAT)
        .option("timeZone", "UTC")
    )
    return _start(writer, trigger, "report_archive")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The CSV archive folder read back as typed rows, with the same strict rules as archive lines."""
    return parse_archive_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row, one partition at a time, so that the driver never holds them all."""
    print(f"-------- batch {batch_id} --------")
    print(" | ".join(batch.columns))
    line = F.concat_ws(" | ", *[F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in batch.columns])
    rows = batch.orderBy("window_start", "report_date", "shift", "failure").select(line)
    for (text,) in rows.toLocalIterator(prefetchPartitions=True):
        print(text)


def keep_counts(batch: DataFrame, table: str) -> None:
    """Replace the counts of the batch in a table of window counts."""
    store.upsert_keyed(batch.sparkSession, batch, table, STORED_COUNTS, [*WINDOW_COUNT_KEY, "closes"], "report_date")


def changed_windows(batch: DataFrame, table: str) -> DataFrame:
    """The whole count of every window that the batch changes.

    A batch holds only the part that changed: that of correct clocks, or that of reports which came in
    one minute from fast clocks. The other parts come from ``table``, which takes in the batch first.
    """
    keep_counts(batch, table)
    window = [c for c in WINDOW_COUNTS.fieldNames() if c != "cnt"]
    dates = store.partition_values(batch, "report_date")
    stored = store.read_or_empty(batch.sparkSession, table, STORED_COUNTS).where(F.col("report_date").isin(dates))
    return whole_counts(stored.join(batch.select(*window).distinct(), window, "left_semi"))


def start_console(
    counts: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    changelog: str | None = None,
) -> StreamingQuery:
    """Print the window counts that changed at each trigger, untruncated; ``table`` keeps all counts.

    With ``changelog`` the same changed rows are also appended, with their batch
    id, to a Parquet table, so the printed output can be checked afterwards.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Each read of an unsaved batch would count its messages again.
        batch.persist()
        changed = changed_windows(batch, table).persist()
        try:
            print_rows(changed, batch_id)
            if not changelog:
                return
            # One partition per batch, overwritten if a batch is replayed after a restart.
            (
                changed.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(changelog)
            )
        finally:
            changed.unpersist()
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, trigger, "window_count_console")


def start_statistics_upsert(totals: DataFrame, store_path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Upsert the shift totals changed in each batch, replacing stored counts.

    A replayed batch after a restart carries the same cumulative counts, so
    writing it again changes nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.upsert_statistics(batch.sparkSession, batch, store_path)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, trigger, "statistics_upsert")


def latest_changed_windows(batch: DataFrame) -> DataFrame:
    """Per (failure, date, shift), the changed window with the greatest start: the row a
    row-by-row upsert of window counts leaves behind when rows are written in window order."""
    return batch.groupBy("failure", "report_date", "shift").agg(F.max_by("cnt", "window_start").alias("fail_count")).select(
        F.col("failure").cast("bigint").alias("id_failure"),
        "fail_count",
        F.col("report_date").alias("stat_date"),
        F.col("shift").cast("bigint").alias("shift"),
    )


def start_as_built_upsert(
    counts: DataFrame, table: str, store_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Window-count upsert: each changed window count overwrites its shift's row; ``table`` keeps all counts.

    The stored value is then the latest window's count, not a shift total; kept
    for stores that are read this way.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.upsert_statistics(batch.sparkSession, latest_changed_windows(changed_windows(batch, table)), store_path)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, trigger, "statistics_upsert_as_built")


def start_window_count_table(counts: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep a table of window counts current: each batch's changed counts replace their rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        keep_counts(batch, table)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, trigger, "window_counts")


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count of every window in a table that ``start_window_count_table`` keeps."""
    return whole_counts(store.read_or_empty(spark, table, STORED_COUNTS)).select(*WINDOW_COUNTS.fieldNames())


METER = "report_date date, shift int, reports long, counted long, dropped long"


def start_dropped_meter(counts: DataFrame, table: str, meter: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep ``table`` as ``start_window_count_table`` does, and meter what it lacks because it came too late.

    ``counts`` are ``metered_counts``. Each batch writes one partition of ``meter``: for the dates and shifts that it
    changes, the reports so far and how many of their window entries were ``counted`` and ``dropped`` so
    far. A batch that is repeated after a restart writes the same partition again.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            keep_counts(batch.where("window_start IS NOT NULL"), table)
            seen = batch.where("window_start IS NULL").select("report_date", "shift", F.col("cnt").alias("reports"))
            stored = store.read_or_empty(batch.sparkSession, table, STORED_COUNTS)
            stored = stored.where(F.col("report_date").isin(store.partition_values(seen, "report_date")))
            counted = stored.groupBy("report_date", "shift").agg(F.sum("cnt").alias("counted"))
            rows = seen.join(counted, ["report_date", "shift"], "left").withColumn("counted", F.coalesce("counted", F.lit(0)))
            store.write_partitions(
                rows.select("*", (WINDOWS_PER_REPORT * F.col("reports") - F.col("counted")).alias("dropped"))
                .withColumn("batch_id", F.lit(batch_id).cast("long")),
                meter,
                ["batch_id", "report_date", "shift", "reports", "counted", "dropped"],
                "batch_id",
            )
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _start(writer, trigger, "dropped_meter")


def read_dropped_batches(spark: SparkSession, meter: str) -> DataFrame:
    """``dropped`` window entries of each batch, date and shift."""
    before = F.lag("dropped", 1, 0).over(Window.partitionBy("report_date", "shift").orderBy("batch_id"))
    rows = spark.read.schema(f"{METER}, batch_id long").parquet(meter)
    return rows.select("batch_id", "report_date", "shift", (F.col("dropped") - before).alias("dropped")).where("dropped > 0")


def read_dropped_meter(spark: SparkSession, meter: str) -> DataFrame:
    """Reports of each date and shift so far, with their window entries counted and dropped."""
    rows = spark.read.schema(f"{METER}, batch_id long").parquet(meter)
    latest = F.max_by(F.struct("reports", "counted", "dropped"), "batch_id").alias("latest")
    return rows.groupBy("report_date", "shift").agg(latest).select("report_date", "shift", "latest.*")


def start_distinct_messages(messages: DataFrame, path: str, checkpoint: str, trigger: Trigger = AS_DATA_ARRIVES) -> StreamingQuery:
    """Append each log offset once, raw and decoded, to a Parquet table of messages, exactly once per checkpoint."""
    writer = (
        decode_messages(distinct_offsets(messages), ("msg_offset", "msg_partition", "broker_ts", "value"))
        .select(*DECODED_MESSAGE.fieldNames())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, "distinct_messages")


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: int = 5) -> None:
    """Wait until every query has ended; when one fails, stop the others and raise its error.

    Only the given queries are watched, so a query that failed earlier in the
    same session does not end this job.
    """
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            try:
                active[0].awaitTermination(poll_seconds)
            except Exception:
                # Its error is raised from q.exception() on the next pass.
                continue
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


@dataclass(frozen=True)
class JobPaths:
    """Where the report job keeps its tables and one checkpoint per query."""

    root: str

    @property
    def messages(self) -> str:
        return f"{self.root}/distinct_messages"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def statistics(self) -> str:
        return f"{self.root}/shift_statistics"

    @property
    def statistics_as_built(self) -> str:
        return f"{self.root}/shift_statistics_as_built"

    @property
    def window_counts(self) -> str:
        return f"{self.root}/window_counts"

    @property
    def changelog(self) -> str:
        return f"{self.root}/window_changelog"

    @property
    def meter(self) -> str:
        return f"{self.root}/dropped_reports"

    def counts_of(self, query: str) -> str:
        """The table of window counts that ``query`` keeps for itself."""
        return f"{self.root}/counts/{query}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"


def start_distinct_hop(
    spark: SparkSession, messages: DataFrame, paths: JobPaths, trigger: Trigger = AS_DATA_ARRIVES
) -> StreamingQuery:
    """Start the first hop and wait until its table exists, so readers use its commit log.

    After a restart the table is there, and nothing waits for new messages.
    """
    resumed = store.table_exists(spark, paths.messages, DECODED_MESSAGE)
    query = start_distinct_messages(messages, paths.messages, paths.checkpoint("distinct_messages"), trigger)
    if trigger.available_now:
        await_all(spark, [query])
    elif not resumed:
        wait_for_data(query)
    return query


def wait_for_data(query: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Block until ``query`` has committed a batch with input rows (its sink then exists).

    Unlike ``processAllAvailable`` this returns while data keeps arriving. A
    query that fails meanwhile raises its error.
    """
    while True:
        if not query.isActive:
            if query.exception() is not None:
                raise query.exception()
            return
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            return
        query.awaitTermination(poll_seconds)


def distinct_message_stream(spark: SparkSession, paths: JobPaths, files_per_trigger: int | None = None) -> DataFrame:
    """The second hop's input: the distinct-message table read as a stream, in commit order.

    By default a trigger takes as many files as one first-hop batch writes (one
    per shuffle partition), so second-hop batches follow the log's batches.
    """
    files = files_per_trigger or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return segment_stream(spark, paths.messages, files, DECODED_MESSAGE)


REPORT_JOB_OUTPUTS = ("archive", "console", "statistics")


def start_report_job(
    spark: SparkSession,
    messages: DataFrame,
    paths: JobPaths,
    trigger: Trigger = Trigger(),
    outputs: tuple[str, ...] = REPORT_JOB_OUTPUTS,
    state_partitions: int | None = None,
    zone: str = "UTC",
) -> list[StreamingQuery]:
    """Start the report job's queries on one message stream; returns them.

    ``outputs`` picks the second-hop queries: ``archive``, ``console``,
    ``statistics``, ``as_built`` (the window-count upsert), ``window_counts`` (a table
    of current window counts) and ``dropped_meter`` (what those counts lack). With ``availableNow``
    the first hop runs to completion before the second starts; otherwise both
    run continuously.

    ``state_partitions`` sets the number of state-store partitions of the
    stateful queries. It is read when a query first starts and then fixed by its
    checkpoint, so size it for the expected state: a handful per core for a
    trickle, thousands for a plant-wide log. Left out, the session's
    ``spark.sql.shuffle.partitions`` applies. ``zone`` is the plant's time zone
    for the shift totals (see ``shift_totals``).
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or before))
    try:
        return _start_queries(spark, messages, paths, trigger, outputs, zone)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _start_queries(
    spark: SparkSession, messages: DataFrame, paths: JobPaths, trigger: Trigger, outputs: tuple[str, ...], zone: str
) -> list[StreamingQuery]:
    hop_trigger = Trigger(interval=None, available_now=trigger.available_now)
    first = start_distinct_hop(spark, messages, paths, hop_trigger)
    queries = [] if trigger.available_now else [first]
    decoded = distinct_message_stream(spark, paths)
    starters = {
        "archive": lambda: start_archive(decoded, paths.archive, paths.checkpoint("archive"), hop_trigger),
        "console": lambda: start_console(
            window_counts(decoded), paths.counts_of("console"), paths.checkpoint("console"), trigger, paths.changelog
        ),
        "statistics": lambda: start_statistics_upsert(
            shift_totals(decoded, zone=zone), paths.statistics, paths.checkpoint("statistics"), trigger
        ),
        "as_built": lambda: start_as_built_upsert(
            window_counts(decoded), paths.counts_of("as_built"), paths.statistics_as_built, paths.checkpoint("as_built"), trigger
        ),
        "dropped_meter": lambda: start_dropped_meter(
            metered_counts(decoded), paths.counts_of("dropped_meter"), paths.meter, paths.checkpoint("dropped_meter"), trigger
        ),
        "window_counts": lambda: start_window_count_table(
            window_counts(decoded), paths.window_counts, paths.checkpoint("window_counts"), trigger
        ),
    }
    for name in outputs:
        queries.append(starters[name]())
    return queries


def run_report_job(spark: SparkSession, messages: DataFrame, paths: JobPaths, trigger: Trigger = Trigger(), **kwargs) -> None:
    """Run the report job until its queries end (with ``availableNow``) or one of them fails."""
    await_all(spark, start_report_job(spark, messages, paths, trigger, **kwargs))
