"""Fixed schemas of the report pipeline.

Every source is read with one of these; nothing is inferred. Report fields are
32-bit integers as the inspection form sends them, epoch seconds are 64-bit so
that times after 2038 still decode.
"""

from pyspark.sql import types as T

# JSON payload of one defect report message.
REPORT_JSON = T.StructType(
    [
        T.StructField("machine", T.IntegerType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("posx", T.IntegerType()),
        T.StructField("posy", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# One record of the report topic as the log delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Fields of a headerless archive line, in file order. The event time is kept as
# text here and parsed strictly afterwards.
ARCHIVE_LINE_DDL = (
    "event_time STRING, machine INT, failure INT, posx INT, posy INT, epoch_seconds BIGINT"
)

# Typed archive row, as the CSV archive sink writes it.
ARCHIVE_ROW = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("machine", T.IntegerType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("posx", T.IntegerType()),
        T.StructField("posy", T.IntegerType()),
        T.StructField("epoch_seconds", T.LongType()),
    ]
)

# A log record with its report decoded.
DECODED_MESSAGE = T.StructType([*MESSAGE.fields, *ARCHIVE_ROW.fields])

MACHINES = T.StructType(
    [
        T.StructField("machine_id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("max_x", T.LongType(), False),
        T.StructField("max_y", T.LongType(), False),
    ]
)

FAILURES = T.StructType(
    [
        T.StructField("failure_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("description", T.StringType()),
    ]
)

FAULT_PARTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("id_machine", T.LongType(), False),
        T.StructField("id_failure", T.LongType(), False),
        T.StructField("pos_x", T.LongType(), False),
        T.StructField("pos_y", T.LongType(), False),
        T.StructField("rated_at", T.TimestampType(), False),
    ]
)

SHIFT_STATISTICS = T.StructType(
    [
        T.StructField("id_failure", T.LongType(), False),
        T.StructField("fail_count", T.LongType(), False),
        T.StructField("stat_date", T.DateType(), False),
        T.StructField("shift", T.LongType(), False),
    ]
)

STATISTICS_KEY = ["id_failure", "stat_date", "shift"]

# Sliding-window counts as the streaming job keeps them.
WINDOW_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("shift", T.IntegerType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("cnt", T.LongType()),
    ]
)

# Decoded reports stored by production date.
REPORT_TABLE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("machine", T.IntegerType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("posx", T.IntegerType()),
        T.StructField("posy", T.IntegerType()),
        T.StructField("epoch_seconds", T.LongType()),
        T.StructField("report_date", T.DateType()),
    ]
)

# Declared keys of the store's tables.
TABLE_KEYS = {
    "machines": ["machine_id"],
    "failures": ["failure_id"],
    "fault_parts": ["id"],
    "shift_statistics": STATISTICS_KEY,
}

DELAY_SKETCHES = T.StructType(
    [
        T.StructField("machine", T.LongType()),
        T.StructField("shift", T.LongType()),
        T.StructField("reports", T.LongType()),
        T.StructField("delays", T.BinaryType()),
        T.StructField("stat_date", T.DateType()),
    ]
)
