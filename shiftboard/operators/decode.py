"""Decoding of raw report messages into typed report rows.

A message's ``value`` is UTF-8 JSON ``{"machine","failure","posx","posy","timestamp"}``.
Fields are read against a fixed schema: a missing key, JSON null, quoted number,
fraction, exponent or out-of-range number gives null for that field only. A value
that is null, empty, not JSON or not a JSON object gives five nulls. Malformed
messages are kept, never dropped, so that the archive can hold them.

Copies of a log record share its ``msg_offset``; ``decode_reports`` keeps one row
per offset. Payloads repeated under new offsets (producer retries) stay separate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftboard.functions.timeconv import epoch_to_timestamp
from shiftboard.schemas import REPORT_JSON

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
REPORT_FIELDS = ["machine", "failure", "posx", "posy"]
DECODED_COLUMNS = ["event_time", *REPORT_FIELDS, "epoch_seconds"]


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else.

    The parser stops at the end of the first object. A text that is one pair of braces
    with none inside cannot hold more, so well-formed messages are parsed once; for
    others, the text put into an array must be one element of it. The object-keys parse
    only runs for the rare rows where the schema parse found no field.
    """
    flat = text.rlike(r"^\s*\{[^{}]*\}\s*\z")
    alone = flat | F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))
    found_any = F.lit(False)
    for name in [*REPORT_FIELDS, "timestamp"]:
        found_any = found_any | parsed[name].isNotNull()
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit(False))
        .when(~alone, F.lit(False))
        .when(found_any, F.lit(True))
        .otherwise(F.json_object_keys(text).isNotNull())
    )


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",), object_flag: bool = False
) -> DataFrame:
    """Decode every message row into event_time, machine, failure, posx, posy, epoch_seconds.

    ``keep`` names message columns to carry along; ``object_flag`` adds
    ``_object``, true when the payload is a JSON object.

    The payload is parsed once per row. The parsed struct comes out of a
    one-element ``inline`` generator: filters on the decoded fields (validity,
    dates) cannot be pushed below a generator's output, so the optimizer cannot
    move them under the parse and re-expand it into one JSON parse per field.
    """
    carried = [F.col(c) for c in keep]
    text = payload_text(F.col("value"))
    parsed = messages.select(
        *carried,
        F.inline(F.array(F.struct(text.alias("_text"), F.from_json(text, REPORT_JSON, STRICT).alias("_json")))),
    )
    checked = parsed.select(
        *carried, is_json_object(F.col("_text"), F.col("_json")).alias("_object"), F.col("_json")
    )
    obj = F.col("_object")
    seconds = F.when(obj, F.col("_json.timestamp"))
    return checked.select(
        *carried,
        epoch_to_timestamp(seconds).alias("event_time"),
        *[F.when(obj, F.col("_json")[name]).alias(name) for name in REPORT_FIELDS],
        seconds.alias("epoch_seconds"),
        *([obj] if object_flag else []),
    )


def one_per_offset(df: DataFrame) -> DataFrame:
    """One row per ``msg_offset``. Copies of an offset are identical, so any one may stay.

    This is a hash aggregate on the offset with map-side combining: the shuffle is
    spread evenly whatever the skew of machines or failure types, and copies in
    the same input split are merged before it. Each column is taken with ``max``,
    which on identical copies returns the copy's value and, unlike the ``first``
    behind ``dropDuplicates``, is a deterministic expression.
    """
    others = [c for c in df.columns if c != "msg_offset"]
    return df.groupBy("msg_offset").agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)


def decode_reports(
    messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",), object_flag: bool = False
) -> DataFrame:
    """Decoded reports, one per distinct ``msg_offset``, malformed ones included.

    Decoding happens before deduplication so that only the narrow typed columns
    are shuffled, not the raw payload (unless ``keep`` asks for it).
    """
    if "msg_offset" not in keep:
        keep = ("msg_offset", *keep)
    return one_per_offset(decode_messages(messages, keep, object_flag))


# DuckDB statement of the decoding, used to check the Spark operator. It defines
# the views ``decoded`` (one row per offset) and ``valid_reports``.
DECODED_REPORTS_SQL = """
messages_once AS (
  SELECT msg_offset, any_value(msg_partition) AS msg_partition,
         any_value(broker_ts) AS broker_ts, any_value(value) AS value
  FROM defect_messages GROUP BY msg_offset),
payloads AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS txt
  FROM messages_once),
objects AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM payloads),
fields AS (
  SELECT msg_offset, msg_partition, timezone('UTC', broker_ts) AS broker_ts, value, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.machine') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.machine') AS INTEGER) END AS machine,
    CASE WHEN json_type(j, '$.failure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.failure') AS INTEGER) END AS failure,
    CASE WHEN json_type(j, '$.posx') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.posx') AS INTEGER) END AS posx,
    CASE WHEN json_type(j, '$.posy') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.posy') AS INTEGER) END AS posy,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS epoch_seconds
  FROM objects),
decoded AS (
  SELECT *, CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(epoch_seconds * 1000000) END AS event_time
  FROM fields),
valid_reports AS (
  SELECT *, CAST(event_time AS DATE) AS stat_date, CAST(hour(event_time) // 8 + 1 AS INTEGER) AS shift
  FROM decoded WHERE event_time IS NOT NULL AND failure IS NOT NULL)
"""

DECODE_REPORTS_SQL = (
    "WITH "
    + DECODED_REPORTS_SQL
    + "SELECT msg_offset, event_time, machine, failure, posx, posy, epoch_seconds FROM decoded"
)
