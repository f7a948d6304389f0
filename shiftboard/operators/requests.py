"""Report form submissions: coercion of typed fields, input audit, double clicks, encoding.

The form sends four text fields; the web tier stamps the receipt time and turns
each request into one report message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftboard.functions.coerce import coerce_int, is_clean_int
from shiftboard.functions.encoding import encode_report
from shiftboard.functions.timeconv import epoch_seconds_floor

FORM_FIELDS = [("id_machine", "machine"), ("id_failure", "failure"), ("pos_x", "posx"), ("pos_y", "posy")]
REPEAT_WINDOW_MS = 1000


def coerce_report_fields(requests: DataFrame) -> DataFrame:
    """The four typed fields as integers, read by their leading decimal number."""
    return requests.select("request_id", *[coerce_int(F.col(src)).alias(dst) for src, dst in FORM_FIELDS])


COERCE_REPORT_FIELDS_SQL = """
SELECT request_id,
  TRY_CAST(nullif(regexp_extract(id_machine, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS machine,
  TRY_CAST(nullif(regexp_extract(id_failure, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS failure,
  TRY_CAST(nullif(regexp_extract(pos_x, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS posx,
  TRY_CAST(nullif(regexp_extract(pos_y, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS posy
FROM report_requests
"""


def request_input_audit(requests: DataFrame) -> DataFrame:
    """Per form field: how many texts are missing, clean, repaired by coercion or unusable."""
    stacked = requests.select(
        F.explode(
            F.array(*[F.struct(F.lit(src).alias("field"), F.col(src).alias("text")) for src, _ in FORM_FIELDS])
        ).alias("f")
    ).select("f.field", "f.text")
    text = F.col("text")
    clean = text.isNotNull() & is_clean_int(text)
    coerced = coerce_int(text)
    return stacked.groupBy("field").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count(F.when(text.isNull(), True)).alias("null_count"),
        F.count(F.when(clean, True)).alias("clean_count"),
        F.count(F.when(text.isNotNull() & ~clean & coerced.isNotNull(), True)).alias("coerced_count"),
        F.count(F.when(text.isNotNull() & coerced.isNull(), True)).alias("rejected_count"),
    )


REQUEST_INPUT_AUDIT_SQL = """
WITH stacked AS (
  SELECT 'id_machine' AS field, id_machine AS text FROM report_requests
  UNION ALL SELECT 'id_failure', id_failure FROM report_requests
  UNION ALL SELECT 'pos_x', pos_x FROM report_requests
  UNION ALL SELECT 'pos_y', pos_y FROM report_requests),
c AS (
  SELECT field, text,
         text IS NOT NULL AND regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL AS clean,
         TRY_CAST(nullif(regexp_extract(text, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS coerced
  FROM stacked)
SELECT field, count(*) AS total_count, count(*) FILTER (WHERE text IS NULL) AS null_count,
       count(*) FILTER (WHERE clean) AS clean_count,
       count(*) FILTER (WHERE text IS NOT NULL AND NOT clean AND coerced IS NOT NULL) AS coerced_count,
       count(*) FILTER (WHERE text IS NOT NULL AND coerced IS NULL) AS rejected_count
FROM c GROUP BY field
"""


def duplicate_submission_detection(requests: DataFrame, within_ms: int = REPEAT_WINDOW_MS) -> DataFrame:
    """Requests repeating an earlier request's four fields within ``within_ms`` milliseconds.

    The latest earlier request with the same fields is the predecessor in
    (received_at, request_id) order among requests with those fields. To keep
    any one hot field combination from landing in a single task, requests are
    also split by ``within_ms``-wide time buckets: the predecessor lies in the
    same bucket or is the last request of the previous bucket, which a small
    per-bucket aggregate supplies. Null fields compare equal.
    """
    fields = [src for src, _ in FORM_FIELDS]
    ms = (F.unix_micros("received_at") / 1000).cast("bigint")
    r = requests.select("request_id", *fields, ms.alias("ms")).withColumn("bucket", F.floor(F.col("ms") / within_ms))
    order = Window.partitionBy(*fields, "bucket").orderBy("ms", "request_id")
    in_bucket = r.select(
        "request_id",
        *fields,
        "bucket",
        "ms",
        F.lag("request_id").over(order).alias("prev_id"),
        F.lag("ms").over(order).alias("prev_ms"),
    )
    last_of_bucket = r.groupBy(*fields, "bucket").agg(F.max(F.struct("ms", "request_id")).alias("last")).select(
        *fields,
        (F.col("bucket") + 1).alias("bucket"),
        F.col("last.request_id").alias("carry_id"),
        F.col("last.ms").alias("carry_ms"),
    )
    cond = [in_bucket[c].eqNullSafe(last_of_bucket[c]) for c in [*fields, "bucket"]]
    joined = in_bucket.join(last_of_bucket, cond, "left").select(
        in_bucket["request_id"],
        in_bucket["ms"],
        F.coalesce(in_bucket["prev_id"], last_of_bucket["carry_id"]).alias("prior_request_id"),
        F.coalesce(in_bucket["prev_ms"], last_of_bucket["carry_ms"]).alias("prior_ms"),
    )
    return joined.select(
        "request_id", "prior_request_id", (F.col("ms") - F.col("prior_ms")).alias("gap_ms")
    ).where(F.col("prior_request_id").isNotNull() & (F.col("gap_ms") <= within_ms))


DUPLICATE_SUBMISSION_DETECTION_SQL = """
WITH r AS (SELECT request_id, id_machine, id_failure, pos_x, pos_y, epoch_ms(received_at) AS ms FROM report_requests),
p AS (SELECT request_id, ms,
             lag(request_id) OVER w AS prior_request_id, lag(ms) OVER w AS prior_ms
      FROM r WINDOW w AS (PARTITION BY id_machine, id_failure, pos_x, pos_y ORDER BY ms, request_id))
SELECT request_id, prior_request_id, ms - prior_ms AS gap_ms FROM p
WHERE prior_request_id IS NOT NULL AND ms - prior_ms <= 1000
"""


def report_submission(requests: DataFrame) -> DataFrame:
    """Each request as the JSON report message the web tier publishes, stamped with its receipt second."""
    coerced = [coerce_int(F.col(src)) for src, _ in FORM_FIELDS]
    return requests.select(
        "request_id", encode_report(*coerced, epoch_seconds_floor(F.col("received_at"))).alias("value")
    )


REPORT_SUBMISSION_SQL = """
WITH c AS (
  SELECT request_id,
    TRY_CAST(nullif(regexp_extract(id_machine, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS m,
    TRY_CAST(nullif(regexp_extract(id_failure, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS f,
    TRY_CAST(nullif(regexp_extract(pos_x, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS x,
    TRY_CAST(nullif(regexp_extract(pos_y, '^[ \\t]*([+-]?[0-9]+)', 1), '') AS INTEGER) AS y,
    epoch_us(received_at) // 1000000 AS t
  FROM report_requests)
SELECT request_id, '{"machine":' || coalesce(CAST(m AS VARCHAR), 'null') || ',"failure":' || coalesce(CAST(f AS VARCHAR), 'null')
  || ',"posx":' || coalesce(CAST(x AS VARCHAR), 'null') || ',"posy":' || coalesce(CAST(y AS VARCHAR), 'null')
  || ',"timestamp":' || CAST(t AS VARCHAR) || '}' AS value
FROM c
"""
