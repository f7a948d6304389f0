"""The stored shift statistics: read paths, JSON answers, merge and audit.

The statistics table is keyed by (id_failure, stat_date, shift) and stored
partitioned by date, so the page's lookups by date read one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.functions.encoding import json_array_of
from shiftboard.functions.timeconv import date_key, parse_date_key
from shiftboard.operators.totals import WITH_REPORTS
from shiftboard.schemas import STATISTICS_KEY

STATISTICS_COLUMNS = ["id_failure", "fail_count", "stat_date", "shift"]


def parse_shift_param(text: str | None):
    """Shift number from request text: an integer of at most 64 bits, else None."""
    if text is None:
        return None
    stripped = text.strip()
    sign = stripped[:1] in "+-" and len(stripped) > 1
    digits = stripped[1:] if sign else stripped
    if not digits.isascii() or not digits.isdigit():
        return None
    number = int(stripped) if len(digits) < 20 else 2**63
    return number if -(2**63) <= number < 2**63 else None


def shift_statistics_lookup(statistics: DataFrame, shift: str | None, date: str | None) -> DataFrame:
    """Stored rows of one shift on one date, both given as request text.

    Values are compared as typed literals, never pasted into SQL; a missing or
    unparsable parameter gives an empty result.
    """
    shift_value = parse_shift_param(shift)
    if shift_value is None or date is None:
        return statistics.select(*STATISTICS_COLUMNS).where(F.lit(False))
    day = parse_date_key(F.lit(date))
    return statistics.where(
        (F.col("shift") == F.lit(shift_value).cast("bigint")) & (F.col("stat_date") == day)
    ).select(*STATISTICS_COLUMNS)


SHIFT_STATISTICS_LOOKUP_SQL = """
SELECT id_failure, fail_count, stat_date, shift FROM shift_statistics
WHERE shift = 2 AND stat_date = DATE '2026-03-04'
"""


def failure_count_series(lookup: DataFrame) -> DataFrame:
    """Chart series of a lookup: the failure id as label text and its count."""
    return lookup.select(F.col("id_failure").cast("string").alias("errortype"), F.col("fail_count").alias("count"))


FAILURE_COUNT_SERIES_SQL = """
SELECT CAST(id_failure AS VARCHAR) AS errortype, fail_count AS count FROM shift_statistics
WHERE shift = 2 AND stat_date = DATE '2026-03-04'
"""


def statistics_json(statistics: DataFrame) -> DataFrame:
    """The page's JSON answer per stored (date, shift): an array of its rows ordered by failure id.

    Each group holds one row per failure type of that shift, so arrays stay small.
    """
    row = F.struct(
        F.col("id_failure"),
        F.col("fail_count").alias("count"),
        date_key(F.col("stat_date")).alias("date"),
        F.col("shift"),
    )
    return statistics.groupBy("stat_date", "shift").agg(json_array_of(row, "id_failure").alias("statistics_json"))


STATISTICS_JSON_SQL = """
SELECT stat_date, shift,
       CAST(to_json(list({'id_failure': id_failure, 'count': fail_count, 'date': strftime(stat_date, '%Y-%m-%d'),
                          'shift': shift} ORDER BY id_failure)) AS VARCHAR) AS statistics_json
FROM shift_statistics GROUP BY stat_date, shift
"""


class InvalidBatch(ValueError):
    """A statistics batch with a null or repeated key; nothing of it is written."""


def key_problems(batch: DataFrame, key: list[str] = STATISTICS_KEY) -> DataFrame:
    """Keys of ``batch`` that are null in any part or appear more than once."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    return (
        batch.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(null_key | (F.col("copies") > 1))
    )


def validate_batch(batch: DataFrame, key: list[str] = STATISTICS_KEY) -> int:
    """Raise ``InvalidBatch`` if any key is null or repeated; returns the number of rows.

    One job: the batch is grouped by key once, and the row count, the largest
    key multiplicity and the null keys are read from that grouping.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).select("copies", null_key.alias("null_key"))
    summary = per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("copies"), F.lit(0)).alias("most"),
        F.coalesce(F.max(F.col("null_key").cast("int")), F.lit(0)).alias("nulls"),
    ).first()
    if summary.nulls or summary.most > 1:
        raise InvalidBatch(f"statistics batch has a null or repeated key: {key_problems(batch, key).first().asDict()}")
    return summary.rows


def merge_keyed(stored: DataFrame, incoming: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Upsert: incoming keys replace stored rows, other stored rows stay unchanged."""
    kept = stored.join(incoming.select(*key), key, "left_anti")
    return kept.select(*columns).unionByName(incoming.select(*columns))


def merge_statistics(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert of statistics: incoming keys replace stored counts, never add to them."""
    return merge_keyed(stored, incoming, STATISTICS_KEY, STATISTICS_COLUMNS)


def statistics_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored counts against recomputed ones, per key stored or recomputed."""
    s = stored.select(*STATISTICS_KEY, F.col("fail_count").alias("stored_count"))
    r = recomputed.groupBy(*STATISTICS_KEY).agg(F.sum("fail_count").alias("recomputed_count"))
    joined = s.join(r, STATISTICS_KEY, "full")
    recomputed_count = F.coalesce("recomputed_count", F.lit(0)).cast("bigint")
    return joined.select(
        *STATISTICS_KEY,
        "stored_count",
        recomputed_count.alias("recomputed_count"),
        F.coalesce(F.col("stored_count") == recomputed_count, F.lit(False)).alias("matches"),
    )


STATISTICS_UPSERT_SQL = WITH_REPORTS + """,
incoming AS (SELECT CAST(failure AS BIGINT) AS id_failure, count(*) AS fail_count, stat_date, CAST(shift AS BIGINT) AS shift
             FROM valid_reports GROUP BY failure, stat_date, shift)
SELECT id_failure, fail_count, stat_date, shift FROM incoming
UNION ALL
SELECT s.id_failure, s.fail_count, s.stat_date, s.shift FROM shift_statistics s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.id_failure = s.id_failure AND i.stat_date = s.stat_date AND i.shift = s.shift)
"""
