"""Conversions between epoch seconds, timestamps and date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range a
# timestamp may take. Values outside it (milliseconds sent as seconds, garbage)
# give no event time.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Archive and message time format, always in UTC.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ARCHIVE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Timestamp ``seconds`` after the epoch; null when out of the year 1-9999 range."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def parse_archive_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss.SSSZ``; anything else, or an impossible date, is null."""
    return F.when(
        text.rlike(ARCHIVE_TIME_PATTERN), F.try_to_timestamp(text, F.lit(ARCHIVE_TIME_FORMAT))
    )


def date_key(d: Column) -> Column:
    """Date as the ``yyyy-MM-dd`` text the statistics page uses."""
    return F.date_format(d, "yyyy-MM-dd")


def parse_date_key(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or an impossible date, is null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds of ``ts``, rounded down."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("bigint")
