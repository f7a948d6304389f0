"""Production calendar: shift number, production date and shift boundaries.

A production day has three 8-hour shifts: 1 = 00:00-07:59, 2 = 08:00-15:59,
3 = 16:00-23:59 on the plant's wall clock. A shift never crosses midnight.

All functions work on the wall-clock reading of an instant, computed as
microseconds so that the result does not depend on the session time zone. With a
plant zone other than UTC the wall clock follows that zone's daylight-saving
rules, so on change days shift 1 lasts 7 or 9 hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SHIFT_HOURS = 8


def wall_clock_micros(ts: Column, zone: str = "UTC") -> Column:
    """Microseconds of the local wall-clock reading of ``ts`` in ``zone``, counted from 1970-01-01 00:00."""
    if zone.upper() == "UTC":
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def production_date(ts: Column, zone: str = "UTC") -> Column:
    """Calendar date of ``ts`` on the plant's wall clock."""
    return F.date_from_unix_date(F.floor(wall_clock_micros(ts, zone) / MICROS_PER_DAY).cast("int"))


def hour_of_day(ts: Column, zone: str = "UTC") -> Column:
    """Wall-clock hour 0-23 of ``ts``."""
    return F.floor(F.pmod(wall_clock_micros(ts, zone), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def assign_shift(ts: Column, zone: str = "UTC") -> Column:
    """Shift number 1, 2 or 3 of ``ts``; null stays null."""
    return (F.floor(hour_of_day(ts, zone) / SHIFT_HOURS) + 1).cast("int")


def shift_end(ts: Column) -> Column:
    """End of the UTC shift holding ``ts``: the next 08:00, 16:00 or 00:00 after it."""
    span = SHIFT_HOURS * MICROS_PER_HOUR
    micros = F.unix_micros(ts)
    return F.timestamp_micros((F.floor(micros / span) + 1) * span)
