"""Column expressions shared by the operators; all are native Spark expressions."""

from shiftboard.functions.coerce import coerce_int, is_clean_int
from shiftboard.functions.encoding import encode_report, json_array_of
from shiftboard.functions.shifts import (
    assign_shift,
    hour_of_day,
    production_date,
    shift_end,
    wall_clock_micros,
)
from shiftboard.functions.timeconv import (
    date_key,
    epoch_seconds_floor,
    epoch_to_timestamp,
    parse_archive_time,
    parse_date_key,
)

__all__ = [
    "assign_shift",
    "coerce_int",
    "date_key",
    "encode_report",
    "epoch_seconds_floor",
    "epoch_to_timestamp",
    "hour_of_day",
    "is_clean_int",
    "json_array_of",
    "parse_archive_time",
    "parse_date_key",
    "production_date",
    "shift_end",
    "wall_clock_micros",
]
