"""Typed-in text to integers, the way the report form reads its fields.

The form takes the leading decimal number of a field: optional spaces or tabs, an
optional sign, then ASCII digits; whatever follows is ignored. So ``12px`` is 12,
``3.7`` is 3 and ``0x1A`` is 0. Text without such a prefix, or a number outside
32 bits, gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEADING_INT = r"^[ \t]*([+-]?[0-9]+)"
CLEAN_INT = r"^-?[0-9]+\z"


def coerce_int(text: Column) -> Column:
    """Leading decimal integer of ``text`` as a 32-bit int, or null."""
    return F.regexp_extract(text, LEADING_INT, 1).try_cast("int")


def is_clean_int(text: Column) -> Column:
    """True when ``text`` is only ASCII digits with an optional leading '-' and fits 32 bits."""
    return text.rlike(CLEAN_INT) & text.try_cast("int").isNotNull()
