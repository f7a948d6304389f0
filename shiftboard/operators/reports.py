"""Valid reports: the rows every count in the project is taken over.

A report is valid when its event time and failure type are known. Unknown machine
or failure ids and off-grid or missing positions still count: the inspector saw a
defect, and dropping it would hide a data problem in the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.functions.shifts import assign_shift, production_date


def valid_reports(decoded: DataFrame, zone: str = "UTC") -> DataFrame:
    """Reports with a known time and failure, plus their production ``stat_date`` and ``shift``."""
    return decoded.where(F.col("event_time").isNotNull() & F.col("failure").isNotNull()).select(
        "*",
        production_date(F.col("event_time"), zone).alias("stat_date"),
        assign_shift(F.col("event_time"), zone).alias("shift"),
    )


def complete_reports(decoded: DataFrame) -> DataFrame:
    """Reports where every field of a fault part is known."""
    cond = F.col("event_time").isNotNull()
    for name in ["machine", "failure", "posx", "posy"]:
        cond = cond & F.col(name).isNotNull()
    return decoded.where(cond)


def positioned_reports(valid: DataFrame) -> DataFrame:
    """Valid reports whose machine and both coordinates are known."""
    return valid.where(
        F.col("machine").isNotNull() & F.col("posx").isNotNull() & F.col("posy").isNotNull()
    )
