"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.session import checkpoint_root


def counted(df: DataFrame, *keys: str, name: str = "reports") -> DataFrame:
    """Rows per key; Spark combines map-side, so only one row per key and task is shuffled."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def materialize(small: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and keep it in the shared checkpoint folder.

    Used for per-key counts that a plan reads in several branches (self-joins,
    totals, scalar subqueries): every branch then reads the checkpoint instead of
    scanning and decoding the message log again. The checkpoint is reliable, so
    losing an executor afterwards does not recompute the log either.
    """
    checkpoint_root(small.sparkSession)
    return small.checkpoint(eager=True)
