"""Steps that several corpus jobs share: reading, saving intermediate tables, bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.session import work_dir
from shiftboard.sources.tables import read_table

#: Regular expression of one word: a run of characters other than space and the ASCII line controls.
WHITE = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written table cuts the lineage and survives lost executors; use it where
    a result is read more than once.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``df`` (all of them if there are fewer), chosen by a hash of ``key``."""
    step = max(1, df.count() // size)
    return df.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(step)) == 0)


#: A side of a join with at most this many ids (some 30 MB) is sent to every task.
BROADCAST_ROWS = 2_000_000


def small_enough(table: DataFrame) -> DataFrame:
    """``table`` (a saved one) marked for broadcast if its row count allows it; a shuffled join otherwise."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
