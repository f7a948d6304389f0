"""How filters overlap: what each removes at each place of each order, and its fair share of all removals.

Whether a document passes a set of filters does not depend on their order. So documents are
counted once for each set of filters they fail, and every order is a path through the lattice
of filter sets, from none applied to all applied. An edge of that lattice adds one filter to a
set; it lies on as many orders as there are paths to its start times paths from its end. Each
edge's removals are worked out once: weighted by that number they give the filter's removals
over all orders (its Shapley value times the number of orders), and read in turn along one path
they give the steps of that order.

Null and empty texts have no words. Of rows with equal texts, the one with the smallest doc_id is no
copy, and rows without a doc_id come last; rows that repeat both count as copies of the first.
Texts of any length are read whole. Labels of one document that disagree count as good, and as
toxic, if any says so. Other columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import WHITE, documents, saved
from shiftboard.sources.tables import read_table

#: Each filter's bit in a set of filters. ``COPIES`` looks at all texts, the others at one.
BITS = {name: 1 << i for i, name in enumerate("ABCDE")}
COPIES = BITS["E"]

COUNTS = "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"


def failures_of_text(text: Column, words: Column) -> dict[str, Column]:
    """Too few words, few different words, many capitals, and symbols of markup or code."""
    n_words, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``n`` documents per ``part`` (language), set of filters they fail (``failed``), ``good`` and ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        text.alias("text"),
        F.array_remove(F.split(text, WHITE + "+", -1), "").alias("words"),
    )
    conditions = failures_of_text(F.col("text"), F.col("words"))
    failed = sum((F.when(fails, BITS[name]).otherwise(0) for name, fails in conditions.items()), F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"),
        F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"),
    )
    flags = [F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("good", "toxic")]
    judged = saved(
        read.select("doc_id", "part", failed.alias("failed"), F.md5("text").alias("text_hash"))
        .join(marks, "doc_id", "left")
        .select("doc_id", "part", "failed", "text_hash", *flags),
        "judged-documents",
    )
    group = ["part", "failed", "good", "toxic"]
    # One row of each text is no copy, so copies are counted as all rows without those: no join by text.
    firsts = judged.groupBy("text_hash").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", *group)).alias("first"))
    firsts = firsts.select("first.*").groupBy(*group).agg(F.count("*").alias("n"))
    copy = (F.col("failed") + COPIES).alias("failed")
    everything = judged.groupBy(*group).agg(F.count("*").alias("n"))
    return (
        everything.select("part", copy, "good", "toxic", "n")
        .unionAll(firsts.select("part", copy, "good", "toxic", -F.col("n")))
        .unionAll(firsts)
        .groupBy(*group)
        .agg(F.sum("n").alias("n"))
    )


def path_counts(size: int) -> tuple[list[int], list[int]]:
    """The number of orders in which ``size`` filters reach each set from none, and all from each set."""
    everything = (1 << size) - 1
    reaching, leaving = [1] + [0] * everything, [0] * everything + [1]
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in range(size) if state >> i & 1)
    for state in range(everything - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(size) if not state >> i & 1)
    return reaching, leaving


def edge_counts(sets: DataFrame) -> DataFrame:
    """``COUNTS`` of every part and edge: filter ``bit`` applied after the filters in ``state``; ``paths`` lead over it."""
    reaching, leaving = path_counts(len(BITS))
    edges = [
        F.struct(F.lit(state).alias("state"), F.lit(bit).alias("bit"), F.lit(reaching[state] * leaving[state | bit]).alias("paths"))
        for state in range(len(reaching))
        for bit in BITS.values()
        if not state & bit
    ]
    failed, state, bit = F.col("failed"), F.col("state"), F.col("bit")
    before, fails = failed.bitwiseAND(state) != 0, failed.bitwiseAND(bit) != 0
    removed = fails & ~before
    counted = {
        "kept": ~fails & ~before,
        "removed": removed,
        "redundant": fails & before,
        "unique_fails": failed == bit,
        "good_lost": removed & F.col("good"),
        "toxic_lost": removed & F.col("toxic"),
    }
    return (
        sets.select("*", F.inline(F.array(*edges)))
        .groupBy("part", "state", "bit", "paths")
        .agg(*[F.sum(F.when(counted[name], F.col("n")).otherwise(0)).alias(name) for name in COUNTS])
    )


def order_steps(spark: SparkSession) -> DataFrame:
    """The edge that each step of each order takes: a fixed table of 600 rows."""
    rows = []
    for order in itertools.permutations(BITS):
        state = 0
        for step, name in enumerate(order, start=1):
            rows.append(("".join(order), step, state, BITS[name]))
            state |= BITS[name]
    return spark.createDataFrame(rows, "filter_order string, step int, state int, bit int")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``COUNTS`` and ``shapley`` for each part of ``docs``, order of the filters and step.

    kept: documents left after this step; removed: those it removes; redundant: those that fail its
    filter but are gone already; unique_fails: those that fail no other filter; good_lost and toxic_lost:
    removed ones that ``labels`` marks so; shapley: the filter's removals summed over all orders.
    """
    edges = saved(edge_counts(failed_sets(docs, labels)), "filter-edges")
    shares = edges.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("paths")).alias("shapley"))
    return (
        edges.join(shares, ["part", "bit"])
        .join(F.broadcast(order_steps(docs.sparkSession)), ["state", "bit"])
        .select("part", "filter_order", "step", *COUNTS, "shapley")
    )


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interactions over the ``documents`` table, by language."""
    return filter_interactions(documents(spark, folder), read_table(spark, folder, "labels"))
