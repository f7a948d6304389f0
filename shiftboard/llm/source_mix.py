"""A training mix that takes each source's share of words, with some documents left out and others repeated.

A source's target is its part of all words by weight, but at most ``MOST`` times its own words. Target over
size says how often the mix takes each of its documents: once and a half, say. The whole part is certain; the rest is
a probability that pivotal rounding turns into yes or no. Two documents are paired and words move from one to the other,
in a random direction with the odds that keep both probabilities right, until one of the two is taken whole or not at all.
So a source's total never changes, and after all pairs one open document is left.

Pairs are made in groups of about ``GROUP`` documents; what each group leaves open meets the others' rest in the next
round, as in a tournament. A source with a third of all documents is thus many groups, and ten billion documents need
five rounds. The last open document of a source is taken in part, which meets the target to the word.

Draws come from hashes of documents, never from the order or place of rows, so reruns agree. Null and empty texts have no
words and take none; texts of any length are counted whole. Rows without a source form one of their own. Repeated rows
and rows without a doc_id count as documents of their own. Other columns are not read. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftboard.llm.common import WHITE, documents, saved, small_enough

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the documents.
SHARE = 1.5
#: No source, and no document, is taken more often than this.
MOST = 2
#: Documents that one task pairs at a time.
GROUP = 200

OPEN = "struct<size:bigint,draw:bigint,doc_id:bigint,words:double>"
CLOSED = "struct<size:bigint,doc_id:bigint,words:bigint>"
SOURCE = "source", "source_size", "target", "copies"


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, number of words (``size``) and a random number (``draw``) of each document."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), WHITE + "+", -1), "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.size(words).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )


def weighted(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sources`` with the weight of each one's place by name, null last.

    Places are counted within ranges of names, so that no task sees all of them.
    """
    ranged = saved(
        sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id()), "sources"
    )
    before = ranged.groupBy("range").agg(F.count("*").alias("n"))
    before = before.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())) - 1
    ordered = ranged.withColumn("place", place).join(F.broadcast(before), "range")
    turn = F.pmod(F.col("place") + F.col("before"), F.lit(len(weights))).cast("int")
    return ordered.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn)).drop("range", "place", "before")


def with_targets(sources: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sources`` (``source_size`` and ``weight``) with their ``target``: words by weight, at most ``most`` times the size.

    What full sources cannot take raises the ``level`` (words for a weight of one) of the others, until no
    further source is full.
    """
    sources = saved(sources, "weighted-sources")
    most_words = F.col("source_size") * float(most)
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = most_words <= F.col("weight") * level
        state = sources.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, most_words).otherwise(0.0)).alias("taken"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weight"),
        ).first()
        if state["full"] == full or not state["weight"]:
            return sources.withColumn("target", F.least(most_words, F.col("weight") * level))
        full, level = state["full"], (total - state["taken"]) / state["weight"]


def paired(state: Column, other: Column) -> Column:
    """One step of pivotal rounding between the open document of ``state`` and ``other``; one of them is closed.

    ``up`` words can move to the open document and ``down`` words away from it before one of the two is full or empty.
    """
    one = state["open"]
    up, down = F.least(one["size"] - one["words"], other["words"]), F.least(one["words"], other["size"] - other["words"])
    chance = F.shiftrightunsigned(F.xxhash64(one["draw"], other["draw"]), 11) * 2.0**-53
    rises = chance * (up + down) < down
    closes = F.when(rises, one["size"] - one["words"] <= other["words"]).otherwise(
        one["words"] <= other["size"] - other["words"]
    )

    def open_with(doc: Column, words: Column) -> Column:
        return F.struct(doc["size"].alias("size"), doc["draw"].alias("draw"), doc["doc_id"].alias("doc_id"), words.alias("words"))

    def closed(doc: Column, whole: Column) -> Column:
        return F.struct(doc["size"].alias("size"), doc["doc_id"].alias("doc_id"), F.when(whole, doc["size"]).otherwise(0).alias("words"))

    moved = F.when(rises, up).otherwise(-down)
    return F.struct(
        F.when(closes, open_with(other, other["words"] - moved)).otherwise(open_with(one, one["words"] + moved)).cast(OPEN).alias("open"),
        F.concat(state["closed"], F.array(F.when(closes, closed(one, rises)).otherwise(closed(other, ~rises)).cast(CLOSED))).alias("closed"),
    )


def reduced(docs: DataFrame) -> DataFrame:
    """One round: per source and group of ``docs``, the ``closed`` documents and the one left ``open``.

    ``place`` numbers the open documents of a source; the groups number what they leave.
    """
    groups = docs.groupBy(*SOURCE, F.floor(F.col("place") / GROUP).alias("place")).agg(
        F.sort_array(F.collect_list("open")).alias("docs")
    )
    start = F.struct(F.get("docs", F.lit(0)).alias("open"), F.array().cast(f"array<{CLOSED}>").alias("closed"))
    return groups.select(*SOURCE, "place", F.aggregate(F.slice("docs", 2, F.size("docs")), start, paired).alias("round")).select(
        *SOURCE, "place", "round.open", "round.closed"
    )


def mixed_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` of the source and words ``taken`` of every document."""
    counted = saved(sized(docs), "sized-documents")
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = saved(with_targets(weighted(sources, weights), share, most), "source-targets")

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.select(F.col("source").alias("name"), "source_size", "documents", "target", each.alias("each"))
    copies = F.floor("each")
    words = F.col("size") * (F.col("each") - copies)
    rows = counted.join(small_enough(known), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "draw", "source", "source_size", "target", copies.alias("copies"), words.alias("words"),
        F.pmod("draw", "documents").alias("place"),
    )
    open_docs = rows.where("words > 0").select(*SOURCE, "place", F.struct("size", "draw", "doc_id", "words").cast(OPEN).alias("open"))
    taken = rows.where("words = 0").select(*SOURCE, "doc_id", "size", F.lit(0).cast("long").alias("words"))

    left = targets.agg(F.max("documents")).first()[0] or 0
    while left:
        round_ = saved(reduced(open_docs), "mix-round")
        taken = taken.unionByName(round_.select(*SOURCE, F.inline("closed")))
        open_docs, left = round_.drop("closed"), -(-left // GROUP) if left > GROUP else 0
    last = open_docs.select(*SOURCE, "open.doc_id", "open.size", F.round("open.words").cast("long").alias("words"))
    return taken.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("words")).alias("taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every row of the ``documents`` table."""
    return mixed_sources(documents(spark, folder)).drop("source")
