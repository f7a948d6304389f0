"""Removal of boilerplate: lines that appear on many different sites.

A HyperLogLog sketch of the sites of each line is built map-side and merged by
aggregation, so that a line on a million pages costs no more than a rare one. Lines whose
estimate is too near the threshold to decide get an exact count of distinct sites.

A document keeps its other lines in order. Lines of a page that was copied whole to many
sites are no boilerplate: such a copy stays as it is for document deduplication. It is told
from a short page with a long footer by its set of shared lines, which makes up most of the
text on many sites, and on most pages that have it. Null and empty texts have no lines and stay as they are; a null
source is a site of its own. Rows with one doc_id share the lines to remove, so repeated
rows are cleaned alike; rows without a doc_id share them only with copies of their text. Lines are compared without white space at their ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import WHITE, documents, saved, small_enough

MIN_SITES = 10
#: Sketches have 2**8 registers: a relative standard error of about 6.5 %.
SKETCH_BITS = 8
ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    """A hash of the line without outer white space; null if it has no word."""
    bare = F.regexp_replace(line, f"^{WHITE}+|{WHITE}+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def line_hashes(text: Column) -> Column:
    return F.array_compact(F.transform(F.split(text, "\n", -1), line_hash))


def text_of_unnamed(doc_id: Column, text: Column) -> Column:
    """Tells rows without a ``doc_id`` from each other by a hash of their text; null for all other rows."""
    return F.when(doc_id.isNull(), F.xxhash64(text))


def boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the lines on at least ``min_sites`` distinct sources."""
    lines = docs.select(
        F.coalesce("source", F.lit("")).alias("site"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line")
    )
    margin = 3 * ERROR * min_sites
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    wide = saved(
        lines.groupBy("line").agg(spread.alias("sites")).where(F.col("sites") >= min_sites - margin), "wide-lines"
    )
    near = wide.where(F.col("sites") <= min_sites + margin).select("line")
    counted = (
        lines.join(small_enough(near), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return wide.where(F.col("sites") > min_sites + margin).select("line").unionAll(counted.select("line"))


def copied_pages(hits: DataFrame, min_sites: int) -> DataFrame:
    """``page`` of the sets of shared lines that are whole pages, copied to at least ``min_sites`` sources."""
    return (
        hits.groupBy("page", "site")
        .agg(F.count_if("mostly").alias("copies"), F.count("*").alias("n"))
        .groupBy("page")
        .agg(F.count_if(F.col("copies") > 0).alias("sites"), F.sum("copies").alias("copies"), F.sum("n").alias("n"))
        .where((F.col("sites") >= min_sites) & (2 * F.col("copies") > F.col("n")))
        .select("page")
    )


def cleaned(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``doc`` (the input row as a struct), ``text`` without boilerplate, ``n_lines`` and ``n_removed``."""
    common = saved(boilerplate(docs, min_sites), "boilerplate")
    sized = F.transform(F.split("text", "\n", -1), lambda line: F.struct(line_hash(line).alias("line"), F.length(line).alias("size")))
    hits = saved(
        docs.select(
            "doc_id",
            text_of_unnamed(F.col("doc_id"), F.col("text")).alias("hit_text"),
            "source",
            F.length("text").alias("length"),
            F.explode(F.array_distinct(sized)).alias("part"),
        )
        .select("doc_id", "hit_text", "source", "length", "part.*")
        .join(small_enough(common), "line", "left_semi")
        .groupBy("doc_id", "hit_text")
        .agg(
            F.collect_set(F.struct("line", "size")).alias("parts"),
            F.max("length").alias("length"),
            F.coalesce(F.min("source"), F.lit("")).alias("site"),
        )
        .select(
            F.col("doc_id").alias("hit_id"),
            "hit_text",
            F.array_sort(F.array_distinct("parts.line")).alias("common"),
            "site",
            (2 * F.aggregate("parts.size", F.lit(0), lambda total, size: total + size) > F.col("length")).alias("mostly"),
        )
        .withColumn("page", F.xxhash64("common")),
        "documents-with-boilerplate",
    )
    pages = saved(copied_pages(hits, min_sites), "copied-pages")
    hits = hits.join(small_enough(pages).withColumn("copied", F.lit(True)), "page", "left").select("hit_id", "hit_text", "common", "copied")
    text_key = text_of_unnamed(F.col("doc.doc_id"), F.col("doc.text"))
    same_row = F.col("doc.doc_id").eqNullSafe(F.col("hit_id")) & text_key.eqNullSafe(F.col("hit_text"))
    rows = docs.select(F.struct("*").alias("doc")).join(hits, same_row, "left")
    lines = F.split("doc.text", "\n", -1)
    rest = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("common", line_hash(line)), F.lit(False)))
    rows = rows.select("doc", "copied", lines.alias("lines"), F.when(F.col("common").isNotNull(), rest).alias("rest"))
    text = F.array_join("rest", "\n")
    own = F.col("copied").isNull() | (2 * F.length(text) >= F.length("doc.text"))
    return rows.select(
        "doc",
        F.when(own & F.col("rest").isNotNull(), text).otherwise(F.col("doc.text")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(own & F.col("rest").isNotNull(), F.size("lines") - F.size("rest")).otherwise(0).cast("long").alias("n_removed"),
    )


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the columns unchanged but for ``text``, and ``n_chars`` where there is one."""
    rows = cleaned(docs, min_sites)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without the lines that at least ``MIN_SITES`` sources share."""
    return cleaned(documents(spark, folder)).select("doc.doc_id", "n_lines", "n_removed", "text")
