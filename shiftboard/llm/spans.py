"""Positions of regular-expression matches as column expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind``
(its name), ``rank`` (the order of kinds that start at one place) and ``found``
(the matched text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,rank:int,kind:string,found:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: str, kind: str, rank: int, gate: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text`` as an array of spans.

    The pieces between matches give the positions. ``gate`` is a cheaper pattern
    that every text with a match contains; other texts skip the extraction.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(found, lambda m, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), m.alias("found")))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["found"])
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            piece["found"].alias("found"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    spans = F.aggregate(pieces, start, add, lambda state: state["spans"])
    return F.when(text.rlike(gate or pattern), spans).otherwise(no_spans())


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column) -> Column:
    return F.sha2(F.encode(as_text(spans), "UTF-8"), 256)


def overlaps_none(span: Column, others: Column) -> Column:
    """True if ``span`` shares no character with any of ``others``."""
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
