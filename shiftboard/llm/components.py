"""Connected components of a table of links, and the roots of a table of trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.llm.common import saved, small_enough


def tree_roots(parents: DataFrame) -> DataFrame:
    """``id`` and ``root`` of every ``a`` in ``parents``, where each ``a`` has one row, with a smaller ``b``.

    Every step replaces each parent by the parent's own, which halves the depth.
    """
    above = saved(parents.select(F.col("a").alias("id"), F.col("b").alias("root")), "tree-roots")
    while True:
        steps = above.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = saved(
            above.join(small_enough(steps), "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"),
            "tree-roots",
        )
        above = moved.select("id", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return above


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every id in ``links``, columns ``a`` and ``b``.

    Links are moved towards the smallest neighbour, first from the larger side and then
    from the smaller, until each component is a star around its smallest id. Every step
    is an aggregation and a join by id; the table never grows, and a hub's neighbours are
    never gathered. Links to itself or with a null end are left out.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while True:
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            edges.select("v", F.lit(0), F.lit(1))
        )
        ups = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ups.where("up + down > 1").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                edges.select("v", F.col("v").alias("component")).distinct()
            )
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        moved = saved(
            edges.join(lowest.withColumnRenamed("u", "v"), "v").select("u", F.col("low").alias("v")).distinct(), "links"
        )
        lowest = moved.groupBy("u").agg(F.min("v").alias("low"))
        edges = saved(
            moved.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionAll(lowest.select("u", F.col("low").alias("v")))
            .distinct(),
            "links",
        )
