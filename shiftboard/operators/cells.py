"""Where on the board defects occur: per-cell counts, hot spots and clusters.

Reports are first counted per (machine, posx, posy) with map-side combining, so
later steps work on at most one row per reported cell. Grids come from the
machine dimension, whose size is fixed; joins against it are left to Spark's
size-checked broadcast (and to AQE at run time).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftboard.operators.reports import positioned_reports
from shiftboard.operators.totals import WITH_REPORTS


def cell_counts(valid: DataFrame) -> DataFrame:
    """Valid reports per (machine, posx, posy), all three known, whatever the grid."""
    return positioned_reports(valid).groupBy("machine", "posx", "posy").agg(F.count(F.lit(1)).alias("reports"))


def grid_cells(machines: DataFrame) -> DataFrame:
    """Every reportable cell of every machine with a non-empty grid.

    ``sequence(0, n - 1)`` would count down for n <= 0, so empty grids are
    filtered first.
    """
    return (
        machines.where((F.col("max_x") > 0) & (F.col("max_y") > 0))
        .select(
            "machine_id",
            "name",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("max_x") - 1)).alias("pos_x"),
            "max_y",
        )
        .select(
            "machine_id",
            "name",
            "pos_x",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("max_y") - 1)).alias("pos_y"),
        )
    )


def position_defect_heatmap(valid: DataFrame, machines: DataFrame) -> DataFrame:
    """Reports at every grid cell of every machine, zeros included."""
    counts = cell_counts(valid)
    grid = grid_cells(machines).select(
        "machine_id", F.col("pos_x").cast("int").alias("pos_x"), F.col("pos_y").cast("int").alias("pos_y")
    )
    joined = grid.join(
        counts,
        (grid["machine_id"] == counts["machine"]) & (grid["pos_x"] == counts["posx"]) & (grid["pos_y"] == counts["posy"]),
        "left",
    )
    return joined.select("machine_id", "pos_x", "pos_y", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"))


HEATMAP_SQL = WITH_REPORTS + """,
grid AS (
  SELECT m.machine_id, CAST(x.i AS INTEGER) AS pos_x, CAST(y.i AS INTEGER) AS pos_y
  FROM machines m, LATERAL range(m.max_x) AS x(i), LATERAL range(m.max_y) AS y(i)
  WHERE m.max_x > 0 AND m.max_y > 0),
counts AS (SELECT machine, posx, posy, count(*) AS n FROM valid_reports
           WHERE machine IS NOT NULL AND posx IS NOT NULL AND posy IS NOT NULL GROUP BY ALL)
"""

POSITION_DEFECT_HEATMAP_SQL = HEATMAP_SQL + """
SELECT g.machine_id, g.pos_x, g.pos_y, coalesce(c.n, 0) AS reports
FROM grid g LEFT JOIN counts c ON c.machine = g.machine_id AND c.posx = g.pos_x AND c.posy = g.pos_y
"""


def grid_coverage(heatmap: DataFrame) -> DataFrame:
    """Share of each machine's grid cells with at least one report."""
    return heatmap.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("grid_cells"),
        F.count(F.when(F.col("reports") > 0, True)).alias("reported_cells"),
    ).select("machine_id", "grid_cells", "reported_cells", (F.col("reported_cells") / F.col("grid_cells")).alias("coverage"))


GRID_COVERAGE_SQL = HEATMAP_SQL + """,
heat AS (SELECT g.machine_id, coalesce(c.n, 0) AS reports
         FROM grid g LEFT JOIN counts c ON c.machine = g.machine_id AND c.posx = g.pos_x AND c.posy = g.pos_y)
SELECT machine_id, count(*) AS grid_cells, count(*) FILTER (WHERE reports > 0) AS reported_cells,
       count(*) FILTER (WHERE reports > 0) / count(*) AS coverage
FROM heat GROUP BY machine_id
"""


def top_defect_cells(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cells with most reports on each machine (ties: smaller posx, then posy)."""
    ranked = Window.partitionBy("machine").orderBy(F.desc("reports"), F.asc("posx"), F.asc("posy"))
    return (
        cell_counts(valid)
        .select("machine", "posx", "posy", "reports", F.row_number().over(ranked).alias("cell_rank"))
        .where(F.col("cell_rank") <= k)
        .select("machine", F.col("cell_rank").cast("int").alias("cell_rank"), "posx", "posy", "reports")
    )


TOP_DEFECT_CELLS_SQL = WITH_REPORTS + """,
counts AS (SELECT machine, posx, posy, count(*) AS reports FROM valid_reports
           WHERE machine IS NOT NULL AND posx IS NOT NULL AND posy IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY machine ORDER BY reports DESC, posx, posy) AS INTEGER) AS cell_rank
           FROM counts)
SELECT machine, cell_rank, posx, posy, reports FROM ranked WHERE cell_rank <= 10
"""


def approx_top_cells(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cells with most reports across all machines, with their counts.

    Cells are few (bounded by the machines' grids plus stray positions), so the
    counts are exact: a map-side combined aggregate, then a top-k that keeps ``k``
    rows per partition before merging. The result meets any approximate bound.
    """
    return (
        cell_counts(valid)
        .orderBy(F.desc("reports"), F.asc("machine"), F.asc("posx"), F.asc("posy"))
        .limit(k)
        .select("machine", "posx", "posy", F.col("reports").alias("est_reports"))
    )


def approx_distinct_cells(valid: DataFrame) -> DataFrame:
    """Distinct (posx, posy) with reports per machine and date.

    The count is exact, which meets any error bound: a machine's distinct cells
    per day are bounded by its grid (plus a few stray positions), so counting
    them in two map-side combined aggregates is as cheap as a sketch. Spark's
    HyperLogLog++ has no sparse mode and misses by one or two at these small
    cardinalities, which is too coarse when a machine has a handful of cells.
    """
    cells_per_day = positioned_reports(valid).select("machine", "stat_date", "posx", "posy").distinct()
    return cells_per_day.groupBy("machine", "stat_date").agg(F.count(F.lit(1)).alias("distinct_cells"))


APPROX_DISTINCT_CELLS_SQL = WITH_REPORTS + """
SELECT machine, stat_date, count(DISTINCT (posx, posy)) AS distinct_cells FROM valid_reports
WHERE machine IS NOT NULL AND posx IS NOT NULL AND posy IS NOT NULL GROUP BY ALL
"""


def defect_cooccurrence(valid: DataFrame) -> DataFrame:
    """Pairs of failure types found at the same cell of a machine in the same shift.

    Each (machine, cell, date, shift) group is reduced to its sorted set of failure
    values; groups are then counted per distinct set, and only the distinct sets
    are expanded into their pairs. The expansion is bounded by the number of
    failure types, not by the size of any group.
    """
    sets = (
        positioned_reports(valid)
        .groupBy("machine", "posx", "posy", "stat_date", "shift")
        .agg(F.array_sort(F.collect_set("failure")).alias("failures"))
        .where(F.size("failures") >= 2)
        .groupBy("failures")
        .agg(F.count(F.lit(1)).alias("groups"))
    )
    firsts = sets.select(
        "failures", "groups", F.posexplode(F.slice("failures", 1, F.size("failures") - 1)).alias("i", "failure_a")
    )
    pairs = firsts.select(
        "groups",
        "failure_a",
        F.explode(F.slice("failures", F.col("i") + 2, F.size("failures"))).alias("failure_b"),
    )
    return pairs.groupBy("failure_a", "failure_b").agg(F.sum("groups").alias("groups")).select(
        F.col("failure_a").cast("int").alias("failure_a"),
        F.col("failure_b").cast("int").alias("failure_b"),
        F.col("groups").cast("bigint").alias("groups"),
    )


DEFECT_COOCCURRENCE_SQL = WITH_REPORTS + """,
g AS (SELECT DISTINCT machine, posx, posy, stat_date, shift, failure FROM valid_reports
      WHERE machine IS NOT NULL AND posx IS NOT NULL AND posy IS NOT NULL)
SELECT a.failure AS failure_a, b.failure AS failure_b, count(*) AS groups
FROM g a JOIN g b ON a.machine = b.machine AND a.posx = b.posx AND a.posy = b.posy
  AND a.stat_date = b.stat_date AND a.shift = b.shift AND a.failure < b.failure
GROUP BY ALL
"""


HOT_MIN_REPORTS = 3
HOT_FACTOR = 2.0


def hot_cells(heatmap: DataFrame, min_reports: int = HOT_MIN_REPORTS, factor: float = HOT_FACTOR) -> DataFrame:
    """Grid cells with at least ``min_reports`` and ``factor`` times the machine's mean per cell."""
    # One window partition per machine holds its grid cells, a fixed-size set.
    mean_per_cell = F.avg("reports").over(Window.partitionBy("machine_id"))
    return (
        heatmap.select("machine_id", "pos_x", "pos_y", "reports", mean_per_cell.alias("mean_per_cell"))
        .where((F.col("reports") >= min_reports) & (F.col("reports") >= F.lit(factor) * F.col("mean_per_cell")))
        .select("machine_id", "pos_x", "pos_y")
    )


CLUSTER_SCHEMA = "machine_id bigint, pos_x int, pos_y int, cluster_x int, cluster_y int, cluster_size bigint"


def cluster_labeller():
    """A function labelling one machine's hot cells with their connected component.

    Built as a closure so that Spark ships its code to the Python workers with it.
    """

    def label(cells: pd.DataFrame) -> pd.DataFrame:
        xs = cells["pos_x"].to_numpy()
        ys = cells["pos_y"].to_numpy()
        index = {(int(x), int(y)): i for i, (x, y) in enumerate(zip(xs, ys))}
        parent = list(range(len(index)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        # Union-find over edge neighbours.
        for (x, y), i in index.items():
            for nb in ((x + 1, y), (x, y + 1)):
                j = index.get(nb)
                if j is not None:
                    ri, rj = find(i), find(j)
                    if ri != rj:
                        parent[max(ri, rj)] = min(ri, rj)
        roots = np.array([find(i) for i in range(len(parent))], dtype=np.int64)
        out = pd.DataFrame({"machine_id": cells["machine_id"].to_numpy(), "pos_x": xs, "pos_y": ys, "root": roots})
        # Name each cluster by its cell with the smallest pos_x, then pos_y.
        anchor = out.sort_values(["pos_x", "pos_y"]).groupby("root", sort=False).first()
        size = out.groupby("root").size()
        out["cluster_x"] = out["root"].map(anchor["pos_x"]).astype("int32")
        out["cluster_y"] = out["root"].map(anchor["pos_y"]).astype("int32")
        out["cluster_size"] = out["root"].map(size).astype("int64")
        return out[["machine_id", "pos_x", "pos_y", "cluster_x", "cluster_y", "cluster_size"]]

    return label


def defect_cell_clusters(heatmap: DataFrame) -> DataFrame:
    """Clusters of edge-adjacent hot cells per machine.

    The hot cells of one machine lie on its grid, whose size is a property of the
    machine and does not grow with the reports, so each machine's cells are
    labelled in one pandas group by union-find.
    """
    return hot_cells(heatmap).groupBy("machine_id").applyInPandas(cluster_labeller(), CLUSTER_SCHEMA)


KMEANS_SCHEMA = "machine_id bigint, cluster int, center_x double, center_y double, cells bigint, reports bigint"
KMEANS_CLUSTERS = 3
KMEANS_ITERATIONS = 50


def kmeans_fitter(k: int = KMEANS_CLUSTERS, iterations: int = KMEANS_ITERATIONS):
    """A function fitting weighted k-means (Lloyd) to one machine's reported cells.

    k-means over every report equals weighted k-means over distinct cells, each
    weighted by its reports, so the input is one row per cell. Seeding is
    deterministic: the heaviest cell, then repeatedly the cell farthest (weighted)
    from the chosen centres. Built as a closure so that Spark ships its code to
    the Python workers with it.
    """

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["pos_x", "pos_y"]).reset_index(drop=True)
        pts = cells[["pos_x", "pos_y"]].to_numpy(dtype=float)
        w = cells["reports"].to_numpy(dtype=float)
        n_clusters = min(k, len(pts))

        def nearest(centres):
            return np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)

        chosen = [pts[int(np.argmax(w))]]
        while len(chosen) < n_clusters:
            d = np.min(((pts[:, None, :] - np.array(chosen)[None, :, :]) ** 2).sum(-1), axis=1)
            chosen.append(pts[int(np.argmax(d * w))])
        centres = np.array(chosen)
        for _ in range(iterations):
            assign = nearest(centres)
            moved = centres.copy()
            for c in range(n_clusters):
                mask = assign == c
                if mask.any():
                    moved[c] = (pts[mask] * w[mask, None]).sum(0) / w[mask].sum()
            if np.allclose(moved, centres):
                break
            centres = moved
        assign = nearest(centres)
        machine = int(cells["machine_id"].iloc[0])
        rows = [
            (machine, c, float(centres[c, 0]), float(centres[c, 1]), int((assign == c).sum()), int(w[assign == c].sum()))
            for c in range(n_clusters)
        ]
        return pd.DataFrame(rows, columns=["machine_id", "cluster", "center_x", "center_y", "cells", "reports"])

    return fit


def defect_position_kmeans(heatmap: DataFrame, k: int = KMEANS_CLUSTERS) -> DataFrame:
    """k-means clusters of defect positions per machine, over its grid cells weighted by reports."""
    reported = heatmap.where(F.col("reports") > 0)
    return reported.groupBy("machine_id").applyInPandas(kmeans_fitter(k), KMEANS_SCHEMA)


DEFECT_CELL_CLUSTERS_SQL = HEATMAP_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
heat AS (SELECT g.machine_id, g.pos_x, g.pos_y, coalesce(c.n, 0) AS reports
         FROM grid g LEFT JOIN counts c ON c.machine = g.machine_id AND c.posx = g.pos_x AND c.posy = g.pos_y),
mean AS (SELECT machine_id, sum(reports) / count(*) AS per_cell FROM heat GROUP BY machine_id),
hot AS (SELECT h.machine_id, h.pos_x, h.pos_y FROM heat h JOIN mean m USING (machine_id)
        WHERE h.reports >= 3 AND h.reports >= 2 * m.per_cell),
edges AS (SELECT a.machine_id, a.pos_x AS ax, a.pos_y AS ay, b.pos_x AS bx, b.pos_y AS by FROM hot a JOIN hot b
          ON a.machine_id = b.machine_id AND abs(a.pos_x - b.pos_x) + abs(a.pos_y - b.pos_y) = 1),
reach(machine_id, x, y, rx, ry) AS (
  SELECT machine_id, pos_x, pos_y, pos_x, pos_y FROM hot
  UNION
  SELECT r.machine_id, r.x, r.y, e.bx, e.by FROM reach r JOIN edges e
    ON e.machine_id = r.machine_id AND e.ax = r.rx AND e.ay = r.ry),
anchor AS (SELECT machine_id, x, y, min((rx, ry)) AS a, count(*) AS size FROM reach GROUP BY ALL)
SELECT machine_id, x AS pos_x, y AS pos_y, a[1] AS cluster_x, a[2] AS cluster_y, size AS cluster_size FROM anchor
"""
