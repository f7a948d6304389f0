"""The machine and failure-type dimensions: scans, grids, JSON lists and checks.

Both dimensions are fixed-size tables (hundreds of rows), read per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.functions.encoding import json_array_of
from shiftboard.operators.cells import grid_cells


def machines_scan(machines: DataFrame) -> DataFrame:
    """Machines as ``id, name, max_x, max_y``, the shape the report form loads."""
    return machines.select(F.col("machine_id").alias("id"), "name", "max_x", "max_y")


def failures_scan(failure_types: DataFrame) -> DataFrame:
    """Failure types as ``id, name, description``."""
    return failure_types.select(F.col("failure_id").alias("id"), "name", "description")


MACHINES_SCAN_SQL = "SELECT machine_id AS id, name, max_x, max_y FROM machines"
FAILURES_SCAN_SQL = "SELECT failure_id AS id, name, description FROM failure_types"


def machine_grid_cells(machines: DataFrame) -> DataFrame:
    """Every reportable position of every machine, labelled ``P(x,y)`` as the form shows it."""
    return grid_cells(machines).select(
        "machine_id",
        "name",
        "pos_x",
        "pos_y",
        F.format_string("P(%d,%d)", F.col("pos_x"), F.col("pos_y")).alias("label"),
    )


MACHINE_GRID_CELLS_SQL = """
SELECT m.machine_id, m.name, x.i AS pos_x, y.i AS pos_y, 'P(' || x.i || ',' || y.i || ')' AS label
FROM machines m, LATERAL range(m.max_x) AS x(i), LATERAL range(m.max_y) AS y(i)
WHERE m.max_x > 0 AND m.max_y > 0
"""


def dimension_json(machines: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Both dimensions as the JSON arrays the report form loads, one row per dimension.

    Each array holds a whole dimension table by definition; both are fixed-size,
    so each row is built from a few hundred structs.
    """
    m = machines_scan(machines).groupBy().agg(
        json_array_of(F.struct("id", "name", "max_x", "max_y"), "id").alias("json_array")
    )
    f = failures_scan(failure_types).groupBy().agg(
        json_array_of(F.struct("id", "name", "description"), "id").alias("json_array")
    )
    return m.select(F.lit("machines").alias("dimension"), "json_array").unionByName(
        f.select(F.lit("failures").alias("dimension"), "json_array")
    )


def machine_name_conflicts(machines: DataFrame) -> DataFrame:
    """Display names shared by several machines once trimmed and lower-cased."""
    normalized = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return (
        machines.where(F.col("name").isNotNull())
        .groupBy(normalized.alias("normalized_name"))
        .agg(F.array_sort(F.collect_list("machine_id")).alias("machine_ids"))
        .where(F.size("machine_ids") >= 2)
        .select("normalized_name", "machine_ids", F.size("machine_ids").cast("bigint").alias("machines"))
    )


MACHINE_NAME_CONFLICTS_SQL = """
SELECT lower(trim(name)) AS normalized_name, list_sort(list(machine_id)) AS machine_ids, count(*) AS machines
FROM machines WHERE name IS NOT NULL GROUP BY lower(trim(name)) HAVING count(*) >= 2
"""


def named_shift_statistics(statistics: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Stored statistics with the failure type's name; unknown ids keep their rows with a null name."""
    names = failure_types.select(F.col("failure_id"), F.col("name").alias("failure_name"))
    return statistics.join(names, statistics["id_failure"] == names["failure_id"], "left").select(
        "id_failure", "failure_name", "fail_count", "stat_date", "shift"
    )


NAMED_SHIFT_STATISTICS_SQL = """
SELECT s.id_failure, f.name AS failure_name, s.fail_count, s.stat_date, s.shift
FROM shift_statistics s LEFT JOIN failure_types f ON f.failure_id = s.id_failure
"""


DIMENSION_JSON_SQL = """
SELECT 'machines' AS dimension,
       CAST(to_json(list({'id': machine_id, 'name': name, 'max_x': max_x, 'max_y': max_y} ORDER BY machine_id)) AS VARCHAR) AS json_array
FROM machines
UNION ALL
SELECT 'failures', CAST(to_json(list({'id': failure_id, 'name': name, 'description': description} ORDER BY failure_id)) AS VARCHAR)
FROM failure_types
"""
