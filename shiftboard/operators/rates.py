"""Reports set against other records: boards inspected, other machines, and the stored statistics over time.

Reports are counted per key first; every join below works on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftboard.operators.common import counted, materialize
from shiftboard.operators.reports import positioned_reports
from shiftboard.operators.totals import WITH_REPORTS

BOARD_KEY = ["machine_id", "stat_date", "shift"]
STORED_KEY = ["id_failure", "stat_date", "shift"]
#: Control limits lie this many standard deviations from the overall rate.
LIMIT_DEVIATIONS = 3


def _reports_per_board_key(valid: DataFrame) -> DataFrame:
    return counted(
        valid.where(F.col("machine").isNotNull()).select(
            F.col("machine").cast("bigint").alias("machine_id"), "stat_date", F.col("shift").cast("bigint").alias("shift")
        ),
        *BOARD_KEY,
    )


def machine_failure_rate(valid: DataFrame, inspected: DataFrame) -> DataFrame:
    """Reports per inspected board of each machine, date and shift, so that busy and quiet machines compare.

    Keys with reports but no inspection record have null ``boards``; the rate is null
    unless boards were inspected.
    """
    return (
        _reports_per_board_key(valid)
        .join(inspected.select(*BOARD_KEY, "boards"), BOARD_KEY, "full")
        .select(
            *BOARD_KEY,
            F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
            "boards",
            F.when(F.col("boards") > 0, F.coalesce("reports", F.lit(0)) / F.col("boards")).alias("reports_per_board"),
        )
    )


MACHINE_FAILURE_RATE_SQL = WITH_REPORTS + """,
r AS (SELECT CAST(machine AS BIGINT) AS machine_id, stat_date, CAST(shift AS BIGINT) AS shift, count(*) AS reports
      FROM valid_reports WHERE machine IS NOT NULL GROUP BY ALL)
SELECT machine_id, stat_date, shift, coalesce(reports, 0) AS reports, boards,
       CASE WHEN boards > 0 THEN coalesce(reports, 0) / CAST(boards AS DOUBLE) END AS reports_per_board
FROM r FULL JOIN inspected_boards USING (machine_id, stat_date, shift)
"""


def shift_quality_report(valid: DataFrame, inspected: DataFrame, deviations: float = LIMIT_DEVIATIONS) -> DataFrame:
    """Each shift's reports per inspected board against control limits around the plant's overall rate.

    Only machines with boards inspected in a shift count towards it.
    """
    shifts = materialize(
        inspected.where("boards > 0")
        .select(*BOARD_KEY, "boards")
        .join(_reports_per_board_key(valid), BOARD_KEY, "left")
        .groupBy("stat_date", "shift")
        .agg(F.sum("boards").alias("boards"), F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"))
    )
    overall = shifts.select(F.sum("reports") / F.sum("boards")).scalar()
    margin = deviations * F.sqrt(F.col("overall") / F.col("boards"))
    return (
        shifts.withColumn("overall", overall)
        .select(
            "stat_date",
            "shift",
            "boards",
            "reports",
            (F.col("reports") / F.col("boards")).alias("rate"),
            F.greatest(F.col("overall") - margin, F.lit(0.0)).alias("lower_limit"),
            (F.col("overall") + margin).alias("upper_limit"),
        )
        .withColumn(
            "verdict",
            F.when(F.col("rate") > F.col("upper_limit"), "worse")
            .when(F.col("rate") < F.col("lower_limit"), "better")
            .otherwise("normal"),
        )
    )


SHIFT_QUALITY_REPORT_SQL = WITH_REPORTS + """,
r AS (SELECT b.stat_date, b.shift, b.machine_id, b.boards,
             (SELECT count(*) FROM valid_reports v
              WHERE v.machine = b.machine_id AND v.stat_date = b.stat_date AND v.shift = b.shift) AS reports
      FROM inspected_boards b WHERE b.boards > 0),
s AS (SELECT stat_date, shift, CAST(sum(boards) AS BIGINT) AS boards, CAST(sum(reports) AS BIGINT) AS reports FROM r GROUP BY ALL),
m AS (SELECT *, reports / CAST(boards AS DOUBLE) AS rate,
             (SELECT sum(reports) / CAST(sum(boards) AS DOUBLE) FROM s) AS overall FROM s),
l AS (SELECT *, greatest(overall - 3 * sqrt(overall / boards), 0) AS lower_limit,
             overall + 3 * sqrt(overall / boards) AS upper_limit FROM m)
SELECT stat_date, shift, boards, reports, rate, lower_limit, upper_limit,
       CASE WHEN rate > upper_limit THEN 'worse' WHEN rate < lower_limit THEN 'better' ELSE 'normal' END AS verdict
FROM l
"""


def machine_pattern_similarity(valid: DataFrame, machines: DataFrame) -> DataFrame:
    """Cosine similarity of where and how machines with equal grids fail; likeness points to a common cause.

    A machine's pattern is its number of reports per failure and position. The pairs
    that meet at one position are bounded by the machine table, whatever the number of reports.
    """
    cell = ["failure", "posx", "posy"]
    grids = machines.select(F.col("machine_id").alias("machine"), "max_x", "max_y")
    patterns = materialize(counted(positioned_reports(valid), "machine", *cell).join(grids, "machine"))
    lengths = patterns.groupBy("machine").agg(F.sqrt(F.sum(F.col("reports").cast("double") ** 2)).alias("length"))
    one, two = (
        patterns.select(*cell, "max_x", "max_y", F.col("machine").cast("bigint").alias(f"machine_{end}"), F.col("reports").alias(f"n_{end}"))
        for end in "ab"
    )
    length_a, length_b = (
        lengths.select(F.col("machine").cast("bigint").alias(f"machine_{end}"), F.col("length").alias(f"length_{end}")) for end in "ab"
    )
    return (
        one.join(two, [*cell, "max_x", "max_y"])
        .where("machine_a < machine_b")
        .groupBy("machine_a", "machine_b")
        .agg(F.count(F.lit(1)).alias("shared"), F.sum(F.col("n_a").cast("double") * F.col("n_b")).alias("product"))
        .join(length_a, "machine_a")
        .join(length_b, "machine_b")
        .select("machine_a", "machine_b", "shared", (F.col("product") / (F.col("length_a") * F.col("length_b"))).alias("similarity"))
    )


MACHINE_PATTERN_SIMILARITY_SQL = WITH_REPORTS + """,
p AS (SELECT m.machine_id, m.max_x, m.max_y, v.failure, v.posx, v.posy, CAST(count(*) AS DOUBLE) AS n
      FROM valid_reports v JOIN machines m ON m.machine_id = v.machine
      WHERE v.posx IS NOT NULL AND v.posy IS NOT NULL GROUP BY ALL),
l AS (SELECT machine_id, sqrt(sum(n * n)) AS length FROM p GROUP BY ALL)
SELECT a.machine_id AS machine_a, b.machine_id AS machine_b, count(*) AS shared,
       sum(a.n * b.n) / (any_value(la.length) * any_value(lb.length)) AS similarity
FROM p a JOIN p b USING (failure, posx, posy, max_x, max_y)
JOIN l la ON la.machine_id = a.machine_id JOIN l lb ON lb.machine_id = b.machine_id
WHERE a.machine_id < b.machine_id GROUP BY a.machine_id, b.machine_id
"""


def shift_statistics_history(writes: DataFrame, valid: DataFrame) -> DataFrame:
    """Every stored count with the reports logged by then, and when the key's stored count last diverged from them.

    ``valid`` needs ``broker_ts``. Writes carry whole minutes, so reports and writes are
    first brought together per key and minute. Windows run over those minutes only: a
    key written very often costs no more than its minutes.
    """
    next_minute = F.date_trunc("minute", F.col("broker_ts") + F.expr("INTERVAL '59.999999' SECOND"))
    logged = counted(
        valid.select(
            F.col("failure").cast("bigint").alias("id_failure"),
            "stat_date",
            F.col("shift").cast("bigint").alias("shift"),
            next_minute.alias("written_at"),
        ),
        *STORED_KEY,
        "written_at",
    )
    minutes = logged.withColumn("last_write", F.lit(None).cast("bigint")).unionByName(
        writes.select(*STORED_KEY, "written_at", F.lit(0).cast("bigint").alias("reports"), F.col("write_id").alias("last_write"))
    )
    in_order = Window.partitionBy(*STORED_KEY).orderBy("written_at")
    minutes = materialize(
        minutes.groupBy(*STORED_KEY, "written_at")
        .agg(F.sum("reports").alias("reports"), F.max("last_write").alias("last_write"))
        .withColumn("logged_count", F.sum("reports").over(in_order))
        .where("last_write IS NOT NULL")
        .withColumn("next_write_at", F.lead("written_at").over(in_order))
        .drop("reports")
    )
    history = writes.join(minutes, [*STORED_KEY, "written_at"]).select(
        "write_id",
        *STORED_KEY,
        "written_at",
        F.when(F.col("write_id") < F.col("last_write"), F.col("written_at")).otherwise(F.col("next_write_at")).alias("replaced_at"),
        "fail_count",
        "logged_count",
        (F.col("fail_count") == F.col("logged_count")).alias("matches"),
    )
    last_match = F.max(F.when(F.col("matches"), F.struct("written_at", "write_id", "replaced_at")))
    diverged = history.groupBy(*STORED_KEY).agg(last_match.alias("match"), F.min("written_at").alias("first")).select(
        *STORED_KEY, F.when(F.col("match").isNull(), F.col("first")).otherwise(F.col("match.replaced_at")).alias("diverged_at")
    )
    return history.join(diverged, STORED_KEY).select(*history.columns, "diverged_at")


SHIFT_STATISTICS_HISTORY_SQL = WITH_REPORTS + """,
logged AS (SELECT v.failure, v.stat_date, v.shift, m.broker_ts
           FROM valid_reports v JOIN (SELECT DISTINCT msg_offset, broker_ts FROM defect_messages) m USING (msg_offset)),
h AS (SELECT w.write_id, any_value(w.id_failure) AS id_failure, any_value(w.stat_date) AS stat_date, any_value(w.shift) AS shift,
             any_value(w.written_at) AS written_at, any_value(w.fail_count) AS fail_count, count(l.failure) AS logged_count
      FROM statistics_writes w LEFT JOIN logged l
        ON l.failure = w.id_failure AND l.stat_date = w.stat_date AND l.shift = w.shift AND l.broker_ts <= w.written_at
      GROUP BY w.write_id),
o AS (SELECT *, fail_count = logged_count AS matches,
             lead(written_at) OVER k AS replaced_at, row_number() OVER k AS place
      FROM h WINDOW k AS (PARTITION BY id_failure, stat_date, shift ORDER BY written_at, write_id)),
d AS (SELECT *, coalesce(max(CASE WHEN matches THEN place END) OVER (PARTITION BY id_failure, stat_date, shift), 0) AS last_match FROM o)
SELECT write_id, id_failure, stat_date, shift, written_at, replaced_at, fail_count, logged_count, matches,
       min(CASE WHEN place = last_match + 1 THEN written_at END) OVER (PARTITION BY id_failure, stat_date, shift) AS diverged_at
FROM d
"""
