"""Where a change in the defects comes from: when a rate shifted, which board area, which failure before, which driver."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftboard.operators.common import counted, materialize
from shiftboard.operators.rates import BOARD_KEY
from shiftboard.operators.totals import WITH_REPORTS

#: A rate that shifted for good holds for a week of shifts at least.
LEAST_SHIFTS = 21
FOLLOW_MINUTES = 30


def _inspected_reports(valid: DataFrame, inspected: DataFrame) -> DataFrame:
    """Reports per machine, date, shift and failure, where boards were inspected."""
    keyed = valid.where("machine IS NOT NULL").select(
        F.col("machine").cast("bigint").alias("machine_id"),
        "stat_date",
        F.col("shift").cast("bigint").alias("shift"),
        F.col("failure").cast("bigint").alias("failure"),
    )
    return counted(keyed, *BOARD_KEY, "failure").join(inspected.where("boards > 0").select(*BOARD_KEY), BOARD_KEY)


# --- when a rate shifted --------------------------------------------------------


def best_segments(rates: np.ndarray, least: int = LEAST_SHIFTS) -> list[tuple[int, int]]:
    """First and last position of the segments with the least total of squared errors and penalties.

    Dynamic programming over the last segment's start; of equal totals, the one with fewer segments.
    """
    n = len(rates)
    level = rates - rates.mean()
    penalty = np.log(n) * (np.diff(level) ** 2).sum() / max(n - 1, 1)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (level, level**2))
    same = 1e-12 * (squares[-1] + penalty)
    total, parts, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    total[0] = 0.0
    for end in range(1, n + 1):
        begins = np.arange(0, end - least + 1) if end >= least else np.zeros(0, dtype=int)
        if end == n:
            begins = np.union1d(begins, [0])
        if not len(begins):
            continue
        errors = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        totals = total[begins] + errors + penalty
        if not np.isfinite(totals).any():
            continue
        close = begins[totals <= totals.min() + same]
        best = close[parts[close].argmin()]
        total[end], parts[end], start[end] = totals[begins == best][0], parts[best] + 1, best
    segments, end = [], n
    while end:
        segments.append((int(start[end]), end - 1))
        end = int(start[end])
    return segments[::-1]


def failure_rate_change_points(valid: DataFrame, inspected: DataFrame, least: int = LEAST_SHIFTS) -> DataFrame:
    """Each failure type's reports per inspected board, cut where the rate shifted for good.

    The shifts with their boards are three rows a day and known to every task; a failure's counts are as many at most.
    """
    boards = inspected.where("boards > 0").groupBy("stat_date", "shift").agg(F.sum("boards").alias("boards"))
    slots = sorted(tuple(row) for row in boards.collect())
    place = {(day, shift): i for i, (day, shift, _) in enumerate(slots)}
    inspected_boards = np.array([n for *_, n in slots], dtype=float)

    def cut(key: tuple[int], reports: pd.DataFrame) -> pd.DataFrame:
        rates = np.zeros(len(slots))
        for day, shift, n in zip(reports["stat_date"], reports["shift"], reports["reports"]):
            rates[place[day, shift]] = n
        rates /= inspected_boards
        rows = [(key[0], *slots[a][:2], *slots[b][:2], rates[a : b + 1].mean()) for a, b in best_segments(rates, least)]
        return pd.DataFrame(rows, columns=["failure", "from_date", "from_shift", "to_date", "to_shift", "rate"])

    counts = _inspected_reports(valid, inspected).groupBy("failure", "stat_date", "shift").agg(F.sum("reports").alias("reports"))
    schema = "failure long, from_date date, from_shift long, to_date date, to_shift long, rate double"
    return counts.groupBy("failure").applyInPandas(cut, schema)


# --- which area of the board --------------------------------------------------------


def best_area(x: np.ndarray, y: np.ndarray, reports: np.ndarray, cells: int) -> tuple | None:
    """The rectangle with the highest likelihood ratio: from_x, to_x, from_y, to_y, reports, expected, score.

    An area without reports along an edge scores less than one without that edge, so only
    columns and rows with reports can be edges. Sums over areas come from two-dimensional prefix sums.
    """
    xs, ys, total = np.unique(x), np.unique(y), int(reports.sum())
    grid = np.zeros((len(xs) + 1, len(ys) + 1))
    np.add.at(grid, (np.searchsorted(xs, x) + 1, np.searchsorted(ys, y) + 1), reports)
    sums = grid.cumsum(axis=0).cumsum(axis=1)
    low, high = np.triu_indices(len(ys))
    found, best = [], -np.inf
    for a in range(len(xs)):
        inside = sums[a + 1 :, high + 1] - sums[a + 1 :, low] - sums[a, high + 1] + sums[a, low]
        size = (xs[a:, None] - xs[a] + 1) * (ys[high] - ys[low] + 1)
        expected = total * size / cells
        with np.errstate(divide="ignore", invalid="ignore"):
            rest = np.where(inside < total, (total - inside) * np.log((total - inside) / (total - expected)), 0.0)
            score = inside * np.log(inside / expected) + rest
        score = np.where((inside >= 2) & (inside * cells > total * size), score, -np.inf)
        best = max(best, score.max())
        for i, j in np.argwhere((score >= best - 1e-9) & np.isfinite(score)):
            found.append((size[i, j], xs[a], ys[low[j]], xs[a + i], ys[high[j]], inside[i, j], expected[i, j], score[i, j]))
    winners = [area for area in found if area[-1] >= best - 1e-9]
    if not winners:
        return None
    _, from_x, from_y, to_x, to_y, inside, expected, score = min(winners)
    return int(from_x), int(to_x), int(from_y), int(to_y), int(inside), float(expected), float(score)


def defect_area_scan(valid: DataFrame, machines: DataFrame) -> DataFrame:
    """The most surprising area of each machine's board for each failure type.

    Reports are counted per cell first, so a group has one board at most, whatever the number of reports.
    """
    grids = machines.where("max_x > 0 AND max_y > 0").select("machine_id", "max_x", "max_y")
    cells = counted(valid.where("posx >= 0 AND posy >= 0"), "machine", "failure", "posx", "posy")
    on_grid = cells.join(grids, F.col("machine") == F.col("machine_id")).where("posx < max_x AND posy < max_y")

    names = "machine_id", "failure", "from_x", "to_x", "from_y", "to_y", "reports", "expected", "score"

    def scan(key: tuple[int], board: pd.DataFrame) -> pd.DataFrame:
        size, rows = int(board["max_x"].iloc[0]) * int(board["max_y"].iloc[0]), []
        board = board.sort_values("failure")
        kinds, starts = np.unique(board["failure"], return_index=True)
        for failure, x, y, n in zip(kinds, *(np.split(board[c].to_numpy(), starts[1:]) for c in ("posx", "posy", "reports"))):
            area = best_area(x, y, n, size) if n.sum() > 1 else None
            if area:
                rows.append((*key, failure, *area))
        return pd.DataFrame(rows, columns=names)

    narrow = on_grid.select("machine_id", F.col("failure").cast("long").alias("failure"), "posx", "posy", "reports", "max_x", "max_y")
    types = "long", "long", "int", "int", "int", "int", "long", "double", "double"
    return narrow.groupBy("machine_id").applyInPandas(scan, ", ".join(map(" ".join, zip(names, types))))


# --- which failure comes before ------------------------------------------------------


def failure_sequences(valid: DataFrame, minutes: int = FOLLOW_MINUTES) -> DataFrame:
    """How often a report is followed by another failure type on its machine within ``minutes``.

    Time is cut into blocks of that length. A report is followed by a type whose last report in its block is
    later, or whose first one in the next block is near enough. So each report meets one row per
    failure type, never the other reports.
    """
    span = minutes * 60_000_000
    times = counted(
        valid.where("machine IS NOT NULL").select(
            "machine", F.col("failure").cast("bigint").alias("failure"), F.unix_micros("event_time").alias("at")
        ),
        "machine", "failure", "at",
    )
    times = materialize(times.withColumn("block", F.floor(F.col("at") / span)))
    blocks = times.groupBy("machine", "block", F.col("failure").alias("next_failure")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    never = F.lit(None).cast("bigint")
    ahead = (
        blocks.select("machine", "block", "next_failure", "last", never.alias("first"))
        .unionAll(blocks.select("machine", F.col("block") - 1, "next_failure", never, "first"))
        .groupBy("machine", "block", "next_failure")
        .agg(F.max("last").alias("last"), F.min("first").alias("first"))
    )
    follows = (F.col("last") > F.col("at")) | (F.col("first") <= F.col("at") + span)
    pairs = materialize(
        times.join(ahead, ["machine", "block"])
        .where((F.col("failure") != F.col("next_failure")) & follows)
        .groupBy("failure", "next_failure")
        .agg(F.sum("reports").alias("followed"))
    )
    totals = times.groupBy("failure").agg(F.sum("reports").alias("reports"))
    everything = times.agg(F.sum("reports").alias("n")).select("n").scalar()
    overall = (
        pairs.groupBy("next_failure")
        .agg(F.sum("followed").alias("followed"))
        .join(totals.withColumnRenamed("failure", "next_failure"), "next_failure")
        .select("next_failure", (F.col("followed") / (everything - F.col("reports"))).alias("usual"))
    )
    share = F.col("followed") / F.col("reports")
    return (
        pairs.join(totals, "failure")
        .join(overall, "next_failure")
        .select("failure", "next_failure", "reports", "followed", share.alias("share"), (share / F.col("usual")).alias("lift"))
    )


FAILURE_SEQUENCES_SQL = WITH_REPORTS + """,
r AS (SELECT msg_offset, machine, failure, event_time FROM valid_reports WHERE machine IS NOT NULL),
t AS (SELECT DISTINCT machine, failure, event_time FROM r),
f AS (SELECT DISTINCT r.msg_offset, r.failure, t.failure AS next_failure
      FROM r JOIN t ON t.machine = r.machine AND t.failure <> r.failure
        AND t.event_time > r.event_time AND t.event_time <= r.event_time + INTERVAL 30 MINUTE),
p AS (SELECT failure, next_failure, count(*) AS followed FROM f GROUP BY ALL),
n AS (SELECT failure, count(*) AS reports FROM r GROUP BY ALL),
u AS (SELECT next_failure, sum(followed) / CAST((SELECT count(*) FROM r WHERE r.failure <> next_failure) AS DOUBLE) AS usual
      FROM p GROUP BY next_failure)
SELECT CAST(p.failure AS BIGINT) AS failure, CAST(p.next_failure AS BIGINT) AS next_failure, n.reports, p.followed,
       p.followed / CAST(n.reports AS DOUBLE) AS share, p.followed / CAST(n.reports AS DOUBLE) / u.usual AS lift
FROM p JOIN n ON n.failure = p.failure JOIN u ON u.next_failure = p.next_failure
"""


# --- what drives a change ---------------------------------------------------------------


def defect_change_drivers(
    valid: DataFrame, inspected: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]
) -> DataFrame:
    """The change in reports between two ranges of dates, split into boards inspected and quality.

    One row per machine, shift and failure type. ``volume_effect`` is the change that the number of boards alone
    would bring, ``rate_effect`` the rest. Without boards before, all new reports count as volume.
    """
    in_before, in_after = (F.col("stat_date").between(*map(F.lit, dates)) for dates in (before, after))

    def both(column: str) -> list:
        sums = ((in_before, f"{column}_before"), (in_after, f"{column}_after"))
        return [F.coalesce(F.sum(F.when(dates, F.col(column))), F.lit(0)).cast("bigint").alias(name) for dates, name in sums]

    reports = _inspected_reports(valid.where(in_before | in_after), inspected).groupBy("machine_id", "shift", "failure").agg(*both("reports"))
    boards = inspected.where(in_before | in_after).where("boards > 0").groupBy("machine_id", "shift").agg(*both("boards"))
    grown = F.col("boards_after") / F.nullif(F.col("boards_before"), F.lit(0))
    return reports.join(boards, ["machine_id", "shift"]).select(
        F.col("machine_id").alias("machine"),
        "shift",
        "failure",
        "reports_before",
        "reports_after",
        F.coalesce(F.col("reports_before") * (grown - 1), F.col("reports_after").cast("double")).alias("volume_effect"),
        F.coalesce(F.col("reports_after") - F.col("reports_before") * grown, F.lit(0.0)).alias("rate_effect"),
    )


DEFECT_CHANGE_DRIVERS_SQL = WITH_REPORTS + """,
b AS (SELECT *, stat_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15' AS early,
             stat_date BETWEEN DATE '2026-03-16' AND DATE '2026-03-22' AS late FROM inspected_boards WHERE boards > 0),
n AS (SELECT machine_id, shift, coalesce(sum(boards) FILTER (WHERE early), 0) AS b0, coalesce(sum(boards) FILTER (WHERE late), 0) AS b1
      FROM b GROUP BY ALL),
r AS (SELECT b.machine_id, b.shift, v.failure, count(*) FILTER (WHERE early) AS r0, count(*) FILTER (WHERE late) AS r1
      FROM valid_reports v JOIN b ON v.machine = b.machine_id AND v.stat_date = b.stat_date AND v.shift = b.shift
      WHERE early OR late GROUP BY ALL)
SELECT machine_id AS machine, shift, CAST(failure AS BIGINT) AS failure, r0 AS reports_before, r1 AS reports_after,
       CASE WHEN b0 = 0 THEN CAST(r1 AS DOUBLE) ELSE r0 * (CAST(b1 AS DOUBLE) / b0 - 1) END AS volume_effect,
       CASE WHEN b0 = 0 THEN 0.0 ELSE r1 - r0 * CAST(b1 AS DOUBLE) / b0 END AS rate_effect
FROM r JOIN n USING (machine_id, shift)
"""
