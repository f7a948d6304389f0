"""Analyses without a plain SQL statement against trying every possibility, on small tables made here."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import support
from shiftboard.operators import causes as ops
from shiftboard.plans import causes, generate
from shiftboard.sinks import delays, messages, versions
from shiftboard.sources import tables


def every_cut(rates, least):
    """The best of all ways to cut the series, by totals and number of segments."""
    n = len(rates)
    penalty = 2 * math.log(n) * sum((a - b) ** 2 for a, b in zip(rates[1:], rates)) / (2 * (n - 1))
    best = None
    for parts in range(n // least + 1):
        for cuts in itertools.combinations(range(1, n), parts):
            ends = [0, *cuts, n]
            pieces = [rates[a:b] for a, b in zip(ends, ends[1:])]
            if len(pieces) > 1 and min(map(len, pieces)) < least:
                continue
            total = sum(((p - p.mean()) ** 2).sum() + penalty for p in pieces)
            if best is None or total < best[0] - 1e-12:
                best = total, [(a, b - 1) for a, b in zip(ends, ends[1:])]
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_segments_are_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    rates = np.concatenate([rng.normal(level, 0.3, rng.integers(2, 7)) for level in rng.normal(0, 2, 3)])
    assert ops.best_segments(rates, 3) == every_cut(rates, 3)


def test_segments_of_short_and_level_series():
    assert ops.best_segments(np.full(50, 0.1), 3) == [(0, 49)]
    assert ops.best_segments(np.array([1.0, 9.0]), 3) == [(0, 1)] and ops.best_segments(np.array([1.0]), 3) == [(0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_points_cover_all_shifts(spark, scale):
    rows = causes.failure_rate_change_points(spark, support.data_dir(scale)).collect()
    by_failure = {}
    for row in sorted(rows, key=lambda r: (r.failure, r.from_date, r.from_shift)):
        by_failure.setdefault(row.failure, []).append(row)
    assert len({(group[0].from_date, group[0].from_shift, group[-1].to_date, group[-1].to_shift) for group in by_failure.values()}) == 1


def every_area(cells, width, height):
    total, found = sum(cells.values()), []
    for ax, bx, ay, by in itertools.product(range(width), range(width), range(height), range(height)):
        if ax > bx or ay > by:
            continue
        size, c = (bx - ax + 1) * (by - ay + 1), sum(n for (x, y), n in cells.items() if ax <= x <= bx and ay <= y <= by)
        if c < 2 or c * width * height <= total * size:
            continue
        e = total * size / (width * height)
        score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
        found.append((score, size, ax, ay, bx, by, c))
    if not found:
        return None
    best = max(found)[0]
    _, _, ax, ay, bx, by, c = min((a for a in found if a[0] > best - 1e-9), key=lambda a: a[1:])
    return ax, bx, ay, by, c


@pytest.mark.parametrize("seed", range(15))
def test_area_is_the_best_of_all_rectangles(seed):
    rng = np.random.default_rng(seed)
    cells = {}
    for _ in range(rng.integers(1, 25)):
        cell = int(rng.integers(5)), int(rng.choice([0, 1, 1, 3]))
        cells[cell] = cells.get(cell, 0) + 1
    x, y = (np.array(v) for v in zip(*cells))
    area = ops.best_area(x, y, np.array(list(cells.values())), 5 * 4)
    assert (area and area[:5]) == every_area(cells, 5, 4)


def test_area_scan_runs_over_all_machines(spark):
    found = causes.defect_area_scan(spark, support.data_dir("odd"))
    assert found.count() > 0 and found.where("reports < 2 OR reports <= expected OR score <= 0").count() == 0


def test_period_delays_stay_within_their_ranks(spark, scratch):
    folder, day = support.data_dir("sf0.01"), dt.date(2026, 3, 12)
    valid = tables.valid_message_reports(spark, folder, keep=("msg_offset", "broker_ts")).where("machine IS NOT NULL").persist()
    delays.add_delay_days(spark, valid.where(F.col("stat_date") <= day), f"{scratch}/sketches")
    delays.add_delay_days(spark, valid, f"{scratch}/sketches")
    start, end = dt.date(2026, 3, 9), dt.date(2026, 3, 22)
    known = {}
    for r in valid.where(F.col("stat_date").between(start, end)).select("machine", "shift", delays.delay_seconds().alias("s")).collect():
        known.setdefault((r.machine, r.shift), []).append(r.s)
    found = delays.period_delays(spark, f"{scratch}/sketches", start, end).collect()
    assert {(r.machine, r.shift): r.reports for r in found} == {key: len(values) for key, values in known.items()}
    for r in found:
        values = np.array(known[r.machine, r.shift])
        for q, value in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert value in values
            assert (values < value).sum() <= (q + 0.02) * len(values) and (values <= value).sum() >= (q - 0.02) * len(values)
    valid.unpersist()


def writes(spark, *rows):
    schema = "write_id long, written_at timestamp, id_failure long, fail_count long, stat_date date, shift long"
    return spark.createDataFrame(rows, schema)


def test_versions_are_whole_and_stay_as_they_were(spark, scratch):
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)

    def at(day, hour):
        return dt.datetime(2026, 3, day, hour)

    first = writes(spark, (1, at(1, 9), 7, 5, one, 1), (2, at(1, 9), 7, 6, one, 1), (3, at(1, 8), 8, 1, two, 2))
    second = writes(spark, (4, at(2, 9), 7, 2, one, 1), (5, at(2, 9), 9, 4, one, 3))
    assert versions.commit_writes(spark, scratch, one, first)
    reader = versions.read_version(spark, scratch)
    cut_short, dates = versions.prepare(spark, scratch, versions.last_writes(second))
    before = {(7, 1): 6, (8, 2): 1}
    for table in (reader, versions.read_version(spark, scratch)):
        assert {(r.id_failure, r.shift): r.fail_count for r in table.collect()} == before
    assert versions.commit_writes(spark, scratch, two, second)
    assert not versions.commit_writes(spark, scratch, two, first)
    after = {(7, 1): 2, (9, 3): 4, (8, 2): 1}
    assert {(r.id_failure, r.shift): r.fail_count for r in versions.read_version(spark, scratch).collect()} == after
    for table in (reader, versions.read_version(spark, scratch, one)):
        assert {(r.id_failure, r.shift): r.fail_count for r in table.collect()} == before
    assert versions.read_versions(spark, scratch).count() == 5


def test_published_messages_read_back(spark, scratch):
    sent = generate.report_submission(spark, support.data_dir("sf0.001"))
    messages.publish_to_folder(sent, f"{scratch}/out")
    back = spark.read.text(f"{scratch}/out")
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in sent.collect())
