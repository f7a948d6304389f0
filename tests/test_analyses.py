"""Queries without an exact SQL statement: approximate answers, clusters, demo load, forecast,
and brute-force checks of the window-free algorithms."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import support
from shiftboard.operators.cells import kmeans_fitter
from shiftboard.operators.requests import duplicate_submission_detection
from shiftboard.plans import cells, generate, quality
from shiftboard.sources import tables


@pytest.fixture(scope="module")
def mid():
    return support.data_dir("sf0.01")


def exact_valid(mid):
    con = support.duckdb_over(mid)
    from shiftboard.operators.totals import WITH_REPORTS

    return con, WITH_REPORTS


def test_approx_distinct_cells_within_bounds(spark, mid):
    con, prefix = exact_valid(mid)
    exact = dict(
        ((m, d.isoformat()), n)
        for m, d, n in con.execute(
            prefix
            + "SELECT machine, stat_date, count(DISTINCT (posx, posy)) FROM valid_reports"
            " WHERE machine IS NOT NULL AND posx IS NOT NULL AND posy IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.machine, r.stat_date.isoformat()): r.distinct_cells for r in cells.approx_distinct_cells(spark, mid).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_cells_within_bounds(spark, mid):
    con, prefix = exact_valid(mid)
    counts = con.execute(
        prefix
        + "SELECT machine, posx, posy, count(*) FROM valid_reports"
        " WHERE machine IS NOT NULL AND posx IS NOT NULL AND posy IS NOT NULL GROUP BY ALL"
    ).fetchall()
    true = {(m, x, y): n for m, x, y, n in counts}
    total = sum(true.values())
    twentieth = sorted(true.values(), reverse=True)[19]
    rows = cells.approx_top_cells(spark, mid).collect()
    assert len(rows) == 20
    for r in rows:
        assert abs(r.est_reports - true[(r.machine, r.posx, r.posy)]) <= 0.001 * total
        assert true[(r.machine, r.posx, r.posy)] >= twentieth - 0.002 * total


def test_approx_delay_quantiles_rank_bounds(spark, mid):
    con, prefix = exact_valid(mid)
    delays = con.execute(
        prefix + "SELECT stat_date, (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 FROM valid_reports"
    ).df()
    delays.columns = ["d", "delay"]
    got = quality.approx_delay_quantiles(spark, mid).collect()
    assert len(got) == delays["d"].nunique()
    for r in got:
        values = np.sort(delays.loc[delays["d"] == pd.Timestamp(r.report_date), "delay"].to_numpy())
        n = len(values)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            ranks = np.nonzero(np.isclose(values, v, rtol=0, atol=1e-6))[0] + 1
            assert len(ranks) > 0
            exact_rank = math.ceil(q * n)
            assert min(abs(ranks - exact_rank)) <= 0.01 * n + 1e-9


def test_duplicate_submissions_match_brute_force(spark):
    # Made-up form requests: double clicks, null fields, gaps on both sides of one second.
    rows = [
        (1, 0, "1", "2", "3", "4"),
        (2, 400, "1", "2", "3", "4"),
        (3, 1400, "1", "2", "3", "4"),
        (4, 2401, "1", "2", "3", "4"),
        (5, 999, None, "2", "3", "4"),
        (6, 1998, None, "2", "3", "4"),
        (7, 1998, None, "2", "3", "4"),
        (8, 3000, "1 ", "2", "3", "4"),
        (9, 3500, "1", "2", "3", "4"),
        (10, 999, "7", "7", "7", "7"),
        (11, 1000, "7", "7", "7", "7"),
    ]
    df = spark.createDataFrame(
        [(i, ms, a, b, c, d) for i, ms, a, b, c, d in rows],
        "request_id bigint, ms bigint, id_machine string, id_failure string, pos_x string, pos_y string",
    ).select("request_id", F.timestamp_millis("ms").alias("received_at"), "id_machine", "id_failure", "pos_x", "pos_y")
    got = sorted(tuple(r) for r in duplicate_submission_detection(df).collect())
    expected = []
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    for pos, r in enumerate(order):
        earlier = [e for e in order[:pos] if e[2:] == r[2:] and r[1] - e[1] <= 1000]
        if earlier:
            prior = earlier[-1]
            expected.append((r[0], prior[0], r[1] - prior[1]))
    assert got == sorted(expected)


def test_cell_clusters_are_connected_groups(spark, mid):
    rows = cells.defect_cell_clusters(spark, mid).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault((r.machine_id, r.cluster_x, r.cluster_y), []).append(r)
    for (m, cx, cy), members in by_cluster.items():
        assert all(r.cluster_size == len(members) for r in members)
        assert (cx, cy) == min((r.pos_x, r.pos_y) for r in members)


def test_kmeans_weighted_equals_repeated_points():
    cells_pdf = pd.DataFrame(
        {"machine_id": [1] * 5, "pos_x": [0, 1, 8, 9, 9], "pos_y": [0, 1, 8, 9, 0], "reports": [3, 1, 2, 2, 1]}
    )
    out = kmeans_fitter(2)(cells_pdf)
    assert out["reports"].sum() == 9 and out["cells"].sum() == 5
    centres = sorted(zip(out["center_x"], out["center_y"]))
    assert centres[0][0] < 5 < centres[1][0]


def test_kmeans_runs_on_every_machine(spark, mid):
    result = cells.defect_position_kmeans(spark, mid)
    heat = cells.position_defect_heatmap(spark, mid).where("reports > 0")
    per_machine = {r.machine_id: r.reports for r in heat.groupBy("machine_id").agg(F.sum("reports").alias("reports")).collect()}
    got = {r.machine_id: r.reports for r in result.groupBy("machine_id").agg(F.sum("reports").alias("reports")).collect()}
    assert got == per_machine


def test_demo_generator_rules(spark, mid):
    machines = tables.machines(spark, mid)
    failures = tables.failure_types(spark, mid)
    rows = generate.random_report_generator(spark, mid).collect()
    grids = {r.machine_id: (r.max_x, r.max_y) for r in machines.collect()}
    failure_ids = {r.failure_id for r in failures.collect()}
    days = {}
    for r in rows:
        mx, my = grids[r.machine_id]
        assert mx > 0 and my > 0 and 0 <= r.posx < mx and 0 <= r.posy < my
        assert r.failure_id in failure_ids
        days[r.event_time.date()] = days.get(r.event_time.date(), 0) + 1
    assert len(days) == 5 and all(50 <= n <= 79 for n in days.values())
    assert generate.random_report_generator(spark, mid, days=0).count() == 0


def test_demo_generator_is_independent_of_partitioning(spark, mid):
    a = sorted(tuple(r) for r in generate.random_report_generator(spark, mid, days=3).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in generate.random_report_generator(spark, mid, days=3).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_demo_generator_reaches_every_dimension_row(spark):
    machines = spark.createDataFrame([(1, "a", 2, 2), (2, "b", 1, 1), (3, "empty", 0, 5)], "machine_id bigint, name string, max_x bigint, max_y bigint")
    failures = spark.createDataFrame([(1, "x", None), (2, "y", None), (3, "z", None)], "failure_id bigint, name string, description string")
    from shiftboard.operators.synthetic import synthesize_reports

    rows = synthesize_reports(spark, machines, failures, days=10).collect()
    assert {r.machine_id for r in rows} == {1, 2}
    assert {r.failure_id for r in rows} == {1, 2, 3}


def test_forecast_beats_predicting_zero_on_held_out_day(spark, mid):
    from shiftboard.operators.forecast import failure_count_forecast

    valid = tables.valid_message_reports(spark, mid)
    totals = valid.groupBy("stat_date", "shift", "failure").agg(F.count(F.lit(1)).alias("reports"))
    held_out = "2026-03-31"
    train = totals.where(F.col("stat_date") < held_out)
    forecast = {(r.failure, r.shift): r.forecast for r in failure_count_forecast(train).collect()}
    actual = {(r.failure, r.shift): r.reports for r in totals.where(F.col("stat_date") == held_out).collect()}
    keys = set(forecast) | set(actual)
    err = sum(abs(forecast.get(k, 0.0) - actual.get(k, 0)) for k in keys)
    baseline = sum(actual.values())
    assert err < 0.6 * baseline


def test_forecast_starts_where_the_log_ends(spark):
    from shiftboard.operators.forecast import failure_count_forecast

    rows = [(date(2026, 3, day), shift, 1, 10) for day in range(1, 15) for shift in (1, 2, 3)]
    rows += [(date(2026, 3, 15), 1, 1, 10), (date(2026, 3, 16), 1, 1, 500), (date(2038, 1, 19), 2, 1, 1)]
    totals = spark.createDataFrame(rows, "stat_date date, shift int, failure int, reports long")
    last = F.struct(F.lit(date(2026, 3, 15)).alias("stat_date"), F.lit(1).alias("shift"))
    coming = failure_count_forecast(totals, last=last).orderBy("stat_date", "shift").collect()
    assert [(r.stat_date.day, r.shift) for r in coming] == [(15, 2), (15, 3), (16, 1)]
    assert all(abs(r.forecast - 10) < 1e-6 for r in coming)
