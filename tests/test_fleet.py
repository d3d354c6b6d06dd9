"""Fleet load, load shifts and thinned charts against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from admitlens.plans import chart_series, fleet_load
from admitlens.plans.telemetry import metric_series_job
from tests.conftest import duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_timeline_matches_expected_sql(spark, sf):
    rows = [(r.minute.replace(tzinfo=dt.UTC), *r[1:]) for r in fleet_load.fleet_load_timeline_job(spark, sf_dir(sf)).collect()]
    expected = {r[0].astimezone(dt.UTC): r[1:] for r in duck(fleet_load.FLEET_LOAD_TIMELINE_SQL, sf_dir(sf))}
    assert {r[0]: r[1:] for r in rows} == {k: tuple(pytest.approx(x) if isinstance(x, float) else x for x in v) for k, v in expected.items()}


def cheapest_cut(loads):
    """Every beginning tried for every end."""
    n = len(loads)
    v = np.mean(np.diff(loads) ** 2) / 2 if n > 1 else 0
    penalty = 3 * v * np.log(n)
    best = [0.0]
    for end in range(1, n + 1):
        best.append(min(best[b] + ((loads[b:end] - loads[b:end].mean()) ** 2).sum() for b in range(end)) + penalty)
    return best[-1], penalty


def test_runs_have_the_least_cost():
    rng = np.random.default_rng(2)
    for loads in (rng.normal(0, 1, 60), np.repeat([5.0, 40, 12, 13], 25) + rng.normal(0, 2, 100), np.array([3.0]), np.array([1.0, 9.0]), np.full(9, 4.0)):
        ends = fleet_load.level_runs(loads)
        cost, penalty = cheapest_cut(loads)
        begins = np.concatenate([[0], ends[:-1]])
        assert sum(((loads[a:b] - loads[a:b].mean()) ** 2).sum() + penalty for a, b in zip(begins, ends)) == pytest.approx(cost, abs=1e-9)
    assert list(fleet_load.level_runs(np.full(9, 4.0))) == [9]


def test_planted_shift_is_found(spark):
    """A made-up host that moves from about 10 to about 70 percent after 50 minutes."""
    rng, start = random.Random(1), dt.datetime(2026, 3, 1, 8)
    rows = [("h", k, start + dt.timedelta(seconds=20 * k), start, rng.gauss(10 if k < 150 else 70, 2)) for k in range(300)] + [("h", 999, start, start, None)]
    runs = fleet_load.host_load_shifts(spark.createDataFrame(rows, "series_id string, seq bigint, ts timestamp, received_at timestamp, cpu_percent double")).orderBy("run").collect()
    assert [(r.run, r.minutes, r.start_minute, r.end_minute) for r in runs] == [
        (1, 50, start, start + dt.timedelta(minutes=49)), (2, 50, start + dt.timedelta(minutes=50), start + dt.timedelta(minutes=99))
    ]


def thinned(points, keep):
    """The plain way: all points of a line in order, slot by slot."""
    points = sorted(points)
    n = len(points)
    if n <= keep:
        return points
    slots = defaultdict(list)
    for i in range(1, n - 1):
        slots[(i - 1) * (keep - 2) // (n - 2)].append(points[i])
    slots[keep - 2] = [points[-1]]
    kept = [points[0]]
    for k in range(keep - 2):
        ax, _, ay = kept[-1]
        cx, cy = np.mean([p[0] for p in slots[k + 1]]), np.mean([p[2] for p in slots[k + 1]])
        kept.append(max(slots[k], key=lambda p: abs((ax - cx) * (p[2] - ay) - (ax - p[0]) * (cy - ay))))
    return [*kept, points[-1]]


@pytest.mark.parametrize("keep", [1000, 12])
def test_charts_equal_thinning_line_by_line(spark, keep):
    series = metric_series_job(spark, sf_dir("odd"))
    lines, found = defaultdict(list), defaultdict(list)
    for r in series.collect():
        lines[r.series_id, r.metric].append((r.elapsed_s, r.seq, r.value))
    for r in chart_series.thinned_series(series, keep).collect():
        found[r.series_id, r.metric].append((r.elapsed_s, r.seq, r.value))
    assert set(found) == set(lines)
    for line, points in lines.items():
        expected, got = thinned(points, keep), sorted(found[line])
        # Equal areas may be decided either way, so lines of steady values are compared by length only.
        assert len(got) == len(expected) and (len({p[2] for p in points}) < len(points) / 2 or got == expected)


def test_slots_are_never_gathered_whole(spark):
    """A line of 30,000 points in 10 slots reaches its last pass as a few corners a slot."""
    rng = np.random.default_rng(4)
    made_up = [("h", i, float(i), "m", float(v)) for i, v in enumerate(rng.normal(size=30_000))]
    series = spark.createDataFrame(made_up, "series_id string, seq long, elapsed_s double, metric string, value double")
    plan = chart_series.thinned_series(series, 12)
    assert "collect_list" not in plan._jdf.queryExecution().optimizedPlan().toString()
    runs = [chart_series.reduced_runs(b) for b in chart_series.numbered_points(series, 12).toArrow().to_batches(max_chunksize=5_000)]
    assert sum(map(len, runs)) < 1_500 and sum(sum(r["n"].to_pylist()) for r in runs) == 30_000
    found = sorted((r.elapsed_s, r.seq, r.value) for r in plan.collect())
    assert found == thinned([(r[2], r[1], r[4]) for r in made_up], 12)
