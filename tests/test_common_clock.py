"""Metrics at common instants against SQL, and the as-of join against every earlier reading."""

from __future__ import annotations

import random

import pytest

from admitlens.operators.latest_known import BLOCK_MICROS, latest_known
from admitlens.plans import common_clock
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, sf):
    assert_same_rows(common_clock.metrics_on_common_clock_job(spark, sf_dir(sf)), duck(common_clock.METRICS_ON_COMMON_CLOCK_SQL, sf_dir(sf)))


@pytest.mark.parametrize("within", [BLOCK_MICROS // 50, 2 * BLOCK_MICROS])
def test_equals_the_nearest_earlier_reading(spark, within):
    """Readings over some hours, with ties, missing values and instants on the edge of a block."""
    rng = random.Random(4)
    times = [k * BLOCK_MICROS // 40 for k in range(-40, 200)]
    readings = [(rng.choice("ab"), rng.choice(times), n, *[rng.choice([None, rng.random()]) for _ in "xy"]) for n in range(150)]
    instants = [(key, at + late) for key in "abc" for at in times for late in (0, 1)]

    def latest(key, at, column):
        found = [(r[1], r[2], r[column]) for r in readings if r[0] == key and at - within <= r[1] <= at and r[column] is not None]
        return max(found)[2] if found else None

    expected = {(key, at): (latest(key, at, 3), latest(key, at, 4)) for key, at in instants}
    given = spark.createDataFrame([*readings, ("a", None, 1, 5.0, 5.0)], "host string, at long, n int, x double, y double")
    found = latest_known(spark.createDataFrame(instants, "host string, at long"), given, "host", ("x", "y"), within, tie="n").collect()
    assert len(found) == len(instants)
    assert {(r["host"], r["at"]): (r["x"], r["y"]) for r in found} == expected


def test_no_samples(spark):
    empty = spark.read.parquet(f"{sf_dir('sf0.001')}/telemetry.parquet").limit(0)
    assert common_clock.metrics_on_common_clock(empty).count() == 0
