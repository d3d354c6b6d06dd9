"""The admissions forecast on a made-up season and on the given tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from admitlens.plans import forecast
from admitlens.plans.cleaning import clean_admissions
from admitlens.sources.tables import read_table
from tests.conftest import sf_dir


def test_planted_season_beats_repeating_the_last_year():
    rng = np.random.default_rng(8)
    better = 0
    for _ in range(20):
        months = np.arange(84)
        mean = (80 + months) * (1 + 0.5 * np.sin(months * np.pi / 6))
        counts = rng.poisson(mean)
        better += np.abs(forecast.next_year(counts[:72]) - counts[72:]).sum() <= np.abs(counts[60:72] - counts[72:]).sum()
    assert better >= 18


def test_short_histories_have_a_forecast():
    assert list(forecast.next_year(np.array([], dtype=int))) == [0.0] * 12
    assert list(forecast.next_year(np.array([4, 6]))) == [5.0] * 12
    assert (forecast.next_year(np.arange(15)) >= 0).all()


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_given_tables(spark, sf):
    found = forecast.admissions_forecast_job(spark, sf_dir(sf)).collect()
    rows = clean_admissions(read_table(spark, sf_dir(sf), "admissions"), wanted=("region", "date_of_admission")).collect()
    counts = {}
    for r in rows:
        try:
            day = dt.datetime.strptime(r.date_of_admission or "", "%Y-%m-%d") if len(r.date_of_admission or "") == 10 else None
        except ValueError:
            day = None
        if day:
            key = r.region, dt.date(day.year, day.month, 1)
            counts[key] = counts.get(key, 0) + 1
    regions = {region for region, _ in counts}
    assert len(found) == 24 * len(regions) and all(r.forecast >= 0 for r in found)
    tested = [r for r in found if r.actual is not None]
    assert len(tested) == 12 * len(regions)
    assert all(r.actual == counts.get((r.Region, r.month), 0) for r in tested)
    errors = sum(abs(r.actual - r.forecast) for r in tested)
    repeated = sum(abs(r.actual - counts.get((r.Region, r.month.replace(year=r.month.year - 1)), 0)) for r in tested)
    assert errors <= repeated
