"""The stay curve against SQL and a curve worked out by hand; aid factors against a plain Newton fit."""

from __future__ import annotations

import numpy as np
import pytest

from admitlens.plans import aid_factors, stay_curve
from admitlens.plans.cleaning import clean_admissions
from admitlens.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stay_curve_matches_expected_sql(spark, sf):
    assert_same_rows(stay_curve.stay_curve_by_condition_job(spark, sf_dir(sf)), duck(stay_curve.STAY_CURVE_BY_CONDITION_SQL, sf_dir(sf)))


def test_stay_curve_by_hand(spark):
    """Made-up stays: one ends after 1 day, one is open for 2, two end after 3, one is open for 9."""
    rows = [("2024-01-01", "2024-01-02"), ("2024-01-08", None), ("2024-01-01", "2024-01-04"), ("2024-01-02", "2024-01-05"), ("2024-01-01", " "), ("2024-01-10", "soon"), ("2024-01-10", "2024-01-09")]
    stays = spark.createDataFrame([("Flu", *r) for r in rows], "medical_condition string, date_of_admission string, discharge_date string")
    stays = stays.union(spark.createDataFrame([("Cold", "2024-01-10", "2024-01-10")], stays.schema))
    found = {tuple(r)[:4]: r.still_in_share for r in stay_curve.stay_curve(stays).collect()}
    assert found == {("Flu", 1, 5, 1): pytest.approx(4 / 5), ("Flu", 3, 3, 2): pytest.approx(4 / 15), ("Cold", 0, 1, 1): 0.0}


def newton_odds(rows):
    """Weights by Newton steps over one column per label."""
    names = sorted({(f, r[f]) for r in rows for f in aid_factors.FACTORS}, key=repr)
    x = np.array([[r[f] == label for f, label in names] + [True] for r in rows], dtype=float)
    y = np.array([r[aid_factors.ANSWER] == "Yes" for r in rows], dtype=float)
    penalty, w = np.diag([1.0] * len(names) + [0.0]), np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return dict(zip(names, w))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_factors_match_newton_steps(spark, sf):
    wanted = (*aid_factors.FACTORS, aid_factors.ANSWER)
    rows = [r.asDict() for r in clean_admissions(read_table(spark, sf_dir(sf), "admissions"), wanted=wanted).where("eligible_for_financial_aid IN ('Yes', 'No')").collect()]
    weights = newton_odds(rows)
    found = aid_factors.aid_decision_factors_job(spark, sf_dir(sf)).collect()
    assert {(r.factor, r.label) for r in found} == set(weights)
    for factor in aid_factors.FACTORS:
        own = [r for r in found if r.factor == factor]
        usual = min(own, key=lambda r: (-r.admissions, r.label is None, r.label or ""))
        assert sum(r.admissions for r in own) == len(rows) and usual.odds_ratio == 1
        for r in own:
            assert r.odds_ratio == pytest.approx(np.exp(weights[factor, r.label] - weights[factor, usual.label]), rel=1e-5)


def test_factors_without_two_answers_have_no_odds(spark):
    row = spark.createDataFrame([("Low", None, "North", "Urban", "High", "Yes")], "income_bracket string, insurance_type string, region string, area_type string, emergency_risk string, eligible_for_financial_aid string")
    assert {(r.admissions, r.granted, r.odds_ratio) for r in aid_factors.aid_decision_factors(row).collect()} == {(1, 1, None)}
