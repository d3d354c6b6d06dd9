"""Patients per cohort and readmissions against SQL and hand-made rows (all people are made up)."""

from __future__ import annotations

import pytest

from admitlens.plans import cleaning, patients
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (patients.patients_per_cohort_job, patients.PATIENTS_PER_COHORT_SQL),
    (patients.readmissions_by_hospital_job, patients.READMISSIONS_BY_HOSPITAL_SQL),
    (cleaning.clean_admissions_job, cleaning.CLEAN_ADMISSIONS_SQL),
]
SCHEMA = (
    "name string, age string, gender string, blood_type string, date_of_admission string, discharge_date string, hospital string, "
    "region string, area_type string, emergency_risk string, eligible_for_financial_aid string"
)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, sf):
    assert_same_rows(job(spark, sf_dir(sf)), duck(sql, sf_dir(sf)))


def made_up(spark, *people):
    rows = [(name, age, sex, "A+", first, last, hospital, "North", "Urban", "Low", "Yes") for name, age, sex, first, last, hospital in people]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_birth_year_has_to_fit_all_rows_of_a_person(spark):
    day = ("2024-05-01", "2024-05-03", "A")
    rows = made_up(
        spark, ("Ana Lee", "30", "F", *day), ("LEE, ana", "31", "F", *day), ("ana  lee", "32", "F", *day), ("ana lee", "33", "F", *day),
        ("ana lee", "60", "F", *day), ("ana lee", "30", None, *day), ("Aná Lee", "30", "F", *day), (" , ", "30", "F", *day), ("Bo", "x", "F", *day),
    )
    assert [tuple(r)[4:] for r in patients.patients_per_cohort(rows).collect()] == [(9, 5, 2)]


def test_readmissions_count_for_the_discharging_hospital(spark):
    rows = made_up(
        spark, ("Ana Lee", "30", "F", "2024-01-01", "2024-01-05", "A"), ("Ana Lee", "31", "F", "2024-02-04", "2024-02-06", "B"),
        ("Ana Lee", "30", "F", "2024-02-06", "2024-02-09", "B"), ("Ana Lee", "40", "F", "2024-02-08", "2024-02-09", "B"), ("", "30", "F", "2024-01-01", "2024-01-05", "A"),
    )
    assert {tuple(r) for r in patients.readmissions_by_hospital(rows).collect()} == {("A", 2, 1, 0.5), ("B", 3, 0, 0.0)}
