"""The admissions dashboard aggregates against expected-result SQL, plus edge cases."""

from __future__ import annotations

import pytest
from admitlens.sources.admissions import ADMISSION_CELLS, prepare_admissions


def _one_admission(spark, **cells):
    row = {c: "x" for c in ADMISSION_CELLS}
    row.update(cells)
    return spark.createDataFrame([tuple(row[c] for c in ADMISSION_CELLS)], ", ".join(f"{c} string" for c in ADMISSION_CELLS))


@pytest.mark.parametrize(
    "text,expected",
    [("42", 42), ("-7", -7), ("abc", None), ("N/A", None), ("", None), (" 42", None), ("4.0", None), ("99999999999", None)],
)
def test_strict_age(spark, text, expected):
    got = prepare_admissions(_one_admission(spark, age=text)).select("age").first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12400.50", 12400.5), ("-35.5", -35.5), ("$12,400.00", None), ("12 400,50", None), ("", None), ("12.", None), ("1e3", None)],
)
def test_strict_billing(spark, text, expected):
    got = prepare_admissions(_one_admission(spark, billing_amount=text)).select("billing_amount").first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,ok",
    [("2023-04-05", True), ("2023/04/05", False), ("05-04-2023", False), ("2023-02-30", False),
     ("2023-4-5", False), ("2023-04-05 10:00:00", False), (" 2023-04-05", False), ("unknown", False)],
)
def test_strict_admission_date(spark, text, ok):
    row = prepare_admissions(_one_admission(spark, date_of_admission=text)).select(
        "admission_date", "admission_year", "admission_month"
    ).first()
    if ok:
        assert str(row[0]) == text and row[1] == 2023 and row[2] == 4
    else:
        assert tuple(row) == (None, None, None)
