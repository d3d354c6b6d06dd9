"""Heat-map grids against expected-result SQL, and the grid rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitlens.operators.grids import label_grid
from admitlens.plans import heatmaps as h
from admitlens.sources.admissions import load_admissions
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (h.region_area_matrix_job, h.REGION_AREA_MATRIX_SQL),
    (h.condition_region_matrix_job, h.CONDITION_REGION_MATRIX_SQL),
    (h.month_year_matrix_job, h.MONTH_YEAR_MATRIX_SQL),
    (h.risk_region_matrix_job, h.RISK_REGION_MATRIX_SQL),
    (h.admission_heatmaps_job, h.ADMISSION_HEATMAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(job(spark, folder), duck(sql, folder))


def test_grid_fills_zero_and_keeps_null_labels(spark):
    counts = spark.createDataFrame(
        [("m", "A", "Urban", 3), ("m", "B", "Rural", 2), ("m", None, "Urban", 1)],
        "matrix string, r string, c string, count bigint",
    )
    got = {(r.r, r.c): r["count"] for r in label_grid(counts, "matrix", "r", "c").collect()}
    assert got == {
        ("A", "Urban"): 3, ("A", "Rural"): 0,
        ("B", "Urban"): 0, ("B", "Rural"): 2,
        (None, "Urban"): 1, (None, "Rural"): 0,
    }


def test_condition_matrix_has_no_null_label(spark):
    grid = h.matrix(load_admissions(spark, sf_dir("odd")), "condition_region_matrix")
    assert grid.where(F.col("Medical_Condition").isNull() | F.col("Region").isNull()).count() == 0


def test_heatmaps_scan_input_once(spark):
    df = h.heatmaps(load_admissions(spark, sf_dir("sf0.001")))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "admissions.parquet" not in plan.split("== Initial Plan ==")[0]


def test_grid_has_no_label_cap(spark):
    """1,500 row labels against 3 column labels: every cell is present."""
    rows = [("m", f"r{i:04d}", ["a", "b", "c"][i % 3], 1) for i in range(1500)]
    counts = spark.createDataFrame(rows, "matrix string, r string, c string, count bigint")
    grid = label_grid(counts, "matrix", "r", "c")
    assert grid.count() == 4500
    assert grid.agg(F.sum("count")).first()[0] == 1500
