"""Evaluation tables, category indices, features and the eligibility forest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitlens.operators import evaluation as ev
from admitlens.plans import aid_model as m
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (m.category_index_job, m.CATEGORY_INDEX_SQL),
    (m.binary_metrics_job, m.BINARY_METRICS_SQL),
    (m.classification_report_job, m.CLASSIFICATION_REPORT_SQL),
    (m.confusion_matrix_job, m.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(job(spark, folder), duck(sql, folder))


def _pairs(spark, truth, pred):
    return spark.createDataFrame(list(zip(truth, pred)), "t string, p string")


def test_metrics_known_values(spark):
    yn = {1: "Yes", 0: "No"}
    df = _pairs(spark, [yn[x] for x in (1, 1, 1, 0, 0)], [yn[x] for x in (1, 1, 0, 1, 0)])
    acc, prec, rec, f1 = ev.binary_metrics(df, "t", "p").first()
    assert acc == pytest.approx(0.6) and prec == pytest.approx(2 / 3) and rec == pytest.approx(2 / 3) and f1 == pytest.approx(2 / 3)
    cells = {(r.truth, r.predicted): r["count"] for r in ev.confusion_matrix(df, "t", "p").collect()}
    assert cells == {("No", "No"): 1, ("No", "Yes"): 1, ("Yes", "No"): 1, ("Yes", "Yes"): 2}


def test_zero_denominators_give_zero(spark):
    df = _pairs(spark, ["Yes", "No"], ["No", "No"])
    acc, prec, rec, f1 = ev.binary_metrics(df, "t", "p").first()
    assert (acc, prec, rec, f1) == (0.5, 0.0, 0.0, 0.0)
    report = {r["class"]: r for r in ev.classification_report(df, "t", "p").collect()}
    assert report["Yes"]["precision"] == 0.0 and report["accuracy"]["support"] == 2


def test_category_index_ties_by_label(spark):
    df = spark.createDataFrame([(x, "U") for x in ["c", "b", "b", "a", "a", "d"]], "Region string, Area_Type string")
    got = {r.label: r["index"] for r in m.category_index(df).where("column_name = 'Region'").collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 2.0, "d": 3.0}


def test_feature_indices_agree_with_category_index(spark):
    folder = sf_dir("odd")
    features = m.cohort_feature_table_job(spark, folder)
    index = {(r.column_name, r.label): r["index"] for r in m.category_index_job(spark, folder).collect()}
    for r in features.collect():
        assert r.RegionIndex == index[("Region", r.Region)]
        assert r.AreaIndex == index[("Area_Type", r.Area_Type)]
        assert r.features == [r.RegionIndex, r.AreaIndex, float(r.Risk_Score), r.Total_Patients]
        assert r.label == (1 if r.Aid_Eligible == "Yes" else 0)


def test_forest_shape(spark):
    trees = m.train_aid_forest_job(spark, sf_dir("sf0.01")).collect()
    assert len(trees) == 150
    assert max(t.depth for t in trees) <= 8


def _majority_floor(train_labels, test_labels):
    train_labels = list(train_labels)
    top = max(set(train_labels), key=train_labels.count)
    return sum(1 for x in test_labels if x == top) / len(test_labels) - 0.05


def test_cohort_predictions_are_repeatable_and_held_out(spark):
    folder = sf_dir("sf0.01")
    first = sorted(tuple(r) for r in m.predict_cohort_aid_job(spark, folder).collect())
    second = sorted(tuple(r) for r in m.predict_cohort_aid_job(spark, folder).collect())
    assert first == second
    split = m.keyed_split(m._count_file_cohorts(spark, folder))
    test_keys = {tuple(r[:4]) for r in split.where(~F.col("is_train")).select(*m.COHORT_FIELDS).collect()}
    assert {r[:4] for r in first} == test_keys


def test_report_counts(spark):
    row = m.aid_model_report_job(spark, sf_dir("sf0.01")).first()
    n = m._count_file_cohorts(spark, sf_dir("sf0.01")).count()
    assert row.n_train + row.n_test == n
    assert 0.0 <= row.accuracy <= 1.0


def test_admission_cohort_model(spark):
    row = m.admission_cohort_aid_model_job(spark, sf_dir("odd")).first()
    assert row.n_train > 0 and row.n_test > 0


def test_admission_model_beats_majority(spark):
    folder = sf_dir("sf0.01")
    preds = m.admission_aid_model_job(spark, folder)
    rows = preds.collect()
    assert len(rows) >= 200
    accuracy = sum(1 for r in rows if r.Aid_Eligible == r.Predicted_Aid) / len(rows)
    from admitlens.sources.admissions import load_admissions

    train = m.admission_model_rows(load_admissions(spark, folder)).where("is_train").select("Aid_Eligible").collect()
    assert accuracy >= _majority_floor([r[0] for r in train], [r.Aid_Eligible for r in rows])
    again = sorted(tuple(r) for r in m.admission_aid_model_job(spark, folder).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(400)], "k string")
    a_train, a_test = m.train_test_split(df.repartition(1), key="k")
    b_train, b_test = m.train_test_split(df.repartition(7), key="k")
    assert sorted(r.k for r in a_train.collect()) == sorted(r.k for r in b_train.collect())
    assert a_train.count() + a_test.count() == 400
    assert 250 < a_train.count() < 370


def test_forest_learns_a_separable_rule(spark):
    """Eligibility decided by region and risk alone (made-up admissions): held-out accuracy is high."""
    regions = ["North", "South", "East", "West", "Central"]
    risks = ["Low", "Moderate", "High", "Critical"]
    rows = []
    for i in range(4000):
        region, risk = regions[i % 5], risks[(i // 5) % 4]
        eligible = "Yes" if region in ("North", "East") or risk == "Critical" else "No"
        rows.append((1_000_000 + i, region, "Urban", risk, eligible))
    adm = spark.createDataFrame(
        rows, "admission_id bigint, region string, area_type string, emergency_risk string, eligible_for_financial_aid string"
    )
    preds = m.predict_admissions(adm).collect()
    assert len(preds) > 500
    accuracy = sum(1 for r in preds if r.Aid_Eligible == r.Predicted_Aid) / len(preds)
    assert accuracy >= 0.99


def test_report_metrics_recompute_from_predictions(spark):
    folder = sf_dir("odd")
    report = m.evaluate_cohort_model(m._count_file_cohorts(spark, folder))
    preds = [(r.Aid_Eligible, r.Predicted_Aid) for r in report.predictions.collect()]
    tp = sum(1 for t, p in preds if t == "Yes" and p == "Yes")
    fp = sum(1 for t, p in preds if t == "No" and p == "Yes")
    fn = sum(1 for t, p in preds if t == "Yes" and p == "No")
    tn = sum(1 for t, p in preds if t == "No" and p == "No")
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    row = report.metrics.first()
    assert row.n_test == len(preds)
    assert row.accuracy == pytest.approx((tp + tn) / len(preds))
    assert (row.precision, row.recall, row.f1) == pytest.approx((precision, recall, f1))
    cells = {(r.truth, r.predicted): r["count"] for r in report.confusion_matrix.collect()}
    assert cells == {("Yes", "Yes"): tp, ("No", "Yes"): fp, ("Yes", "No"): fn, ("No", "No"): tn}


def test_admission_cohort_model_counts_and_metrics(spark):
    from admitlens.functions.keys import pack_key
    from admitlens.functions.labels import is_decided
    from admitlens.plans.cohorts import cohort_counts
    from admitlens.sources.admissions import load_admissions

    cohorts = cohort_counts(load_admissions(spark, sf_dir("sf0.01"))).where(is_decided(F.col("Aid_Eligible")))
    keyed = cohorts.withColumn("CompositeKey", pack_key(*[F.col(c) for c in m.COHORT_FIELDS]))
    report = m.evaluate_cohort_model(keyed)
    row = m.admission_cohort_aid_model_job(spark, sf_dir("sf0.01")).first()
    assert row.n_train + row.n_test == cohorts.count()
    preds = [(r.Aid_Eligible, r.Predicted_Aid) for r in report.predictions.collect()]
    assert len(preds) == row.n_test
    assert row.accuracy == pytest.approx(sum(1 for t, p in preds if t == p) / len(preds))


def test_model_does_not_depend_on_row_order_and_delivers_its_tables(spark, scratch):
    from pyspark.sql import functions as F

    from admitlens.plans import aid_model as am

    rows = [(f"r{i}", a, k, y, (i * 37 + len(k)) % 90 + 1) for i in range(170) for a in ("Rural", "Urban")
            for k in ("Low", "High") for y in ("Yes", "No") if y == "Yes" or (i + len(a + k)) % 5 < 3]
    cohorts = spark.createDataFrame(rows, "Region string, Area_Type string, Emergency_Risk string, Aid_Eligible string, Total_Patients bigint")
    report = am.evaluate_cohort_model(cohorts)
    other = am.evaluate_cohort_model(cohorts.repartition(5, "Total_Patients").orderBy(F.desc("Total_Patients")))
    first, second = (sorted(map(tuple, r.predictions.collect())) for r in (report, other))
    assert first == second
    am.write_model_report(report, f"{scratch}/report")
    metrics = spark.read.parquet(f"{scratch}/report/metrics").first()
    truth = [r[3] for r in first]
    assert len(first) >= 200 and metrics["accuracy"] >= max(truth.count("Yes"), truth.count("No")) / len(truth) - 0.05
    assert spark.read.parquet(f"{scratch}/report/confusion_matrix").agg(F.sum("count")).first()[0] == len(first)
    assert spark.read.parquet(f"{scratch}/report/classification_report").count() == 5


def test_cohort_model_learns_from_the_size(spark):
    """Made-up cohorts: of each pair the larger one has the answer Yes."""
    rows = [(f"r{i}", area, risk, answer, (60 if answer == "Yes" else 10) + (i * 7 + len(area + risk)) % 30)
            for i in range(60) for area in ("Rural", "Urban") for risk in ("Low", "High") for answer in ("Yes", "No")]
    cohorts = spark.createDataFrame(rows, "Region string, Area_Type string, Emergency_Risk string, Aid_Eligible string, Total_Patients bigint")
    found = m.evaluate_cohort_model(cohorts).predictions.collect()
    assert len(found) > 50
    assert sum(r.Aid_Eligible == r.Predicted_Aid for r in found) / len(found) > 0.95
