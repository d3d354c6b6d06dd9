"""Laws the results must obey, checked on generated and on real inputs."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitlens.operators import evaluation as ev
from admitlens.operators.ranking import rank_with_share
from admitlens.plans import cohorts as c
from admitlens.plans import count_files as cf
from admitlens.sources.admissions import load_admissions
from tests.conftest import sf_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
labels = st.sampled_from(["North", "North_East", "", "south", "Nörth", None])
decisions = st.sampled_from(["Yes", "No", "Pending", "yes", None])


@SETTINGS
@given(st.lists(st.tuples(labels, labels, decisions), min_size=1, max_size=40))
def test_cohort_counts_add_up_and_merge(spark, rows):
    df = spark.createDataFrame(
        [(i, r, a, "Low", e) for i, (r, a, e) in enumerate(rows)],
        "admission_id bigint, region string, area_type string, emergency_risk string, eligible_for_financial_aid string",
    )
    counts = c.cohort_counts(df)
    assert counts.agg(F.sum("Total_Patients")).first()[0] == len(rows)
    halves = [c.cohort_counts(df.where(F.col("admission_id") % 2 == k)) for k in (0, 1)]
    merged = halves[0].unionByName(halves[1]).groupBy("Region", "Area_Type", "Emergency_Risk", "Aid_Eligible").agg(
        F.sum("Total_Patients").alias("Total_Patients")
    )
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, counts.collect()), key=repr)


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=1000), min_size=1, max_size=30), st.integers(min_value=1, max_value=12))
def test_shares_never_fall_and_end_at_100(spark, sizes, n):
    df = spark.createDataFrame([(f"k{i}", s) for i, s in enumerate(sizes)], "k string, n bigint")
    rows = rank_with_share(df, "n", ["k"], n).collect()
    shares = [r.Cumulative_Pct for r in rows]
    assert [r.Rank for r in rows] == list(range(1, min(n, len(sizes)) + 1))
    assert all(a <= b + 1e-9 for a, b in zip(shares, shares[1:]))
    assert abs(shares[-1] - 100.0) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Yes", "No"]), st.sampled_from(["Yes", "No"])), min_size=0, max_size=30))
def test_confusion_cells_add_up(spark, pairs):
    df = spark.createDataFrame(pairs, "t string, p string")
    cells = ev.confusion_matrix(df, "t", "p").collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == len(pairs)
    acc, prec, rec, f1 = ev.binary_metrics(df, "t", "p").first()
    assert all(0.0 <= x <= 1.0 for x in (acc, prec, rec, f1))


def test_repartitioning_changes_nothing(spark):
    adm = load_admissions(spark, sf_dir("odd"))
    one = sorted(map(tuple, c.cohort_report(adm.repartition(1)).collect()))
    many = sorted(map(tuple, c.cohort_report(adm.repartition(13)).collect()))
    assert one == many


def test_raw_counts_add_up_and_split_by_file(spark):
    lines = spark.read.parquet(os.path.join(sf_dir("odd"), "admission_lines.parquet"))
    counts = cf.raw_cohort_counts(lines)
    kept = cf.record_fields(lines).count()
    assert counts.agg(F.sum("Total_Patients")).first()[0] == kept
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(2))
    parts = [cf.raw_cohort_counts(lines.where(bucket == k)) for k in (0, 1)]
    summed = parts[0].unionByName(parts[1]).groupBy("CompositeKey").agg(F.sum("Total_Patients").alias("Total_Patients"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, counts.collect()))
