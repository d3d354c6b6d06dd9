"""Cohort counts, rankings and the count-file flows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from admitlens.plans import cohorts as c
from admitlens.plans import count_files as cf
from admitlens.operators.ranking import rank_with_share
from admitlens.sources.count_files import parse_written_counts, read_count_lines
from admitlens.sources.export_lines import record_fields, split_csv_fields
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (c.cohort_counts_job, c.COHORT_COUNTS_SQL, False),
    (c.cohort_report_job, c.COHORT_REPORT_SQL, True),
    (c.cohort_count_export_job, c.COHORT_COUNT_EXPORT_SQL, False),
    (cf.merge_cohort_counts_job, cf.MERGE_COHORT_COUNTS_SQL, False),
    (cf.decoded_cohort_counts_job, cf.DECODED_COHORT_COUNTS_SQL, False),
    (cf.count_file_cohort_ranking_job, cf.COUNT_FILE_COHORT_RANKING_SQL, True),
    (cf.top_region_totals_job, cf.TOP_REGION_TOTALS_SQL, False),
    (cf.noisy_aid_labels_job, cf.NOISY_AID_LABELS_SQL, False),
    (cf.keyed_train_test_split_job, cf.KEYED_TRAIN_TEST_SPLIT_SQL, False),
    (cf.cohort_prediction_table_job, cf.COHORT_PREDICTION_TABLE_SQL, True),
    (cf.raw_record_fields_job, cf.RAW_RECORD_FIELDS_SQL, False),
    (cf.raw_cohort_count_job, cf.RAW_COHORT_COUNT_JOB_SQL, False),
    (cf.raw_export_cohort_ranking_job, cf.RAW_EXPORT_COHORT_RANKING_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, ordered, sf):
    folder = sf_dir(sf)
    assert_same_rows(job(spark, folder), duck(sql, folder), ordered=ordered)


def test_rank_and_share(spark):
    df = spark.createDataFrame([("a", 50), ("b", 30), ("c", 20), ("d", 10)], "k string, n bigint")
    got = [tuple(r) for r in rank_with_share(df, "n", ["k"], 3).collect()]
    assert got == [(1, "a", 50, 50.0), (2, "b", 30, 80.0), (3, "c", 20, 100.0)]


def test_rank_ties_by_keys_nulls_last(spark):
    df = spark.createDataFrame([(None, 5), ("b", 5), ("a", 5)], "k string, n bigint")
    assert [r.k for r in rank_with_share(df, "n", ["k"], 10).collect()] == ["a", "b", None]


@pytest.mark.parametrize(
    "line,fields",
    [
        ('a,"x ""q"", b",c', ["a", 'x "q", b', "c"]),
        ("a,,c", ["a", "", "c"]),
        ("", [""]),
        ('a,b"c,d', ["a", 'b"c', "d"]),
        ("a,b\r", ["a", "b\r"]),
    ],
)
def test_split_csv_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(split_csv_fields(F.col("line"))).first()[0]
    assert got == fields


def test_record_fields_rules(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "Name,Age,Region,Area_Type,Emergency_Risk,Insurance_Type,Eligible_For_Financial_Aid,Income_Bracket"),
            ("f", 2, "n,1,North,Urban,Low,Public,Yes,Low"),
            ("f", 3, "a,b,c,d,e,f"),
            ("f", 4, "a,b,c,d,e"),
            ("f", 5, ""),
            ("g", 1, "id9,n,1,,Rural,High,Private,No,Mid"),
        ],
        "file_name string, line_no bigint, line string",
    )
    got = sorted(tuple(r) for r in record_fields(lines).collect())
    assert got == [
        ("f", 2, "North", "Urban", "Low", "Yes"),
        ("f", 3, "a", "b", "c", "e"),
        ("g", 1, "", "Rural", "High", "No"),
    ]


def test_decode_drops_unusable_lines(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "N_Semi_Urban_High_Yes\t4"),
            ("f", 2, "N_Urban\t3"),
            ("f", 3, "N_Urban_Low_Yes\tx"),
            ("f", 4, "N_Urban_Low_Yes\tNaN"),
            ("f", 5, "N_Urban_Low_Yes\t1.5"),
            ("f", 6, "_Urban_Low_Yes\t7 \r"),
            ("f", 7, "no tab here"),
            ("f", 8, "North_East_Urban_Low_Yes\t2"),
        ],
        "file_name string, line_no bigint, line string",
    )
    got = sorted((r.line_no, r.Region, r.Area_Type, r.Emergency_Risk, r.Aid_Eligible, r.Total_Patients)
                 for r in cf.decode_counts(lines).collect())
    assert got == [(1, "N", "Semi", "Urban", "High", 4), (6, "", "Urban", "Low", "Yes", 7), (8, "North", "East", "Urban", "Low", 2)]


def test_merge_sums_and_rejects_malformed(spark):
    good = spark.createDataFrame([("f", 1, "a\t1"), ("g", 1, "a\t2 "), ("g", 2, "b\t5\r")], "file_name string, line_no bigint, line string")
    assert sorted(tuple(r) for r in cf.merge_counts(good).collect()) == [("a", 3), ("b", 5)]
    bad = good.union(spark.createDataFrame([("h", 1, "c\t1\t2")], good.schema))
    with pytest.raises(Exception, match="malformed count line"):
        cf.merge_counts(bad).collect()
    with pytest.raises(Exception, match="malformed count line"):
        cf.merge_counts(bad).count()
    with pytest.raises(Exception, match="malformed count line"):
        cf.merge_counts(bad).select("CompositeKey").collect()


def test_merge_of_merges_is_the_merge(spark):
    lines = spark.read.parquet(f"{sf_dir('sf0.01')}/cohort_count_lines.parquet")
    files = [r.file_name for r in lines.select("file_name").distinct().collect()]
    half = files[: len(files) // 2]
    part1 = cf.merge_counts(lines.where(F.col("file_name").isin(half)))
    part2 = cf.merge_counts(lines.where(~F.col("file_name").isin(half)))
    as_lines = part1.unionByName(part2).select(
        F.lit("merged").alias("file_name"), F.concat("CompositeKey", F.lit("\t"), F.col("Total_Patients").cast("string")).alias("line")
    )
    assert_same_rows(cf.merge_counts(as_lines), [tuple(r) for r in cf.merge_counts(lines).collect()])


def test_export_round_trip_over_many_files(spark, scratch):
    from admitlens.sources.admissions import load_admissions

    adm = load_admissions(spark, sf_dir("odd")).repartition(5)
    path = os.path.join(scratch, "counts")
    back = c.export_cohort_counts(adm, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) >= 1
    assert back.agg(F.sum("Total_Patients")).first()[0] == adm.count()
    again = parse_written_counts(read_count_lines(spark, path))
    assert_same_rows(again, [tuple(r) for r in back.collect()])
