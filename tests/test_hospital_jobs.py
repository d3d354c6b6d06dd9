"""Cleaning, occupancy, hourly host usage and the dashboards that start from files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from admitlens.cli import main
from admitlens.plans import aid_model, cleaning, host_usage, occupancy
from admitlens.plans.count_files import decode_counts
from admitlens.sources.tables import read_table
from tests.conftest import duck, sf_dir


def test_hourly_usage_matches_expected_sql(spark):
    def rounded(rows):
        return {(r[0], r[1].replace(tzinfo=None)): [None if v is None else round(v, 4) for v in r[2:]] for r in rows}

    assert rounded(host_usage.hourly_host_usage_job(spark, sf_dir()).collect()) == rounded(duck(host_usage.HOURLY_HOST_USAGE_SQL, sf_dir()))


def test_hourly_usage_does_not_depend_on_blocks(spark):
    samples = read_table(spark, sf_dir("sf0.001"), "telemetry")

    def usage(block_samples):
        rows = host_usage.hourly_host_usage(samples, block_samples).collect()
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

    assert usage(7) == usage(1_000_000)


def test_restarted_counter_grows_by_its_new_value(spark):
    hour = dt.datetime(2026, 3, 1, 5)
    rows = [("h", i, hour + dt.timedelta(minutes=i), hour, None, None, value, None, None, None) for i, value in enumerate([100, None, 150, 20, 50])]
    schema = (
        "series_id string, seq bigint, ts timestamp, received_at timestamp, cpu_percent double, process_rss_bytes bigint, "
        "disk_read_bytes bigint, disk_write_bytes bigint, network_sent_bytes bigint, network_recv_bytes bigint"
    )
    found = host_usage.hourly_host_usage(spark.createDataFrame(rows, schema), block_samples=2).collect()
    assert [(r.samples, r.read_mb * 1048576, r.write_mb, r.cpu_avg_percent) for r in found] == [(5, 100, 0, None)]


def test_cleaning_twice_changes_nothing(spark):
    once = cleaning.clean_admissions_job(spark, sf_dir("sf0.001"))
    again = cleaning.clean_admissions(once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_ties_between_spellings_go_to_the_first(spark):
    rows = spark.createDataFrame([("north ",), ("North",), ("NÖRD",), ("nörd",), ("nörd",), (" ",), (None,)], "region string")
    changes = {r.spelling: r.label for r in cleaning.respellings(rows.select(F.trim("region").alias("region")), ("region",)).collect()}
    assert changes == {"north": "North", "NÖRD": "nörd"}


def test_stay_without_a_night_adds_no_patient(spark):
    table = read_table(spark, sf_dir("sf0.001"), "admissions")
    row = table.limit(1).withColumns({"hospital": F.lit("A"), "date_of_admission": F.lit("2024-02-29"), "discharge_date": F.lit("2024-02-29")})
    assert [tuple(r) for r in occupancy.hospital_occupancy(row.union(row)).collect()] == [("A", dt.date(2024, 2, 29), 0)]


def test_cohort_dashboard_keeps_predictions_for_any_n(spark):
    decoded = decode_counts(read_table(spark, sf_dir(), "cohort_count_lines"))
    everything = {tuple(r[1:5]): r for r in aid_model.count_file_dashboard_job(spark, sf_dir()).collect()}
    top, report = aid_model.cohort_dashboard(decoded, 5)
    rows = top.collect()
    assert sorted(r.Rank for r in rows) == [1, 2, 3, 4, 5]
    assert all(r.Predicted_Aid == everything[tuple(r[1:5])].Predicted_Aid for r in rows)
    assert sum(r.Predicted_Aid is not None for r in everything.values()) == report.predictions.count()


def test_pending_predictions_follow_the_majority(spark):
    found = aid_model.pending_aid_predictions_job(spark, sf_dir())
    majority = duck(
        "SELECT nullif(region, ''), nullif(area_type, ''), nullif(emergency_risk, ''), avg((eligible_for_financial_aid = 'Yes')::INT) "
        "FROM admissions WHERE eligible_for_financial_aid IN ('Yes', 'No') GROUP BY ALL HAVING count(*) >= 30",
        sf_dir(),
    )
    share = {tuple(r[:3]): r[3] for r in majority}
    known = [(share[k], r.Predicted_Aid) for r in found.collect() if (k := (r.region, r.area_type, r.emergency_risk)) in share]
    hit = sum(s if answer == "Yes" else 1 - s for s, answer in known)
    assert known and hit >= sum(max(s, 1 - s) for s, _ in known) - 0.03 * len(known)


def test_unwanted_columns_tell_rows_apart_without_being_moved(spark):
    """Made-up rows: two differ in the doctor alone, one is exported twice in other letter case."""
    columns = ("name", "doctor", *cleaning.CATEGORY_COLUMNS)
    rows = [("Bo Ek", doctor, gender, *["x"] * (len(columns) - 3)) for doctor, gender in (("A", "Male"), ("B", "Male"), ("B", "MALE "))]
    table = spark.createDataFrame(rows, f"name string, doctor string, {', '.join(f'{c} string' for c in columns[2:])}")
    found = cleaning.clean_admissions(table, wanted=("name", "gender"))
    assert [tuple(r) for r in found.collect()] == [("Bo Ek", "Male")] * 2
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("doctor" in line for line in moved)
